"""Compare reports with their SQL equivalents run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from tabreg.plans import exploration, preparation, quality, validation
from tabreg.plans.sql_equivalents import SQL_EQUIVALENTS

JOBS = {
    "select_features": preparation.select_features,
    "scan_parquet": quality.scan_parquet,
    "missing_percent": quality.missing_percent,
    "data_profile": quality.data_profile,
    "numeric_summary": exploration.numeric_summary,
    "category_frequencies": exploration.category_frequencies,
    "feature_target_relationship": exploration.feature_target_relationship,
    "target_distribution": exploration.target_distribution,
    "correlation_matrix": exploration.correlation_matrix,
    "missing_patterns": quality.missing_patterns,
    "kfold_assign": validation.kfold_assign,
    "kfold_balanced": validation.kfold_balanced,
    "impute_mean": preparation.impute_mean,
    "impute_median": preparation.impute_median,
    "impute_mode": preparation.impute_mode,
    "impute_category": preparation.impute_category,
    "standard_scale": preparation.standard_scale,
    "unseen_category_report": preparation.unseen_category_report,
    "category_cardinality_check": preparation.category_cardinality_check,
    "target_encoding": exploration.target_encoding,
    "one_hot": preparation.one_hot,
    "empty_columns": quality.empty_columns,
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(folder):
    con = duckdb.connect()
    for t in ("exam_records", "exam_cases", "score_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_sql_equivalents(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    got = sorted((tuple(_norm(v) for v in r) for r in JOBS[name](spark, folder).collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in _duck(folder).execute(SQL_EQUIVALENTS[name]).fetchall()), key=_key)
    assert got == want
