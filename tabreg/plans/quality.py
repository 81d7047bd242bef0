"""Data-quality reports over the exam tables, run before any training."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import quality as Q
from tabreg.plans.common import small_frame
from tabreg.schema import EXAM_TYPES, FEATURES, TARGET
from tabreg.sources.tables import read_table

log = logging.getLogger(__name__)

SCORING_INPUTS = ("exam_cases", "score_requests")


def _required(table: str) -> dict[str, str]:
    req = {c: "feature" for c in FEATURES}
    if table == "exam_records":
        req[TARGET] = "target"
    return req


def validate_columns(spark: SparkSession, folder: str) -> DataFrame:
    """(table, column, role, present) for the columns training and scoring need."""
    rows = []
    for table in ("exam_records", "exam_cases"):
        df = read_table(spark, folder, table)
        rows += [(table, c, role, ok) for c, role, ok in Q.required_columns(df, _required(table))]
    return small_frame(spark, rows, "table string, column string, role string, present boolean")


def validate_types(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each exam table that are missing, extra or of another type."""
    rows = []
    for table in ("exam_records", "exam_cases", "score_requests"):
        expected = dict(EXAM_TYPES) if table == "exam_records" else {c: t for c, t in EXAM_TYPES.items() if c != TARGET}
        rows += [(table, c, e, a, s) for c, e, a, s in Q.type_report(read_table(spark, folder, table), expected)]
    return small_frame(spark, rows, "table string, column string, expected_type string, actual_type string, status string")


def empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing counts per (table, column); warns for every all-missing column."""
    parts = [Q.missing_table(read_table(spark, folder, t), t) for t in ("exam_records", "exam_cases", "score_requests")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.withColumn("all_missing", F.col("missing") == F.col("rows")).collect()
    for r in rows:
        if r["all_missing"]:
            log.warning("%s.%s has no present value", r["table"], r["column"])
    return small_frame(spark, [tuple(r) for r in rows], "table string, column string, missing bigint, rows bigint, all_missing boolean")


def missing_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded (half-even) missing percentage per column of exam_records, above 0 only."""
    t = Q.missing_table(read_table(spark, folder, "exam_records"))
    pct = Q.missing_percent_expr(F.col("missing"), F.col("rows"))
    return t.select("column", pct.alias("missing_percent")).filter(F.col("missing_percent") > 0)


def data_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.profile(read_table(spark, folder, "exam_records"))


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """exam_records as stored after checking the required columns; logs missing data."""
    df = read_table(spark, folder, "exam_records")
    Q.fail_on_absent("exam_records", Q.required_columns(df, _required("exam_records")))
    rows, missing = Q.missing_counts(df)
    log.info("exam_records: %d rows, %d columns", rows, len(df.columns))
    Q.warn_missing("exam_records", rows, missing)
    return df


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return Q.missing_patterns(read_table(spark, folder, "exam_records"))
