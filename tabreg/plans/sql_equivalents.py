"""SQL equivalents (DuckDB dialect) of the reports whose result plain SQL can state.

Each constant reads the tables as views under their own names
(exam_records, exam_cases, score_requests) and returns the same rows as the
Spark job of the same name. Tests compare the two.
"""

from __future__ import annotations

from tabreg.schema import CATEGORICAL_FEATURES, EXAM_TYPES, NUMERIC_FEATURES

_ALL = list(EXAM_TYPES)
_DOUBLES = [c for c, t in EXAM_TYPES.items() if t == "double"]
_NUMERIC_REPORT = ["age", "study_hours", "class_attendance", "sleep_hours", "exam_score"]
_LABELLED = "SELECT * FROM exam_records WHERE exam_score IS NOT NULL AND NOT isnan(exam_score)"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLES else f"({c} IS NULL)"


def _present(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if c in _DOUBLES else f"CAST({c} AS DOUBLE)"


SELECT_FEATURES_SQL = f"SELECT {', '.join(_ALL)} FROM exam_records"

SCAN_PARQUET_SQL = "SELECT * FROM exam_records"

MISSING_PERCENT_SQL = (
    "WITH m AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS \"column\", count_if{_missing(c)} AS missing, count(*) AS n FROM exam_records" for c in _ALL)
    + ") SELECT \"column\", round_even(100.0 * missing / n, 2) AS missing_percent FROM m WHERE round_even(100.0 * missing / n, 2) > 0"
)

DATA_PROFILE_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {i} AS position, '{t}' AS data_type, count_if{_missing(c)} AS missing, "
        + (f"coalesce(sum(strlen({c})), 0)" if t == "string" else f"8 * count({c})")
        + f" AS bytes, count(*) AS rows, {len(_ALL)} AS columns FROM exam_records"
        for i, (c, t) in enumerate(EXAM_TYPES.items())
    )
    + ")"
)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max "
    f"FROM (SELECT {_present(c)} AS v FROM exam_records)"
    for c in _NUMERIC_REPORT
)

CATEGORY_FREQUENCIES_SQL = (
    "WITH long AS (SELECT \"column\", value FROM (SELECT " + ", ".join(CATEGORICAL_FEATURES) + " FROM exam_records) "
    "UNPIVOT INCLUDE NULLS (value FOR \"column\" IN (" + ", ".join(CATEGORICAL_FEATURES) + "))) "
    "SELECT \"column\", value, count(*) AS rows, count(*) / (SELECT count(*) FROM exam_records) AS share FROM long GROUP BY \"column\", value"
)

FEATURE_TARGET_RELATIONSHIP_SQL = (
    "WITH long AS (SELECT exam_score, \"column\", value FROM (SELECT exam_score, " + ", ".join(CATEGORICAL_FEATURES) + f" FROM ({_LABELLED})) "
    "UNPIVOT INCLUDE NULLS (value FOR \"column\" IN (" + ", ".join(CATEGORICAL_FEATURES) + "))) "
    "SELECT \"column\", value, count(*) AS rows, avg(exam_score) AS mean_score, stddev_samp(exam_score) AS std_score, "
    "min(exam_score) AS min_score, max(exam_score) AS max_score FROM long GROUP BY \"column\", value"
)

TARGET_DISTRIBUTION_SQL = (
    "WITH s AS (SELECT CASE WHEN exam_score IS NULL OR isnan(exam_score) OR exam_score < 0 OR exam_score > 100 THEN NULL "
    "ELSE least(floor(exam_score / 5), 19)::INT END AS b FROM exam_records), "
    "bins AS (SELECT range::INT AS b FROM range(20)) "
    "SELECT bins.b * 5.0 AS bin_low, bins.b * 5.0 + 5.0 AS bin_high, (SELECT count(*) FROM s WHERE s.b = bins.b) AS rows FROM bins "
    "UNION ALL SELECT NULL, NULL, (SELECT count(*) FROM s WHERE s.b IS NULL)"
)

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS x, '{y}' AS y, count(*) AS rows, "
    f"CASE WHEN count(*) < 2 OR stddev_pop(a) = 0 OR stddev_pop(b) = 0 THEN NULL "
    + ("ELSE 1.0 END" if x == y else "ELSE greatest(-1.0, least(1.0, covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)))) END")
    + f" AS r FROM (SELECT {_present(x)} AS a, {_present(y)} AS b FROM exam_records) WHERE a IS NOT NULL AND b IS NOT NULL"
    for x in _NUMERIC_REPORT
    for y in _NUMERIC_REPORT
)

MISSING_PATTERNS_SQL = (
    "SELECT pattern, len(pattern) AS columns, count(*) AS rows FROM (SELECT list_filter(["
    + ", ".join(f"CASE WHEN {_missing(c)} THEN '{c}' END" for c in _ALL)
    + "], lambda x: x IS NOT NULL) AS pattern FROM exam_records) GROUP BY pattern"
)

KFOLD_ASSIGN_SQL = (
    "SELECT DISTINCT id, ((('0x' || substr(md5('42:' || id), 1, 8))::BIGINT % 5) + 1)::INT AS fold "
    f"FROM ({_LABELLED})"
)

KFOLD_BALANCED_SQL = (
    f"WITH n AS (SELECT count(*) AS n FROM ({_LABELLED})) "
    "SELECT f::INT AS fold, (n // 5 + CASE WHEN f <= n % 5 THEN 1 ELSE 0 END)::BIGINT AS rows FROM range(1, 6) t(f), n"
)

_FILLS = {
    "mean": lambda c: f"avg({_present(c)})",
    "median": lambda c: f"median({_present(c)})",
}


def _mode_fill(c: str) -> str:
    return (
        f"(SELECT v FROM (SELECT {_present(c)} AS v, count(*) AS k FROM ({_LABELLED}) WHERE {_present(c)} IS NOT NULL "
        "GROUP BY v) ORDER BY k DESC, v ASC LIMIT 1)"
    )


def _impute_sql(kind: str) -> str:
    if kind == "mode":
        fills = ", ".join(f"{_mode_fill(c)} AS f_{c}" for c in NUMERIC_FEATURES)
    else:
        fills = ", ".join(f"(SELECT {_FILLS[kind](c)} FROM ({_LABELLED})) AS f_{c}" for c in NUMERIC_FEATURES)
    cols = ", ".join(f"coalesce({_present(c)}, f.f_{c}) AS {c}" for c in NUMERIC_FEATURES)
    return f"WITH f AS (SELECT {fills}) SELECT id, {cols} FROM exam_cases, f"


IMPUTE_MEAN_SQL = _impute_sql("mean")
IMPUTE_MEDIAN_SQL = _impute_sql("median")
IMPUTE_MODE_SQL = _impute_sql("mode")


def _category_fill(c: str) -> str:
    return (
        f"(SELECT v FROM (SELECT {c} AS v, count(*) AS k FROM ({_LABELLED}) WHERE {c} IS NOT NULL GROUP BY v) "
        "ORDER BY k DESC, v ASC LIMIT 1)"
    )


IMPUTE_CATEGORY_SQL = (
    "WITH f AS (SELECT " + ", ".join(f"{_category_fill(c)} AS f_{c}" for c in CATEGORICAL_FEATURES) + ") "
    "SELECT id, " + ", ".join(f"coalesce({c}, f.f_{c}) AS {c}" for c in CATEGORICAL_FEATURES) + " FROM exam_cases, f"
)

STANDARD_SCALE_SQL = (
    "WITH f AS (SELECT " + ", ".join(f"median({_present(c)}) AS f_{c}" for c in NUMERIC_FEATURES) + f" FROM ({_LABELLED})), "
    "s AS (SELECT " + ", ".join(
        f"avg(coalesce({_present(c)}, f.f_{c})) AS m_{c}, "
        f"CASE WHEN stddev_pop(coalesce({_present(c)}, f.f_{c})) = 0 THEN 1.0 ELSE stddev_pop(coalesce({_present(c)}, f.f_{c})) END AS s_{c}"
        for c in NUMERIC_FEATURES
    ) + f" FROM ({_LABELLED}), f) "
    "SELECT id, " + ", ".join(f"(coalesce({_present(c)}, f.f_{c}) - s.m_{c}) / s.s_{c} AS {c}" for c in NUMERIC_FEATURES) + " FROM exam_cases, f, s"
)

UNSEEN_CATEGORY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS rows FROM exam_cases "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM ({_LABELLED}) WHERE {c} IS NOT NULL) GROUP BY {c}"
    for c in CATEGORICAL_FEATURES
)

CATEGORY_CARDINALITY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS distinct_values, count(DISTINCT {c}) > 1000 AS too_many FROM ({_LABELLED})"
    for c in CATEGORICAL_FEATURES
)

TARGET_ENCODING_SQL = (
    "WITH o AS (SELECT avg(exam_score) AS overall FROM (" + _LABELLED + ")) SELECT id, "
    + ", ".join(
        f"coalesce((SELECT avg(t.exam_score) FROM ({_LABELLED}) t WHERE t.{c} = c.{c}), o.overall) AS {c}" for c in CATEGORICAL_FEATURES
    )
    + " FROM exam_cases c, o"
)

ONE_HOT_SQL = " UNION ALL ".join(
    f"SELECT c.id, '{col}' AS \"column\", coalesce(c.{col}, f.fill) AS value, (SELECT count(*) FROM v_{col})::INT AS width, "
    f"(SELECT pos FROM v_{col} WHERE v_{col}.value = coalesce(c.{col}, f.fill))::INT AS hot FROM exam_cases c, "
    f"(SELECT {_category_fill(col)} AS fill) f"
    for col in CATEGORICAL_FEATURES
)
ONE_HOT_SQL = (
    "WITH "
    + ", ".join(
        f"v_{c} AS (SELECT value, (row_number() OVER (ORDER BY value) - 1) AS pos FROM (SELECT DISTINCT {c} AS value FROM ({_LABELLED}) WHERE {c} IS NOT NULL))"
        for c in CATEGORICAL_FEATURES
    )
    + " "
    + ONE_HOT_SQL
)

EMPTY_COLUMNS_SQL = None  # set below, needs each table's own column list


def empty_columns_sql(columns_by_table: dict) -> str:
    parts = []
    for table, cols in columns_by_table.items():
        for c, is_double in cols:
            miss = f"({c} IS NULL OR isnan({c}))" if is_double else f"({c} IS NULL)"
            parts.append(
                f"SELECT '{table}' AS \"table\", '{c}' AS \"column\", count_if{miss} AS missing, count(*) AS rows, "
                f"count_if{miss} = count(*) AS all_missing FROM {table}"
            )
    return " UNION ALL ".join(parts)


_CASE_COLUMNS = [(c, c in _DOUBLES) for c in _ALL if c != "exam_score"]
_REQUEST_COLUMNS = [("request_id", False)] + _CASE_COLUMNS + [("sent_at", False), ("received_at", False)]
EMPTY_COLUMNS_SQL = empty_columns_sql(
    {"exam_records": [(c, c in _DOUBLES) for c in _ALL], "exam_cases": _CASE_COLUMNS, "score_requests": _REQUEST_COLUMNS}
)

SQL_EQUIVALENTS = {
    "select_features": SELECT_FEATURES_SQL,
    "scan_parquet": SCAN_PARQUET_SQL,
    "missing_percent": MISSING_PERCENT_SQL,
    "data_profile": DATA_PROFILE_SQL,
    "numeric_summary": NUMERIC_SUMMARY_SQL,
    "category_frequencies": CATEGORY_FREQUENCIES_SQL,
    "feature_target_relationship": FEATURE_TARGET_RELATIONSHIP_SQL,
    "target_distribution": TARGET_DISTRIBUTION_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "missing_patterns": MISSING_PATTERNS_SQL,
    "kfold_assign": KFOLD_ASSIGN_SQL,
    "kfold_balanced": KFOLD_BALANCED_SQL,
    "impute_mean": IMPUTE_MEAN_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "impute_mode": IMPUTE_MODE_SQL,
    "impute_category": IMPUTE_CATEGORY_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
    "unseen_category_report": UNSEEN_CATEGORY_REPORT_SQL,
    "category_cardinality_check": CATEGORY_CARDINALITY_CHECK_SQL,
    "target_encoding": TARGET_ENCODING_SQL,
    "one_hot": ONE_HOT_SQL,
    "empty_columns": EMPTY_COLUMNS_SQL,
}
