"""Reports on feature preparation fitted on labelled exam_records rows and
applied to exam_cases: selection, roles, layout, fills, scaling, encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.missing import is_missing, present_double
from tabreg.operators.preprocess import FeaturePreprocessor, category_counts, detect_roles, literal_map, most_frequent_categories
from tabreg.operators.selection import feature_columns, select_features as _select
from tabreg.plans.common import default_preparation, exam_cases, small_frame
from tabreg.schema import CATEGORICAL_FEATURES, ID, NUMERIC_FEATURES, TARGET
from tabreg.sources.tables import labelled_records, read_table


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """id, the eleven features in stored order and exam_score, values as stored."""
    return _select(read_table(spark, folder, "exam_records"), TARGET, ID)


def detect_feature_types(spark: SparkSession, folder: str) -> DataFrame:
    """Role of each feature column decided by its type."""
    df = read_table(spark, folder, "exam_records")
    cols = feature_columns(df, TARGET, ID)
    rows = [(c, role, i) for i, (c, role) in enumerate(detect_roles(df.schema, cols))]
    return small_frame(spark, rows, "column string, role string, position int")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered names of the prepared feature vector."""
    _, state = default_preparation(spark, folder)
    rows = [(r["position"], r["name"], r["source"], r["category"]) for r in state.feature_table()]
    return small_frame(spark, rows, "position int, name string, source string, category string")


def _filled_numeric(spark: SparkSession, folder: str, strategy: str) -> DataFrame:
    rows = labelled_records(spark, folder)
    state = FeaturePreprocessor(NUMERIC_FEATURES, [], impute_strategy=strategy).fit(rows)
    cases = exam_cases(spark, folder)
    return cases.select(ID, *[state.numeric_expr(cases, s, scaled=False).alias(s.name) for s in state.numeric])


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases numeric gaps filled with the training mean."""
    return _filled_numeric(spark, folder, "mean")


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases numeric gaps filled with the exact training median."""
    return _filled_numeric(spark, folder, "median")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases numeric gaps filled with the most frequent training value."""
    return _filled_numeric(spark, folder, "most_frequent")


def impute_constant(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases numeric gaps filled with 0 (the 'constant' strategy)."""
    return _filled_numeric(spark, folder, "constant")


def category_fill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many values of each feature the default preparation fills in the rows it is fitted on, and by which rule."""
    rows, state = default_preparation(spark, folder)
    rules = {s.name: state.impute_strategy for s in state.numeric} | {s.name: "most_frequent" for s in state.categorical}
    counts = rows.agg(*[F.count_if(is_missing(rows, c)).alias(c) for c in rules]).collect()[0]
    return small_frame(spark, [(c, rule, counts[c]) for c, rule in rules.items()], "column string, rule string, filled bigint")


def impute_category(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases categorical gaps filled with the most frequent training value."""
    rows = labelled_records(spark, folder)
    fills = most_frequent_categories(rows, CATEGORICAL_FEATURES)
    return exam_cases(spark, folder).select(ID, *[F.coalesce(c, F.lit(fills[c])).alias(c) for c in CATEGORICAL_FEATURES])


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases numeric features filled with the median, then standardised."""
    rows = labelled_records(spark, folder)
    state = FeaturePreprocessor(NUMERIC_FEATURES, []).fit(rows)
    cases = exam_cases(spark, folder)
    return cases.select(ID, *[state.numeric_expr(cases, s, scaled=True).alias(s.name) for s in state.numeric])


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Per exam_cases row and categorical column: filled value, vocabulary width, hot position."""
    rows = labelled_records(spark, folder)
    state = FeaturePreprocessor([], CATEGORICAL_FEATURES).fit(rows)
    cases = exam_cases(spark, folder)
    items = []
    for s in state.categorical:
        pos = {v: j for j, v in enumerate(s.vocabulary)}
        v = state.category_expr(s)
        items.append(
            F.struct(
                F.lit(s.name).alias("column"),
                v.alias("value"),
                F.lit(len(s.vocabulary)).alias("width"),
                F.element_at(literal_map(pos), v).alias("hot"),
            )
        )
    return cases.select(ID, F.explode(F.array(*items)).alias("e")).select(ID, "e.column", "e.value", "e.width", "e.hot")


def preprocess(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases rows prepared with the state fitted on labelled exam_records."""
    _, state = default_preparation(spark, folder)
    return state.transform(exam_cases(spark, folder), keep=[ID], as_array=True)


def approx_median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median fill per numeric column, with the present training count."""
    rows = labelled_records(spark, folder)
    state = FeaturePreprocessor(NUMERIC_FEATURES, [], approximate_median=True).fit(rows)
    counts = rows.agg(*[F.count(present_double(rows, c)).alias(c) for c in NUMERIC_FEATURES]).collect()[0]
    out = [(s.name, float(s.fill), int(counts[s.name])) for s in state.numeric]
    return small_frame(spark, out, "column string, fill double, count bigint")


def approx_median_filled(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases numeric gaps filled with the approximate training median."""
    rows = labelled_records(spark, folder)
    state = FeaturePreprocessor(NUMERIC_FEATURES, [], approximate_median=True).fit(rows)
    cases = exam_cases(spark, folder)
    return cases.select(ID, *[state.numeric_expr(cases, s, scaled=False).alias(s.name) for s in state.numeric])


def unseen_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases categorical values that no labelled exam_records row has, with row counts."""
    seen = category_counts(labelled_records(spark, folder), CATEGORICAL_FEATURES).select("column", "value")
    found = category_counts(exam_cases(spark, folder), CATEGORICAL_FEATURES)
    return found.join(seen, ["column", "value"], "left_anti").select("column", "value", F.col("cnt").alias("rows"))


def category_cardinality_check(spark: SparkSession, folder: str, cap: int = 1000) -> DataFrame:
    """Exact distinct values per string column of labelled rows, flagged above the cap."""
    rows = labelled_records(spark, folder)
    cols = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
    items = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in cols]
    distinct = rows.select(F.explode(F.array(*items)).alias("e")).select("e.*").filter(F.col("value").isNotNull()).distinct()
    counted = distinct.groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = small_frame(spark, [(c,) for c in cols], "column string")
    return (
        names.join(counted, "column", "left")
        .select("column", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))
        .withColumn("too_many", F.col("distinct_values") > cap)
    )
