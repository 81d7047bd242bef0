"""Exploratory summaries of the exam tables: distributions, frequencies,
correlations and relationships between features and the exam score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.missing import labelled, present_double
from tabreg.operators.quantiles import exact_quantiles
from tabreg.plans.common import small_frame
from tabreg.schema import CATEGORICAL_FEATURES, TARGET
from tabreg.sources.tables import read_table

NUMERIC_COLUMNS = ["age", "study_hours", "class_attendance", "sleep_hours", "exam_score"]
QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def _present(df: DataFrame, cols) -> DataFrame:
    return df.select(*[present_double(df, c).alias(c) for c in cols])


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each numeric column."""
    df = _present(read_table(spark, folder, "exam_records"), NUMERIC_COLUMNS)
    quart, counts = exact_quantiles(df, NUMERIC_COLUMNS, [0.25, 0.5, 0.75])
    aggs = []
    for c in NUMERIC_COLUMNS:
        x = F.col(c)
        aggs += [F.avg(x).alias(f"{c}_mean"), F.stddev_samp(x).alias(f"{c}_std"), F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max")]
    r = df.agg(*aggs).collect()[0]
    rows = [
        (c, counts[c], r[f"{c}_mean"], r[f"{c}_std"], r[f"{c}_min"], quart[(c, 0.25)], quart[(c, 0.5)], quart[(c, 0.75)], r[f"{c}_max"])
        for c in NUMERIC_COLUMNS
    ]
    return small_frame(
        spark, rows, "column string, count bigint, mean double, std double, min double, p25 double, p50 double, p75 double, max double"
    )


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]


def _unpivot_strings(df: DataFrame, cols, extra=()) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in cols]
    return df.select(*extra, F.explode(F.array(*items)).alias("e")).select(*extra, "e.column", "e.value")


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share of all rows per (column, value) of the string columns; null is a value."""
    df = read_table(spark, folder, "exam_records")
    total = df.agg(F.count(F.lit(1))).collect()[0][0]
    counts = _unpivot_strings(df, _string_columns(df)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.lit(float(total)))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns over rows where both are present."""
    df = _present(read_table(spark, folder, "exam_records"), NUMERIC_COLUMNS)
    aggs = []
    pairs = [(x, y) for x in NUMERIC_COLUMNS for y in NUMERIC_COLUMNS]
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
        aggs += [
            F.count(F.when(both, 1)).alias(f"n{i}"),
            F.covar_pop(xv, yv).alias(f"c{i}"),
            F.stddev_pop(xv).alias(f"sx{i}"),
            F.stddev_pop(yv).alias(f"sy{i}"),
        ]
    r = df.agg(*aggs).collect()[0]
    rows = []
    for i, (x, y) in enumerate(pairs):
        n, c, sx, sy = r[f"n{i}"], r[f"c{i}"], r[f"sx{i}"], r[f"sy{i}"]
        val = None if n < 2 or not sx or not sy else max(-1.0, min(1.0, c / (sx * sy)))
        if x == y and val is not None:
            val = 1.0
        rows.append((x, y, int(n), val))
    return small_frame(spark, rows, "x string, y string, rows bigint, r double")


def feature_target_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Exam-score statistics per (column, value) of the string columns over labelled rows."""
    df = labelled(read_table(spark, folder, "exam_records"), TARGET)
    long = _unpivot_strings(df, CATEGORICAL_FEATURES, extra=[TARGET])
    s = F.col(TARGET)
    return long.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s).alias("mean_score"),
        F.stddev_samp(s).alias("std_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


def target_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Five-point histogram of exam_score over [0, 100] plus one row of missing or out-of-range labels."""
    df = read_table(spark, folder, "exam_records")
    s = present_double(df, TARGET)
    ok = s.isNotNull() & (s >= 0) & (s <= 100)
    b = F.when(ok, F.least(F.floor(s / 5), F.lit(19)).cast("int"))
    counts = df.select(b.alias("b")).groupBy("b").agg(F.count(F.lit(1)).alias("rows"))
    bins = spark.range(20).select(F.col("id").cast("int").alias("b"))
    binned = bins.join(counts, "b", "left").select(
        (F.col("b") * 5.0).alias("bin_low"), (F.col("b") * 5.0 + 5.0).alias("bin_high"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    other = counts.filter(F.col("b").isNull()).select(
        F.lit(None).cast("double").alias("bin_low"), F.lit(None).cast("double").alias("bin_high"), F.col("rows").cast("bigint")
    )
    none = spark.range(1).select(
        F.lit(None).cast("double").alias("bin_low"), F.lit(None).cast("double").alias("bin_high"), F.lit(0).cast("bigint").alias("rows")
    )
    other = other.unionByName(none).groupBy("bin_low", "bin_high").agg(F.sum("rows").cast("bigint").alias("rows"))
    return binned.unionByName(other)


def approx_numeric_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error at most n / accuracy) of each numeric column."""
    df = _present(read_table(spark, folder, "exam_records"), NUMERIC_COLUMNS)
    aggs = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        aggs += [F.count(F.col(c)).alias(f"n{i}"), F.percentile_approx(F.col(c), list(QUANTILE_PROBS), accuracy).alias(f"q{i}")]
    r = df.agg(*aggs).collect()[0]
    rows = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        vals = r[f"q{i}"] or [None] * len(QUANTILE_PROBS)
        rows += [(c, q, v, int(r[f"n{i}"])) for q, v in zip(QUANTILE_PROBS, vals)]
    return small_frame(spark, rows, "column string, q double, value double, n bigint")


def approx_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per categorical column of score_requests."""
    df = read_table(spark, folder, "score_requests")
    # One sketch per column after unpivoting keeps a single HLL buffer in the generated code.
    long = _unpivot_strings(df, CATEGORICAL_FEATURES)
    est = long.groupBy("column").agg(F.approx_count_distinct("value", 0.01).alias("estimate"))
    names = small_frame(spark, [(c,) for c in CATEGORICAL_FEATURES], "column string")
    return names.join(est, "column", "left").select("column", F.coalesce("estimate", F.lit(0)).cast("bigint").alias("estimate"))


def target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """exam_cases categorical values replaced by the training mean score of their category."""
    from tabreg.operators.encoding import TargetEncoder

    rows = labelled(read_table(spark, folder, "exam_records"), TARGET)
    enc = TargetEncoder(CATEGORICAL_FEATURES, TARGET).fit(rows)
    return enc.encode(read_table(spark, folder, "exam_cases"), keep=["id"])
