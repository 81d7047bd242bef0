"""How far groups of rows have moved away from a reference table, column by column.

Numbers are compared by the largest gap between the two cumulative
distributions (the two-sample Kolmogorov-Smirnov distance), texts by half the
summed difference of their shares (total variation).

Equal values are counted before anything is shuffled by value. The distinct
numbers are then dealt out in ranges, and a running count is the count inside
the range plus the totals of the ranges before it, so no task holds a column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.functions.missing import present_double
from tabreg.session import run_folder


def _cells(df: DataFrame, group, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """(_group, column, numeric, number, text), one row for every cell."""
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    items = [F.struct(F.lit(c).alias("column"), F.lit(True).alias("numeric"), present_double(df, c).alias("number"), no_text.alias("text")) for c in numeric]
    items += [F.struct(F.lit(c).alias("column"), F.lit(False).alias("numeric"), no_number.alias("number"), F.col(f"`{c}`").cast("string").alias("text")) for c in categorical]
    return df.select(group.alias("_group"), F.explode(F.array(*items)).alias("e")).select("_group", "e.*")


def _number_distances(counts: DataFrame, folder: str) -> DataFrame:
    """(_group, column, distance) of numeric columns; reference rows have no group."""
    present = counts.where("numeric and number is not null")
    ranges = present.repartitionByRange("column", "number").withColumn("part", F.spark_partition_id())
    ranges.write.parquet(f"{folder}/ranges")  # fixes which range each value is in
    ranges = present.sparkSession.read.parquet(f"{folder}/ranges")

    reference = F.when(F.col("_group").isNull(), F.col("n")).otherwise(0)
    earlier = (Window.unboundedPreceding, -1)
    own = ranges.where("_group is not null").groupBy("_group", "column", "part").agg(F.sum("n").alias("n"))
    by_group = Window.partitionBy("_group", "column")
    own = own.select(
        "_group", "column", "part",
        F.coalesce(F.sum("n").over(by_group.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("own_before"),
        F.sum("n").over(by_group).alias("own_total"),
    )
    base = ranges.groupBy("column", "part").agg(F.sum(reference).alias("n"))
    by_column = Window.partitionBy("column")
    base = base.select(
        "column", "part",
        F.coalesce(F.sum("n").over(by_column.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("base_before"),
        F.sum("n").over(by_column).alias("base_total"),
    )

    inside = Window.partitionBy("column", "part")
    running = ranges.select(
        "*",
        F.sum(reference).over(inside.orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("base_upto"),
        F.sum(reference).over(Window.partitionBy("column", "part", "number")).alias("base_here"),
        F.sum("n").over(Window.partitionBy("column", "part", "_group").orderBy("number")).alias("own_upto"),
    ).where("_group is not null")
    placed = running.join(own, ["_group", "column", "part"]).join(base, ["column", "part"]).where("base_total > 0")
    own_upto, base_upto = F.col("own_before") + F.col("own_upto"), F.col("base_before") + F.col("base_upto")

    def gap(own_count, base_count):
        return F.abs(own_count / F.col("own_total") - base_count / F.col("base_total"))

    # Between two of the group's values only the reference rises, so the largest gap is at or just below one of them.
    widest = F.greatest(gap(own_upto, base_upto), gap(own_upto - F.col("n"), base_upto - F.col("base_here")))
    return placed.groupBy("_group", "column").agg(F.max(widest).alias("distance"))


def _text_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """(_group, column, distance) of text columns, null being a value like any other."""
    texts = counts.where("not numeric")
    base = texts.where("_group is null").select(F.col("column").alias("c"), F.col("text").alias("t"), F.col("n").alias("base_n"))
    sizes = totals.where("_group is null").select("column", F.col("rows").alias("base_rows"))
    joined = (
        texts.where("_group is not null")
        .join(base, (F.col("column") == F.col("c")) & F.col("text").eqNullSafe(F.col("t")), "left")
        .join(totals.select("_group", "column", "rows"), ["_group", "column"])
        .join(sizes, "column")
        .withColumn("base_n", F.coalesce("base_n", F.lit(0)))
    )
    shared = F.sum(F.abs(F.col("n") / F.col("rows") - F.col("base_n") / F.col("base_rows")))
    absent = (F.max("base_rows") - F.sum("base_n")) / F.max("base_rows")  # reference values that the group lacks
    return joined.groupBy("_group", "column").agg(F.least(F.lit(1.0), (shared + absent) / 2).alias("distance"))


def distribution_drift(reference: DataFrame, current: DataFrame, group: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Compare each group of `current` with the whole of `reference`.

    One row per group and column: group, column, rows, missing_share (null or
    NaN) and distance, from 0 (equal distributions) to 1. The distance covers
    present numbers only and is null when a side has none; it is also null for
    texts when the reference has no rows. Rows without a group take no part.
    """
    spark, folder = current.sparkSession, run_folder(current.sparkSession, "drift")
    kind = current.schema[group].dataType
    cells = _cells(reference, F.lit(None).cast(kind), numeric, categorical).union(
        _cells(current.where(F.col(f"`{group}`").isNotNull()), F.col(f"`{group}`"), numeric, categorical)
    )
    cells.groupBy("_group", "column", "numeric", "number", "text").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    missing = F.col("number").isNull() & F.col("text").isNull()
    totals = counts.groupBy("_group", "column").agg(F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing"))
    distances = _number_distances(counts, folder).union(_text_distances(counts, totals))
    return totals.where("_group is not null").join(distances, ["_group", "column"], "left").select(
        F.col("_group").alias(group), "column", "rows", (F.col("missing") / F.col("rows")).alias("missing_share"), "distance"
    )
