"""Isotonic regression on one feature, fitted over range-partitioned blocks.

The fit is the non-decreasing function with the least sum of squared errors.
Neighbouring values whose means fall are pooled into blocks until all means
rise (pool adjacent violators). In what order they are pooled doesn't matter,
so every task pools a range of its own. Where means still fall across the border
of two ranges, the remaining blocks are dealt out anew with other borders, and
pooled again.

`Isotonic` has the interface of a `pyspark.ml` regressor: `fit` reads the columns
`features` and `label`, and the fitted model's `transform` adds `prediction`.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.session import run_folder, ship_package

BLOCKS_PER_TASK = 500_000
BLOCKS_PER_CELL = 256
_BLOCKS = "lo double, hi double, total double, weight double, part int, opens boolean"


def _pool(batches):
    """Blocks with rising means from blocks sorted by `lo`; every few blocks one opens a new cell."""
    import pyarrow as pa

    stack: list[list[float]] = []
    for batch in batches:
        for lo, hi, total, weight in zip(*(batch.column(c).to_pylist() for c in ("lo", "hi", "total", "weight"))):
            while stack and stack[-1][2] * weight >= total * stack[-1][3]:
                lo, _, t, w = stack.pop()
                total, weight = total + t, weight + w
            stack.append([lo, hi, total, weight])
    lo, hi, total, weight = (pa.array([b[i] for b in stack], pa.float64()) for i in range(4))
    part = pa.array([TaskContext.get().partitionId()] * len(stack), pa.int32())
    opens = pa.array([i % BLOCKS_PER_CELL == 0 for i in range(len(stack))], pa.bool_())
    yield pa.RecordBatch.from_arrays([lo, hi, total, weight, part, opens], names=[c.split()[0] for c in _BLOCKS.split(", ")])


def pooled(points: DataFrame) -> DataFrame:
    """The blocks of the isotonic fit to (x, total, weight), one row per distinct x."""
    spark = points.sparkSession
    ship_package(spark)
    blocks, turn = points.select(F.col("x").alias("lo"), F.col("x").alias("hi"), "total", "weight"), 0
    while True:
        path = run_folder(spark, "isotonic")
        blocks.write.parquet(f"{path}/dealt")
        blocks = spark.read.schema(blocks.schema).parquet(f"{path}/dealt")
        parts = -(-blocks.count() // BLOCKS_PER_TASK)
        # One task more in every second turn moves all borders.
        dealt = blocks.repartitionByRange(parts + turn % 2, "lo") if parts > 1 else blocks.coalesce(1)
        dealt.sortWithinPartitions("lo").mapInArrow(_pool, _BLOCKS).write.parquet(f"{path}/pooled")
        blocks, turn = spark.read.schema(_BLOCKS).parquet(f"{path}/pooled"), turn + 1
        if parts <= 1:
            return blocks
        edge = F.struct("lo", (F.col("total") / F.col("weight")).alias("mean"))
        ends = sorted((r["a"]["lo"], r["a"]["mean"], r["z"]["mean"]) for r in blocks.groupBy("part").agg(F.min(edge).alias("a"), F.max(edge).alias("z")).collect())
        if all(before[2] < after[1] for before, after in zip(ends, ends[1:])):
            return blocks
        blocks = blocks.select("lo", "hi", "total", "weight")


class Isotonic:
    """Non-decreasing regression of the label on the feature at one position of the vector."""

    def __init__(self, position: int = 0):
        self.position = position

    def _x(self):
        return vector_to_array("features")[self.position]

    def fit(self, rows: DataFrame) -> "IsotonicModel":
        points = rows.groupBy(self._x().alias("x")).agg(F.sum("label").alias("total"), F.count("label").cast("double").alias("weight"))
        return IsotonicModel(self, pooled(points.where("weight > 0")))


class IsotonicModel:
    """Constant within a block, linear between two blocks and constant beyond the outermost.

    Blocks are looked up by cells of a few hundred; only where cells begin is
    known to every task, so the model may have any number of blocks.
    """

    def __init__(self, estimator: Isotonic, blocks: DataFrame):
        self.estimator = estimator
        value = F.col("total") / F.col("weight")
        self.blocks = blocks.select("lo", "hi", value.alias("value"), "opens")
        opening = sorted((r["lo"], r["value"]) for r in self.blocks.where("opens").select("lo", "value").collect())
        if not opening:
            raise ValueError("cannot fit a model on no rows")
        self.starts = np.array([lo for lo, _ in opening])
        self.opening = opening

    def _cell(self, x):
        starts = self.starts

        @F.pandas_udf("int")
        def cell(x: pd.Series) -> pd.Series:
            return pd.Series(np.maximum(np.searchsorted(starts, x, side="right") - 1, 0), dtype="int32")

        return cell(x)

    def transform(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        following = spark.createDataFrame([(i, lo, value) for i, (lo, value) in enumerate(self.opening[1:])] or [(-1, 0.0, 0.0)], "_cell int, _lo double, _value double")
        order = Window.partitionBy("_cell").orderBy("lo")
        pieces = (
            self.blocks.withColumn("_cell", self._cell(F.col("lo")))
            .withColumns({"next_lo": F.lead("lo").over(order), "next_value": F.lead("value").over(order), "_first": (F.row_number().over(order) == 1) & (F.col("_cell") == 0)})
            .join(following, "_cell", "left")
            .select(
                "_cell", F.when(F.col("_first"), F.lit(float("-inf"))).otherwise(F.col("lo")).alias("_from"), F.col("hi").alias("_hi"), F.col("value").alias("_at"),
                F.coalesce("next_lo", "_lo").alias("_until"), F.coalesce("next_value", "_value").alias("_then"),
            )
        )
        x = F.col("_x")
        placed = rows.withColumn("_x", self.estimator._x()).withColumn("_cell", self._cell(x))
        joined = placed.join(pieces, "_cell").where((x >= F.col("_from")) & (F.col("_until").isNull() | (x < F.col("_until"))))
        between = (x > F.col("_hi")) & F.col("_until").isNotNull()
        slope = (F.col("_then") - F.col("_at")) / (F.col("_until") - F.col("_hi"))
        return joined.select(*[F.col(f"`{c}`") for c in rows.columns], F.when(between, F.col("_at") + slope * (x - F.col("_hi"))).otherwise(F.col("_at")).alias("prediction"))
