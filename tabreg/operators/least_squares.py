"""Least squares with the interface of a `pyspark.ml` regressor.

Of all coefficients that fit equally well it takes those of least norm, so the
indicators of a category that the fitted rows lack count for nothing.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.operators.linear import Moments, solve


def _moments(rows: DataFrame) -> Moments:
    """Counts, sums and cross-products of [features, label], added up by task and then by place."""

    def run(batches):
        import pyarrow as pa

        total = 0.0
        for batch in batches:
            if batch.num_rows:
                z = np.column_stack([np.ones(batch.num_rows), np.array(batch.column(0).to_pylist()), batch.column(1).to_numpy()])
                total = total + z.T @ z
        flat = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "sum"])

    plain = rows.select(vector_to_array("features").alias("features"), F.col("label").cast("double"))
    sums = plain.mapInArrow(run, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).collect()
    if not sums:
        raise ValueError("cannot fit a model on no rows")
    width = round(len(sums) ** 0.5)
    flat = np.zeros(width * width)
    for r in sums:
        flat[r["at"]] = r["sum"]
    square = flat.reshape(width, width)
    return Moments(square[0, 0], square[0, 1:], square[1:, 1:], np.zeros(width - 1))


class LeastSquares:
    def fit(self, rows: DataFrame) -> "LeastSquaresModel":
        return LeastSquaresModel(*solve(_moments(rows), "lr"))


class LeastSquaresModel:
    def __init__(self, intercept: float, coefficients: np.ndarray):
        self.intercept, self.coefficients = intercept, coefficients

    def transform(self, rows: DataFrame) -> DataFrame:
        weights = F.array(*[F.lit(float(w)) for w in self.coefficients])
        terms = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
        return rows.withColumn("prediction", F.aggregate(terms, F.lit(float(self.intercept)), lambda a, b: a + b))
