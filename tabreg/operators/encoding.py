"""Target encoding: each category becomes the mean training target of its rows.

The category means are one grouped aggregate (map-side combined, so a hot
category does not skew it). They stay a Spark table and are joined to the rows
to encode, so any number of categories works; unseen and missing values take
the overall mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.session import run_folder


class TargetEncoder:
    def __init__(self, columns: Sequence[str], target: str):
        self.columns = list(columns)
        self.target = target
        self.means: DataFrame | None = None  # column, value, mean
        self.overall: float | None = None

    def fit(self, df: DataFrame) -> "TargetEncoder":
        y = F.col(f"`{self.target}`").cast("double")
        items = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in self.columns]
        means = (
            df.select(y.alias("y"), F.explode(F.array(*items)).alias("e"))
            .select("y", "e.column", "e.value")
            .filter(F.col("value").isNotNull())
            .groupBy("column", "value")
            .agg(F.avg("y").alias("mean"))
        )
        path = run_folder(df.sparkSession, "category_means")
        means.write.parquet(path)
        self.means = df.sparkSession.read.schema(means.schema).parquet(path)
        self.overall = float(df.agg(F.avg(y)).collect()[0][0])
        return self

    def encode(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """The `keep` columns and each encoded column, one row per row of `df`."""
        if self.means is None:
            raise ValueError("the target encoder is not fitted")
        out = df.select(*[F.col(f"`{c}`") for c in keep], *[F.col(f"`{c}`").cast("string").alias(f"_v{i}") for i, c in enumerate(self.columns)])
        for i, c in enumerate(self.columns):
            means = self.means.filter(F.col("column") == c).select(F.col("value").alias(f"_v{i}"), F.col("mean").alias(f"_m{i}"))
            out = out.join(means, f"_v{i}", "left")
        return out.select(*[F.col(f"`{c}`") for c in keep], *[F.coalesce(f"_m{i}", F.lit(self.overall)).alias(c) for i, c in enumerate(self.columns)])
