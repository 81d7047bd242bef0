"""A trained bundle: model, feature preparation, metadata and fold table,
written together under one folder with Spark writers and read back."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.linear import LinearModel, load_metadata
from tabreg.operators.preprocess import PreparedState


@dataclass
class Bundle:
    state: PreparedState
    model: object  # LinearModel or BoostedTrees
    spec: dict

    def score(self, df: DataFrame) -> "DataFrame":
        """The prediction column expression's input frame plus `prediction`."""
        return df.withColumn("prediction", self.model.raw_prediction(self.state, df))


def write_fold_table(fold_table: DataFrame, path: str) -> None:
    """Headed CSV of the fold table: metrics first, fold last."""
    metrics = [c for c in fold_table.columns if c not in ("fold", "rows")]
    fold_table.select(*metrics, "fold").orderBy("fold").coalesce(1).write.option("header", True).csv(path)


def write_summary(fold_table: DataFrame, path: str) -> DataFrame:
    """JSON with mean_metrics and std_metrics (sample std over folds); returns it."""
    metrics = [c for c in fold_table.columns if c not in ("fold", "rows")]
    summary = fold_table.agg(
        F.struct(*[F.avg(m).alias(m) for m in metrics]).alias("mean_metrics"),
        F.struct(*[F.stddev_samp(m).alias(m) for m in metrics]).alias("std_metrics"),
    )
    summary.coalesce(1).write.json(path)
    return summary


def save_bundle(spark: SparkSession, bundle: Bundle, path: str, fold_table: DataFrame | None = None) -> None:
    if bundle.model is None or getattr(bundle.model, "fitted_at", None) is None:
        raise ValueError("cannot save an unfitted model")
    if bundle.state is None:
        raise ValueError("cannot save an unfitted preparation")
    bundle.state.save(spark, f"{path}/preprocessor")
    bundle.model.save(spark, f"{path}/model")
    spark.createDataFrame([(json.dumps(bundle.spec, default=str),)], "spec string").coalesce(1).write.parquet(f"{path}/spec")
    if fold_table is not None:
        write_fold_table(fold_table, f"{path}/cv_results.csv")
        write_summary(fold_table, f"{path}/cv_summary.json")


def load_model(spark: SparkSession, path: str):
    meta = load_metadata(spark, path)
    if meta["model_type"] in ("lr", "ridge", "lasso"):
        return LinearModel.load(spark, path, meta)
    from tabreg.operators.boosting import BoostedTrees

    return BoostedTrees.load(spark, path, meta)


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    state = PreparedState.load(spark, f"{path}/preprocessor")
    model = load_model(spark, f"{path}/model")
    spec = json.loads(spark.read.parquet(f"{path}/spec").collect()[0]["spec"])
    return Bundle(state, model, spec)


def read_fold_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", True).csv(f"{path}/cv_results.csv")
