"""Cross-validation of an estimator that the caller brings.

The job knows only that the estimator can `fit` a DataFrame and that what it
returns can `transform` one, as every `pyspark.ml` regressor does.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.folds import check_folds, hash_fold
from tabreg.functions.metrics import check_metrics, evaluate
from tabreg.operators.isotonic import Isotonic
from tabreg.plans.common import default_preparation
from tabreg.schema import ID, TARGET
from tabreg.session import run_folder


class Fitted(Protocol):
    def transform(self, rows: DataFrame) -> DataFrame:
        """`rows` with a column `prediction`."""


class Estimator(Protocol):
    def fit(self, rows: DataFrame) -> Fitted:
        """A model of `label` given `features`, a vector; other columns are none of its business."""


def cross_validate_estimator(
    estimator: Estimator, state, rows: DataFrame, label: str, id_col: str, k: int = 5, seed: int = 42, metrics: Sequence[str] | None = None
) -> DataFrame:
    """One row per fold: the metrics of an estimator fitted on the other folds' rows.

    `rows` are labelled and prepared by `state`. Each fold gets a fit of its
    own, and a model sees neither labels nor folds of the rows it predicts.
    """
    names = check_metrics(metrics)
    spark, path = rows.sparkSession, run_folder(rows.sparkSession, "folds")
    framed = rows.withColumns({"_fold": hash_fold(id_col, k, seed), "_label": F.col(f"`{label}`").cast("double")})
    prepared = state.transform(framed, keep=["_fold", "_label"]).select(
        F.col("_fold").alias("fold"), F.monotonically_increasing_id().alias("row"), F.col("_label").alias("label"), array_to_vector("features").alias("features")
    )
    prepared.write.parquet(path)  # every fold reads it twice
    prepared = spark.read.schema(prepared.schema).parquet(path)
    check_folds({r["fold"]: r["count"] for r in prepared.groupBy("fold").count().collect()}, k)
    scored = []
    for fold in range(1, k + 1):
        model = estimator.fit(prepared.where(F.col("fold") != fold).select("features", "label"))
        held_out = prepared.where(F.col("fold") == fold)
        scored.append(model.transform(held_out.select("row", "features")).select("row", "prediction"))
    predictions = reduce(DataFrame.union, scored)
    table = evaluate(prepared.select("row", "fold", "label").join(predictions, "row"), "label", "prediction", names, group_by=["fold"])
    return table.select("fold", *names).orderBy("fold")


def isotonic_study_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Fold metrics of the exam score as a non-decreasing function of study hours alone."""
    rows, state = default_preparation(spark, folder)
    return cross_validate_estimator(Isotonic(state.feature_names.index("study_hours")), state, rows, TARGET, ID, metrics=["rmse", "mae", "r2"])
