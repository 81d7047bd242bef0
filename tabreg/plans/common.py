"""Defaults of the exam-score jobs and small helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabreg.operators.preprocess import FeaturePreprocessor, PreparedState
from tabreg.schema import ID, TARGET
from tabreg.sources.tables import labelled_records, read_table


def default_preparation(spark: SparkSession, folder: str, **settings) -> tuple[DataFrame, PreparedState]:
    """Labelled exam_records rows and the preparation fitted on them."""
    rows = labelled_records(spark, folder)
    state = FeaturePreprocessor(**settings).fit(rows, exclude=[ID, TARGET])
    return rows, state


def exam_cases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exam_cases")


def small_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A DataFrame from a handful of driver-side rows (fitted state, reports)."""
    return spark.createDataFrame(list(rows), schema)
