"""Does the saved model still suit the requests it is asked to score?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators.drift import distribution_drift
from tabreg.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tabreg.sources.tables import labelled_records, read_table

SECONDS_A_DAY = 86400


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of sending and feature: how far the requests' values are from the training data's."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / SECONDS_A_DAY).cast("int"))
    requests = read_table(spark, folder, "score_requests").withColumn("day", day)
    return distribution_drift(labelled_records(spark, folder), requests, "day", NUMERIC_FEATURES, CATEGORICAL_FEATURES)
