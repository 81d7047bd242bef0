"""From raw uploads to a submission in one job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.plans.bundle import load_bundle
from tabreg.plans.ingest import load_train_test
from tabreg.plans.jobs import DEFAULT_SPEC, prediction_summary, write_submission
from tabreg.plans.training import run_training
from tabreg.schema import EXAM_TYPES, ID, TARGET
from tabreg.session import run_folder

log = logging.getLogger(__name__)


def uploads_to_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default model on the uploaded training files and score every row of the uploaded test files.

    Written in one folder: the loaded rows, the bundle with its fold table, the
    scored rows, the submission as headed CSV and its statistics. Malformed
    lines and rejected files are set aside as in `load_train_test`.
    """
    out = run_folder(spark, "uploads_to_submission")
    loaded = load_train_test(spark, folder)
    loaded.write.parquet(f"{out}/rows")
    loaded = spark.read.schema(loaded.schema).parquet(f"{out}/rows")
    run_training(spark, loaded.where("split = 'train'").select(*EXAM_TYPES), DEFAULT_SPEC, f"{out}/bundle")
    bundle = load_bundle(spark, f"{out}/bundle")
    tests = loaded.where("split = 'test'").drop(TARGET)
    scored = tests.select("file_name", "line_number", ID, bundle.model.raw_prediction(bundle.state, tests).alias(TARGET))
    scored.write.parquet(f"{out}/scored")
    scored = spark.read.schema(scored.schema).parquet(f"{out}/scored")
    write_submission(scored.select(ID, F.col(TARGET)), f"{out}/submission")
    prediction_summary(scored).write.json(f"{out}/statistics")
    log.info("bundle, submission and statistics are in %s", out)
    return scored
