"""End-to-end exam-score jobs: train and save the default bundle, score the
rows to score with it, and the reports around those two jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.plans.bundle import Bundle, load_bundle, read_fold_table, save_bundle, write_fold_table, write_summary
from tabreg.plans.common import exam_cases, small_frame
from tabreg.plans.spec import TrainSpec
from tabreg.plans.training import TrainResult, check_required, fold_frame, run_training
from tabreg.schema import FEATURES, ID, TARGET
from tabreg.session import run_folder
from tabreg.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_SPEC = TrainSpec()


def train_default(spark: SparkSession, folder: str, out_path: str | None = None) -> TrainResult:
    """The default exam-score training run, saving its bundle to a new folder."""
    records = read_table(spark, folder, "exam_records")
    check_required(records, FEATURES, TARGET)
    path = out_path or run_folder(spark, "train_job")
    return run_training(spark, records, DEFAULT_SPEC, path)


def train_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold CV table (fold, rmse, mae, r2) of the default model; the
    bundle with model, preparation, metadata, fold CSV and summary JSON is saved."""
    return fold_frame(spark, train_default(spark, folder))


def score_rows(bundle: Bundle, rows: DataFrame, id_col: str = ID, target: str = TARGET) -> DataFrame:
    """id and the prediction under the target's name; a single projection."""
    return rows.select(F.col(f"`{id_col}`").alias(id_col), bundle.model.raw_prediction(bundle.state, rows).alias(target))


def prediction_summary(predictions: DataFrame, column: str = TARGET) -> DataFrame:
    """rows, mean, population std, min and max of a prediction column."""
    p = F.col(f"`{column}`")
    return predictions.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p).alias("mean"), F.stddev_pop(p).alias("std"), F.min(p).alias("min"), F.max(p).alias("max")
    )


def shape_check(spark: SparkSession, written: DataFrame, template: DataFrame) -> DataFrame:
    """Compare (rows, columns) of the written submission with the template; warn on mismatch."""
    exp_rows = template.agg(F.count(F.lit(1))).collect()[0][0]
    act_rows = written.agg(F.count(F.lit(1))).collect()[0][0]
    row = (int(exp_rows), len(template.columns), int(act_rows), len(written.columns))
    matches = row[0] == row[2] and row[1] == row[3]
    if not matches:
        log.warning("submission shape %s differs from the template's %s", row[2:], row[:2])
    return small_frame(spark, [row + (matches,)], "expected_rows bigint, expected_columns int, actual_rows bigint, actual_columns int, matches boolean")


def write_submission(predictions: DataFrame, path: str) -> None:
    """Headed CSV folder with id and the prediction; no index column."""
    predictions.write.option("header", True).csv(path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(f"{ID} bigint, {TARGET} double").csv(path)


def batch_score(spark: SparkSession, folder: str, bundle_path: str, out_path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the saved bundle (no refit), score exam_cases, write the submission,
    and report prediction statistics and the shape check."""
    bundle = load_bundle(spark, bundle_path)
    preds = score_rows(bundle, exam_cases(spark, folder))
    write_submission(preds, out_path)
    written = read_submission(spark, out_path)
    stats = prediction_summary(written)
    for r in stats.collect():
        log.info("predictions: %s", r.asDict())
    check = shape_check(spark, written, read_table(spark, folder, "submission_template"))
    return written, stats, check


def batch_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train the default bundle, then score every exam_cases row with the saved bundle."""
    result = train_default(spark, folder)
    written, _, _ = batch_score(spark, folder, result.bundle_path, run_folder(spark, "submission"))
    return written


def prediction_stats(spark: SparkSession, folder: str) -> DataFrame:
    result = train_default(spark, folder)
    written, stats, _ = batch_score(spark, folder, result.bundle_path, run_folder(spark, "submission"))
    return stats


def submission_check(spark: SparkSession, folder: str) -> DataFrame:
    result = train_default(spark, folder)
    _, _, check = batch_score(spark, folder, result.bundle_path, run_folder(spark, "submission"))
    return check


def write_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the predictions as a headed CSV folder and read it back."""
    result = train_default(spark, folder)
    bundle = load_bundle(spark, result.bundle_path)
    path = run_folder(spark, "predictions")
    write_submission(score_rows(bundle, exam_cases(spark, folder)), path)
    return read_submission(spark, path)


def write_cv_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fold table as CSV and its mean/std as JSON; rows read back from the JSON."""
    result = train_default(spark, folder, None)
    path = run_folder(spark, "cv_results")
    folds = fold_frame(spark, result)
    write_fold_table(folds, f"{path}/cv_results.csv")
    write_summary(folds, f"{path}/cv_summary.json")
    summary = spark.read.json(f"{path}/cv_summary.json").collect()[0]
    rows = [(m, float(summary["mean_metrics"][m]), float(summary["std_metrics"][m])) for m in result.cv.metrics]
    return small_frame(spark, rows, "metric string, mean double, std double")


def cv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean and sample std of each metric over the default fold table."""
    result = run_training(spark, read_table(spark, folder, "exam_records"), DEFAULT_SPEC, None)
    folds = fold_frame(spark, result)
    items = [F.struct(F.lit(m).alias("metric"), F.avg(m).alias("mean"), F.stddev_samp(m).alias("std")) for m in result.cv.metrics]
    return folds.agg(F.array(*items).alias("a")).select(F.explode("a").alias("r")).select("r.*")


def artifacts_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Score exam_cases with the trained bundle and with the same bundle reloaded."""
    result = train_default(spark, folder, None)
    trained = Bundle(result.state, result.model, {})
    path = run_folder(spark, "bundle")
    save_bundle(spark, trained, path, fold_frame(spark, result))
    loaded = load_bundle(spark, path)
    if loaded.model.model_type != "lr" or loaded.model.params != {}:
        raise AssertionError("reloaded model lost its type or parameters")
    if loaded.model.n_features != result.model.n_features or loaded.model.n_samples != result.model.n_samples:
        raise AssertionError("reloaded model lost its counts")
    if read_fold_table(spark, path).count() != len(result.fold_rows):
        raise AssertionError("reloaded fold table differs")
    cases = exam_cases(spark, folder)
    return cases.select(
        F.col(ID).alias("id"),
        trained.model.raw_prediction(trained.state, cases).alias("before"),
        loaded.model.raw_prediction(loaded.state, cases).alias("after"),
    )


def training_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """rows, rmse, mae, r2 of the final default model on the rows it was fitted on."""
    from tabreg.functions.metrics import evaluate

    result = run_training(spark, read_table(spark, folder, "exam_records"), DEFAULT_SPEC, None)
    rows = read_table(spark, folder, "exam_records")
    from tabreg.functions.missing import labelled

    lab = labelled(rows, TARGET)
    scored = lab.select(F.col(TARGET).alias("label"), result.model.raw_prediction(result.state, lab).alias("prediction"))
    return evaluate(scored, "label", "prediction", ["rmse", "mae", "r2"], with_rows=True)


def model_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """type, parameters, feature and row counts and timestamps of the final default model."""
    from tabreg.operators.linear import METADATA_SCHEMA

    result = run_training(spark, read_table(spark, folder, "exam_records"), DEFAULT_SPEC, None)
    m = result.model.metadata()
    row = (m["model_type"], m["model_params"], m["n_features"], m["n_samples"], m["created_at"], m["fitted_at"])
    return small_frame(spark, [row], METADATA_SCHEMA)
