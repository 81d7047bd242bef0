"""Model reports on labelled exam_records rows prepared with the default
preparation: coefficients, predictions, importances, metrics and the
save/load round trips of the model and of the preparation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.metrics import check_metrics, evaluate, metric_rows
from tabreg.operators.linear import LinearModel, fit_linear
from tabreg.operators.preprocess import PreparedState
from tabreg.plans.common import default_preparation, exam_cases, small_frame
from tabreg.schema import ID, TARGET
from tabreg.session import run_folder

COEF_SCHEMA = "position int, name string, value double"


def _fit(spark, folder, kind="lr", params=None):
    rows, state = default_preparation(spark, folder)
    return rows, state, fit_linear(state, rows, TARGET, kind, params)


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares coefficients (minimum norm), intercept at position -1."""
    _, _, model = _fit(spark, folder)
    return small_frame(spark, model.coefficient_rows(), COEF_SCHEMA)


def ridge_regression(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients with an unpenalised intercept."""
    _, _, model = _fit(spark, folder, "ridge", {"alpha": alpha})
    return small_frame(spark, model.coefficient_rows(), COEF_SCHEMA)


def lasso_regression(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Fitted values b + x.w of the lasso on the rows it was fitted on."""
    rows, state, model = _fit(spark, folder, "lasso", {"alpha": alpha})
    return rows.select(F.col(ID).alias("id"), model.raw_prediction(state, rows).alias("prediction"))


def predict(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares predictions for every exam_cases row, never clipped."""
    _, state, model = _fit(spark, folder)
    cases = exam_cases(spark, folder)
    return predict_rows(model, state, cases)


def predict_rows(model: LinearModel | None, state: PreparedState, rows: DataFrame) -> DataFrame:
    if model is None or model.fitted_at is None:
        raise ValueError("the model is not fitted")
    if not rows.take(1):
        raise ValueError("there are no rows to predict")
    return rows.select(F.col(ID).alias("id"), model.raw_prediction(state, rows).alias("prediction"))


def linear_importance(spark: SparkSession, folder: str) -> DataFrame:
    """|coefficient| per feature, in layout order, not normalised."""
    _, _, model = _fit(spark, folder)
    rows = [(i, n, abs(w)) for i, (n, w) in enumerate(zip(model.feature_names, model.coef))]
    return small_frame(spark, rows, "position int, name string, importance double")


def in_sample(spark: SparkSession, folder: str) -> DataFrame:
    """label and in-sample least-squares prediction of every labelled row."""
    rows, state, model = _fit(spark, folder)
    return rows.select(F.col(TARGET).alias("label"), model.raw_prediction(state, rows).alias("prediction"))


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(in_sample(spark, folder), "label", "prediction", ["rmse"])


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(in_sample(spark, folder), "label", "prediction", ["mae"])


def metric_r2(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(in_sample(spark, folder), "label", "prediction", ["r2"])


def metric_mape(spark: SparkSession, folder: str) -> DataFrame:
    return evaluate(in_sample(spark, folder), "label", "prediction", ["mape"])


def evaluate_metrics(spark: SparkSession, folder: str, metrics=("rmse", "mae", "r2", "mape")) -> DataFrame:
    """(position, metric, value) for the requested metrics, in the order asked."""
    names = check_metrics(metrics)
    return metric_rows(in_sample(spark, folder), "label", "prediction", names)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the least-squares model with its metadata, load it, return its coefficients."""
    rows, state, model = _fit(spark, folder)
    path = run_folder(spark, "model")
    model.save(spark, path)
    loaded = LinearModel.load(spark, path)
    if (loaded.model_type, loaded.params, loaded.n_features, loaded.n_samples) != (model.model_type, model.params, model.n_features, model.n_samples):
        raise AssertionError("model metadata changed on reload")
    if not np.array_equal(np.array(loaded.coef), np.array(model.coef)) or loaded.intercept != model.intercept:
        raise AssertionError("model coefficients changed on reload")
    return small_frame(spark, loaded.coefficient_rows(), COEF_SCHEMA)


def preprocessor_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the fitted preparation as tables, load it, return the loaded state."""
    _, state = default_preparation(spark, folder)
    path = run_folder(spark, "preprocessor")
    state.save(spark, path)
    loaded = PreparedState.load(spark, path)
    if loaded.state_rows() != state.state_rows():
        raise AssertionError("preparation state changed on reload")
    return small_frame(spark, loaded.state_rows(), PreparedState.STATE_SCHEMA)
