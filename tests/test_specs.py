"""Rules for training specifications, on specification rows built here."""

import pytest

from tabreg.plans.spec import TrainSpec, model_problem, spec_problems
from tabreg.schema import EXAM_TYPES

COLUMNS = list(EXAM_TYPES)


def _spec(**kw):
    row = dict(spec_id=1, name="s", model_type="lr", model_params="{}", target_column="exam_score", id_column="id")
    row.update(kw)
    return TrainSpec.from_row(row)


def test_null_fields_take_defaults():
    s = _spec(model_params=None)
    assert (s.model_params, s.impute_strategy, s.scale_numerical, s.cv_folds, s.random_state) == ({}, "median", True, 5, 42)
    assert s.metrics == ("rmse", "mae", "r2", "mape")
    assert spec_problems(s, COLUMNS) == []


@pytest.mark.parametrize("kind", [" Ridge", "Ridge", "svr", ""])
def test_model_names_are_exact(kind):
    assert model_problem(kind, {}) == "unknown_model"


def test_parameters_belong_to_the_family():
    assert model_problem("ridge", {"alpha": 3.0, "tol": 1e-6}) is None
    assert model_problem("lr", {"n_estimators": 10}) == "unknown_parameter"
    assert model_problem("gbdt", {"n_estimators": 10, "note": "x"}) == "unknown_parameter"
    assert model_problem("lightgbm", {"num_leaves": 31, "min_child_samples": 20}) is None


def test_every_problem_is_listed_sorted():
    s = _spec(model_type="svr", metrics=["rmse", "rmsle"], impute_strategy="knn", cv_folds=1, feature_columns=["exam_score", "height"])
    assert spec_problems(s, COLUMNS) == [
        "missing_column", "target_in_features", "too_few_folds", "unknown_impute_strategy", "unknown_metric", "unknown_model",
    ]
