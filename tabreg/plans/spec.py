"""Training specifications: defaults, validation and model resolution.

A specification says which rows, features, preparation, model, folds and
metrics a training run uses. Every problem is reported before any data is
read, so an invalid specification never starts a job.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from tabreg.functions.metrics import METRICS
from tabreg.operators.linear import LINEAR_KINDS, LINEAR_PARAMS
from tabreg.operators.preprocess import STRATEGIES
from tabreg.schema import ID, TARGET

TREE_KINDS = ("gbdt", "xgboost", "lightgbm")
TREE_PARAMS = (
    "n_estimators",
    "learning_rate",
    "max_depth",
    "min_samples_leaf",
    "min_child_samples",
    "subsample",
    "random_state",
    "reg_lambda",
    "gamma",
    "num_leaves",
    "max_bin",
)
MODEL_KINDS = LINEAR_KINDS + TREE_KINDS


@dataclass
class TrainSpec:
    spec_id: int | None = None
    name: str = "default"
    model_type: str = "lr"
    model_params: dict = field(default_factory=dict)
    impute_strategy: str = "median"
    scale_numerical: bool = True
    cv_folds: int = 5
    random_state: int = 42
    metrics: tuple = ("rmse", "mae", "r2")
    feature_columns: list | None = None
    numerical_features: list | None = None
    categorical_features: list | None = None
    target_column: str = TARGET
    id_column: str = ID
    validate_schema: bool = True
    params_text: str | None = None

    @classmethod
    def from_row(cls, row: dict) -> "TrainSpec":
        """A spec from a job_specs row; null fields take the defaults."""

        def pick(key, default):
            v = row.get(key)
            return default if v is None else v

        text = row.get("model_params")
        try:
            params = {} if text is None else json.loads(text)
        except json.JSONDecodeError:
            params = None
        return cls(
            spec_id=row.get("spec_id"),
            name=pick("name", "spec"),
            model_type=row.get("model_type"),
            model_params=params if isinstance(params, dict) else {"<unparsable>": text},
            impute_strategy=pick("impute_strategy", "median"),
            scale_numerical=pick("scale_numerical", True),
            cv_folds=int(pick("cv_folds", 5)),
            random_state=int(pick("random_state", 42)),
            metrics=tuple(pick("metrics", ("rmse", "mae", "r2", "mape"))),
            feature_columns=row.get("feature_columns"),
            numerical_features=row.get("numerical_features"),
            categorical_features=row.get("categorical_features"),
            target_column=pick("target_column", TARGET),
            id_column=pick("id_column", ID),
            validate_schema=pick("validate_schema", True),
            params_text=text,
        )


def model_problem(model_type: str | None, params: dict) -> str | None:
    """'unknown_model', else 'unknown_parameter', else None."""
    if model_type not in MODEL_KINDS:
        return "unknown_model"
    allowed = LINEAR_PARAMS if model_type in LINEAR_KINDS else TREE_PARAMS
    if any(k not in allowed for k in params):
        return "unknown_parameter"
    return None


def spec_problems(spec: TrainSpec, columns: list[str]) -> list[str]:
    """Every problem of a spec, sorted and distinct; empty when it can run."""
    problems = set()
    mp = model_problem(spec.model_type, spec.model_params)
    if mp:
        problems.add(mp)
    if any(m not in METRICS for m in spec.metrics):
        problems.add("unknown_metric")
    if spec.impute_strategy not in STRATEGIES:
        problems.add("unknown_impute_strategy")
    if spec.cv_folds < 2:
        problems.add("too_few_folds")
    lists = [spec.feature_columns, spec.numerical_features, spec.categorical_features]
    named = [c for lst in lists if lst for c in lst]
    if spec.target_column in named:
        problems.add("target_in_features")
    if any(c not in columns for c in named):
        problems.add("missing_column")
    return sorted(problems)
