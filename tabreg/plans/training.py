"""Training jobs: validate, prepare, cross-validate, refit and save.

`run_training` is the whole job for one specification. The preparation is
fitted once on all labelled rows and shared by every fold, as the exam
workflow does; `cross_validate_refit` is the variant that refits the
preparation inside each fold.
"""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.folds import hash_fold
from tabreg.functions.metrics import evaluate
from tabreg.functions.missing import is_missing
from tabreg.operators.linear import LINEAR_KINDS
from tabreg.operators.preprocess import FeaturePreprocessor, PreparedState
from tabreg.operators.selection import feature_columns
from tabreg.plans.bundle import Bundle, save_bundle
from tabreg.plans.crossval import CVResult, cross_validate_linear
from tabreg.plans.spec import TrainSpec, spec_problems
from tabreg.schema import TARGET

log = logging.getLogger(__name__)


@dataclass
class TrainResult:
    spec: TrainSpec
    state: PreparedState
    cv: CVResult
    fold_rows: list
    bundle_path: str | None
    n_set_aside: int

    @property
    def model(self):
        return self.cv.final


def check_required(df: DataFrame, features, target: str | None) -> None:
    """Fail before reading rows when a required column is absent."""
    need = list(features) + ([target] if target else [])
    absent = [c for c in need if c not in df.columns]
    if absent:
        raise ValueError(f"required column(s) {absent} are missing")


def preparation_for(spec: TrainSpec, records: DataFrame) -> FeaturePreprocessor:
    """Role lists win; else roles are detected over the spec's features
    (all columns but target and id when none are listed)."""
    num, cat = spec.numerical_features, spec.categorical_features
    if not num and not cat:
        feats = feature_columns(records, spec.target_column, spec.id_column, spec.feature_columns)
        num, cat = FeaturePreprocessor().roles(records.select(*[f"`{c}`" for c in feats]))
    return FeaturePreprocessor(list(num or []) or None, list(cat or []) or None, spec.scale_numerical, spec.impute_strategy) if (
        num or cat
    ) else FeaturePreprocessor(None, None, spec.scale_numerical, spec.impute_strategy)


def cross_validate(prepared: list[tuple[TrainSpec, DataFrame, PreparedState]]) -> list[CVResult]:
    """Cross-validate each specification's model over its labelled rows; tree models grow together."""
    from tabreg.operators.boosting import TreeRun, cross_validate_trees

    def settings(spec: TrainSpec) -> tuple:
        return spec.target_column, spec.id_column, spec.model_type, spec.model_params, spec.cv_folds, spec.random_state, spec.metrics

    trees = [x for x in prepared if x[0].model_type not in LINEAR_KINDS]
    grown = iter(cross_validate_trees(trees[0][1].sparkSession, [TreeRun(state, rows, *settings(spec)) for spec, rows, state in trees]) if trees else [])
    return [
        cross_validate_linear(state, rows, *settings(spec)) if spec.model_type in LINEAR_KINDS else next(grown)
        for spec, rows, state in prepared
    ]


def run_training(spark: SparkSession, records: DataFrame, spec: TrainSpec, out_path: str | None = None) -> TrainResult:
    """Validate the spec and columns, prepare, cross-validate, refit on all
    labelled rows and, when `out_path` is given, save the bundle there."""
    return run_trainings(spark, records, [(spec, out_path)])[0]


def run_trainings(spark: SparkSession, records: DataFrame, jobs: list[tuple[TrainSpec, str | None]]) -> list[TrainResult]:
    """`run_training` for several (specification, output path), whose tree models grow in shared passes."""
    prepared = []
    for spec, _ in jobs:
        problems = spec_problems(spec, records.columns)
        if problems:
            raise ValueError(f"specification {spec.name!r} is invalid: {problems}")
        feats = feature_columns(records, spec.target_column, spec.id_column, spec.feature_columns)
        if spec.validate_schema:
            check_required(records, feats, spec.target_column)
        rows = records.filter(~is_missing(records, spec.target_column))
        prepared.append((spec, rows, preparation_for(spec, records).fit(rows, exclude=[spec.target_column, spec.id_column])))
    total = records.count()
    results = []
    for (spec, _, state), (_, out_path), cv in zip(prepared, jobs, cross_validate(prepared)):
        fold_rows = [r.asDict() for r in cv.fold_table().collect()]
        set_aside = total - state.n_samples
        if set_aside:
            log.warning("set aside %d row(s) without a label", set_aside)
        if out_path is not None:
            fold_df = spark.createDataFrame(fold_rows, _fold_schema(cv.metrics))
            save_bundle(spark, Bundle(state, cv.final, asdict(spec)), out_path, fold_df)
        results.append(TrainResult(spec, state, cv, fold_rows, out_path, set_aside))
    return results


def _fold_schema(metrics) -> str:
    return ", ".join(["fold int"] + [f"{m} double" for m in metrics])


def fold_frame(spark: SparkSession, result: TrainResult) -> DataFrame:
    """The fold table: fold, then the spec's metrics in order."""
    return spark.createDataFrame(result.fold_rows, _fold_schema(result.cv.metrics)).orderBy("fold")


def cross_validate_refit(
    spark: SparkSession,
    rows: DataFrame,
    label: str = TARGET,
    id_col: str = "id",
    k: int = 5,
    seed: int = 42,
    metrics=("rmse", "mae", "r2"),
    kind: str = "lr",
    params: dict | None = None,
) -> DataFrame:
    """Per fold, fit the preparation and the model on the other folds only."""
    from tabreg.operators.linear import fit_linear

    fold = hash_fold(id_col, k, seed)
    framed = rows.withColumn("_fold", fold)
    pieces = {}
    for f in range(1, k + 1):
        train = framed.filter(F.col("_fold") != f)
        state = FeaturePreprocessor().fit(train, exclude=[label, id_col, "_fold"])
        model = fit_linear(state, train, label, kind, params)
        pieces[f] = (state, model)
    pred = None
    for f, (state, model) in pieces.items():
        p = model.raw_prediction(state, framed)
        pred = F.when(F.col("_fold") == f, p) if pred is None else pred.when(F.col("_fold") == f, p)
    scored = framed.select(F.col("_fold").alias("fold"), F.col(f"`{label}`").alias("label"), pred.alias("prediction"))
    table = evaluate(scored, "label", "prediction", metrics, group_by=["fold"]).select("fold", *metrics).orderBy("fold")
    return spark.createDataFrame(table.collect(), _fold_schema(metrics)).orderBy("fold")
