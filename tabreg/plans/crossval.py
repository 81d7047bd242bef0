"""K-fold cross-validation of linear models in two passes over the data.

Pass 1 sums the moments of every fold at once (one grouped aggregate); each
fold's model is solved from total minus fold. Pass 2 scores every row with
its own fold's coefficients and aggregates the metrics by fold. The number
of passes does not depend on k, and only k (d+1)^2 numbers reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.functions.folds import check_folds, hash_fold
from tabreg.session import run_folder
from tabreg.functions.metrics import check_metrics, evaluate
from tabreg.operators.linear import LinearModel, Moments, _now, indexed_frame, indexed_prediction, moment_sums, solve


@dataclass
class CVResult:
    folds: dict[int, LinearModel]
    final: LinearModel
    scored: DataFrame  # id, fold, label, prediction
    k: int
    metrics: list[str]

    def fold_table(self, with_rows: bool = False) -> DataFrame:
        t = evaluate(self.scored, "label", "prediction", self.metrics, group_by=["fold"], with_rows=with_rows)
        lead = ["fold"] + (["rows"] if with_rows else [])
        return t.select(*lead, *self.metrics).orderBy("fold")


def cross_validate_linear(
    state,
    df: DataFrame,
    label: str,
    id_col: str,
    kind: str = "lr",
    params: dict | None = None,
    k: int = 5,
    seed: int = 42,
    metrics: Sequence[str] | None = ("rmse", "mae", "r2"),
    fold_col: Column | None = None,
) -> CVResult:
    """Cross-validate a linear model over rows already restricted to labelled ones."""
    names = check_metrics(metrics)
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {k}")
    created = _now()
    fold = fold_col if fold_col is not None else hash_fold(id_col, k, seed)
    y = F.col(f"`{label}`").cast("double")
    # Prepared once and written, since both passes and later readers of the scores need it.
    prepared = indexed_frame(state, df, y, fold, keep=[F.col(f"`{id_col}`").alias("id")])
    path = run_folder(df.sparkSession, "folds")
    prepared.write.parquet(path)
    frame = df.sparkSession.read.schema(prepared.schema).parquet(path)
    per_fold = moment_sums(state, frame, y, 0.0)
    check_folds({int(f): int(m.n) for f, m in per_fold.items()}, k)
    total = None
    for m in per_fold.values():
        total = m if total is None else total + m
    models = {}
    for f in range(1, k + 1):
        b, w = solve(total - per_fold[f], kind, params)
        models[f] = LinearModel(kind, dict(params or {}), b, list(map(float, w)), state.feature_names, int((total - per_fold[f]).n), created, _now())
    created_final = _now()
    b, w = solve(total, kind, params)
    final = LinearModel(kind, dict(params or {}), b, list(map(float, w)), state.feature_names, int(total.n), created_final, _now())
    scored = frame.select(
        "id",
        F.col("_g").alias("fold"),
        F.col("_y").alias("label"),
        indexed_prediction(models, state, F.col("_g")).alias("prediction"),
    )
    return CVResult(models, final, scored, k, names)


def fold_moments(state, df: DataFrame, label: str, fold: Column) -> dict[int, Moments]:
    y = F.col(f"`{label}`").cast("double")
    return moment_sums(state, df, y, 0.0, group=fold)
