"""Cross-validation reports on labelled exam_records rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.folds import balanced_folds, check_folds, hash_fold, id_hash
from tabreg.functions.metrics import evaluate
from tabreg.operators.linear import fit_linear, fold_sse, solve
from tabreg.operators.preprocess import FeaturePreprocessor
from tabreg.operators.quantiles import exact_quantiles
from tabreg.plans.common import default_preparation, small_frame
from tabreg.plans.crossval import cross_validate_linear, fold_moments
from tabreg.plans.training import cross_validate_refit
from tabreg.schema import ID, TARGET
from tabreg.sources.tables import labelled_records

SCORERS = {
    "neg_mean_squared_error": ("rmse", "RMSE"),
    "neg_root_mean_squared_error": ("rmse", "ROOT_MEAN_SQUARED_ERROR"),
    "neg_mean_absolute_error": ("mae", "MEAN_ABSOLUTE_ERROR"),
    "neg_mean_absolute_percentage_error": ("mape_all", "MEAN_ABSOLUTE_PERCENTAGE_ERROR"),
    "neg_median_absolute_error": ("medae", "MEDIAN_ABSOLUTE_ERROR"),
    "explained_variance": ("evs", "EXPLAINED_VARIANCE"),
    "r2": ("r2", "R2"),
}


def kfold_assign(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """One row per distinct labelled id with its 1-based hash fold."""
    rows = labelled_records(spark, folder)
    out = rows.select(F.col(ID).alias("id")).distinct().withColumn("fold", hash_fold("id", k, seed))
    sizes = {r["fold"]: r["count"] for r in out.groupBy("fold").count().collect()}
    check_folds(sizes, k)
    return out


def kfold_balanced(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Row count per fold of exactly balanced folds over labelled rows."""
    rows = labelled_records(spark, folder)
    return balanced_folds(rows, ID, k, seed).groupBy("fold").agg(F.count(F.lit(1)).alias("rows")).orderBy("fold")


def cv_detailed(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge (alpha 1) per fold: fold, rmse, mae, r2, mape."""
    rows, state = default_preparation(spark, folder)
    cv = cross_validate_linear(state, rows, TARGET, ID, "ridge", {"alpha": 1.0}, 5, 42, ["rmse", "mae", "r2", "mape"])
    return cv.fold_table()


def cv_score(spark: SparkSession, folder: str, scoring: str = "neg_mean_squared_error") -> DataFrame:
    """Fold scores of one scoring rule with their mean, population std, min, max and label."""
    if scoring not in SCORERS:
        raise ValueError(f"unknown scoring rule {scoring!r}; supported: {sorted(SCORERS)}")
    metric, label = SCORERS[scoring]
    rows, state = default_preparation(spark, folder)
    cv = cross_validate_linear(state, rows, TARGET, ID, "lr", None, 5, 42, ["rmse", "mae", "r2", "mape"])
    e = F.col("label") - F.col("prediction")
    per_fold = {
        "rmse": F.sqrt(F.avg(e * e)),
        "mae": F.avg(F.abs(e)),
        "mape_all": F.avg(F.abs(e) / F.greatest(F.abs(F.col("label")), F.lit(2.220446049250313e-16))),
        "evs": F.when(F.var_pop("label") > 0, 1 - F.var_pop(e) / F.nullif(F.var_pop("label"), F.lit(0.0))).otherwise(F.when(F.var_pop(e) == 0, 1.0).otherwise(0.0)),
    }
    if metric == "r2":
        table = evaluate(cv.scored, "label", "prediction", ["r2"], group_by=["fold"]).withColumnRenamed("r2", "score")
    elif metric != "medae":
        table = cv.scored.groupBy("fold").agg(per_fold[metric].alias("score"))
    if metric == "medae":
        names = [f"fold{f}" for f in range(1, 6)]
        errors = cv.scored.select(*[F.when(F.col("fold") == f, F.abs(e)).alias(n) for f, n in enumerate(names, 1)])
        medians, _ = exact_quantiles(errors, names, [0.5])
        scores = [float(medians[(n, 0.5)]) for n in names]
    else:
        scores = [float(r["score"]) for r in sorted(table.collect(), key=lambda r: r["fold"])]
    mean = sum(scores) / len(scores)
    std = math.sqrt(sum((s - mean) ** 2 for s in scores) / len(scores))
    return small_frame(
        spark,
        [(label, scores, mean, std, min(scores), max(scores))],
        "metric string, scores array<double>, mean double, std double, min double, max double",
    )


def oof_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled row's out-of-fold least-squares prediction."""
    rows, state = default_preparation(spark, folder)
    cv = cross_validate_linear(state, rows, TARGET, ID, "lr", None, 5, 42)
    return cv.scored.select("id", "fold", F.col("label").alias("exam_score"), "prediction")


def cv_refit_preprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Per fold: preparation and least squares fitted outside the fold, scored on it."""
    return cross_validate_refit(spark, labelled_records(spark, folder))


def ridge_alpha_search(spark: SparkSession, folder: str, alphas=(0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)) -> DataFrame:
    """Five-fold RMSE of ridge per alpha from one moment pass and one scoring pass."""
    rows, state = default_preparation(spark, folder)
    fold = hash_fold(ID, 5, 42)
    per_fold = fold_moments(state, rows, TARGET, fold)
    check_folds({f: int(m.n) for f, m in per_fold.items()}, 5)
    total = None
    for m in per_fold.values():
        total = m if total is None else total + m
    # Each fold's squared error follows from that fold's own moments, so no scoring pass is needed.
    table = []
    for f in range(1, 6):
        row = {}
        for a_i, alpha in enumerate(alphas):
            b, w = solve(total - per_fold[f], "ridge", {"alpha": alpha})
            row[f"rmse{a_i}"] = math.sqrt(max(fold_sse(per_fold[f], b, w), 0.0) / per_fold[f].n)
        table.append(row)
    out = []
    for a_i, alpha in enumerate(alphas):
        vals = [float(r[f"rmse{a_i}"]) for r in table]
        mean = sum(vals) / len(vals)
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
        out.append([float(alpha), mean, std, False])
    best = min(range(len(out)), key=lambda i: (out[i][1], out[i][0]))
    out[best][3] = True
    return small_frame(spark, [tuple(r) for r in out], "alpha double, mean_rmse double, std_rmse double, best boolean")


def holdout_side(fraction: float = 0.2, seed: int = 42) -> Column:
    """'holdout' for about `fraction` of the ids, chosen by hash, else 'train'."""
    return F.when(id_hash(ID, seed) < F.lit(fraction * 2.0**32), F.lit("holdout")).otherwise(F.lit("train"))


def holdout_split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids of the two sides of the holdout split, and of both together."""
    ids = labelled_records(spark, folder).groupBy(holdout_side().alias("split"), F.col(ID).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    sides = small_frame(spark, [("train",), ("holdout",)], "split string")
    count = [F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count_distinct("id").alias("ids")]
    # Counted before the join, which would gather all ids of a side in one task.
    counted = sides.join(ids.groupBy("split").agg(*count), "split", "left").na.fill(0, ["rows", "ids"])
    return counted.union(ids.select(F.lit("all").alias("split"), "id", "n").agg(F.lit("all"), *count))


def holdout_evaluation(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Preparation and least squares fitted on the train part; metrics on both parts."""
    rows = labelled_records(spark, folder)
    framed = rows.withColumn("split", holdout_side(fraction, seed))
    train = framed.filter(F.col("split") == "train")
    state = FeaturePreprocessor().fit(train, exclude=[ID, TARGET, "split"])
    model = fit_linear(state, train, TARGET)
    scored = framed.select("split", F.col(TARGET).alias("label"), model.raw_prediction(state, framed).alias("prediction"))
    return evaluate(scored, "label", "prediction", ["rmse", "mae", "r2"], group_by=["split"], with_rows=True).select(
        "split", "rows", "rmse", "mae", "r2"
    )
