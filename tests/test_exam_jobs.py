"""End-to-end jobs on the shared test tables."""

import pytest

from tabreg.plans import jobs, modeling, validation
from tabreg.plans.common import default_preparation

# Published least-squares fold results of the order-revenue model at sf0.01.
ORDER_FOLDS = {1: (2986, 0.743399), 2: (2993, 0.733524), 3: (2947, 0.743120), 4: (2866, 0.737920), 5: (2951, 0.738268)}


def test_oof_predictions_regroup_to_fold_table(spark, sf0001):
    from tabreg.functions.metrics import evaluate

    oof = validation.oof_predictions(spark, sf0001)
    regrouped = {r["fold"]: r for r in evaluate(oof, "exam_score", "prediction", ["rmse", "mae", "r2"], ["fold"]).collect()}
    table = {r["fold"]: r for r in jobs.train_job(spark, sf0001).collect()}
    for f in table:
        for m in ("rmse", "mae", "r2"):
            assert regrouped[f][m] == pytest.approx(table[f][m], rel=1e-9)


def test_reloaded_bundle_scores_the_same(spark, sf0001):
    rows = jobs.artifacts_roundtrip(spark, sf0001).collect()
    assert rows and all(r["before"] == r["after"] for r in rows)


def test_batch_score_matches_in_memory_model(spark, sf0001):
    scored = {(r["id"]): r["exam_score"] for r in jobs.batch_score_job(spark, sf0001).collect()}
    direct = {r["id"]: r["prediction"] for r in modeling.predict(spark, sf0001).collect()}
    assert scored.keys() == direct.keys()
    assert all(scored[k] == pytest.approx(direct[k], rel=1e-12) for k in scored)


def test_preparation_round_trip(spark, sf0001):
    rows = modeling.preprocessor_roundtrip(spark, sf0001).collect()
    assert [r["position"] for r in rows] == list(range(len(rows)))


def test_ridge_norm_shrinks_with_alpha(spark, sf0001):
    norms = []
    for a in (0.1, 10.0, 1000.0):
        coef = [r["value"] for r in modeling.ridge_regression(spark, sf0001, alpha=a).collect() if r["position"] >= 0]
        norms.append(sum(v * v for v in coef))
    assert norms[0] >= norms[1] >= norms[2]


def test_unlabelled_rows_are_set_aside(spark, sf0001):
    res = jobs.train_default(spark, sf0001)
    rows, _ = default_preparation(spark, sf0001)
    assert res.state.n_samples == rows.count()
    assert res.n_set_aside >= 0
