import os

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tabreg.operators import isotonic
from tabreg.operators.least_squares import LeastSquares
from tabreg.plans import jobs
from tabreg.plans.any_estimator import cross_validate_estimator, isotonic_study_hours
from tabreg.plans.common import default_preparation


def _plain_fit(x, y):
    """The isotonic fit at each distinct x, as the largest mean from the left of the smallest to the right."""
    xs = np.unique(x)
    s = np.array([y[x == v].sum() for v in xs])
    w = np.array([(x == v).sum() for v in xs])
    S, W = np.concatenate(([0], s.cumsum())), np.concatenate(([0], w.cumsum()))
    n = len(xs)
    return xs, np.array([max(min((S[j] - S[i]) / (W[j] - W[i]) for j in range(k + 1, n + 1)) for i in range(k + 1)) for k in range(n)])


def _vectors(spark, x, y=None):
    rows = [(float(a), float(b)) for a, b in zip(x, y if y is not None else x)]
    return spark.createDataFrame(rows, "x double, label double").select(array_to_vector(F.array(F.lit(7.0), "x")).alias("features"), "label")


@pytest.mark.parametrize("per_task, per_cell", [(500_000, 256), (15, 4)])
@pytest.mark.parametrize("shape", ["rising", "falling", "waves"])
def test_isotonic_equals_its_definition(spark, monkeypatch, per_task, per_cell, shape):
    monkeypatch.setattr(isotonic, "BLOCKS_PER_TASK", per_task)
    monkeypatch.setattr(isotonic, "BLOCKS_PER_CELL", per_cell)
    rng = np.random.default_rng(3)
    x = np.round(rng.uniform(0, 9, 250), 1)
    y = {"rising": 3 * x + rng.normal(size=250), "falling": -x, "waves": x + 3 * np.sin(2 * x)}[shape]
    xs, fitted = _plain_fit(x, y)
    model = isotonic.Isotonic(1).fit(_vectors(spark, x, y).repartition(3))
    at = np.concatenate((xs, rng.uniform(-2, 12, 100), [-1e9, 1e9]))
    got = {r["label"]: r["prediction"] for r in model.transform(_vectors(spark, at)).collect()}
    assert len(got) == len(set(at))
    assert np.allclose([got[float(a)] for a in at], np.interp(at, xs, fitted))


def test_least_squares_brought_in_gives_the_training_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows, state = default_preparation(spark, folder)
    expected = jobs.train_job(spark, folder).collect()
    # The regressor of Spark's own library predicts unseen categories differently.
    for estimator, near in ((LeastSquares(), 1e-7), (LinearRegression(solver="normal"), 0.02)):
        got = cross_validate_estimator(estimator, state, rows, "exam_score", "id", metrics=["rmse", "mae", "r2"]).collect()
        assert [r["fold"] for r in got] == [1, 2, 3, 4, 5]
        for a, b in zip(got, expected):
            assert tuple(a) == pytest.approx(tuple(b), rel=near)


def test_study_hours_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows, state = default_preparation(spark, folder)
    at = state.feature_names.index("study_hours")
    from tabreg.functions.folds import hash_fold

    pdf = state.transform(rows.withColumn("fold", hash_fold("id")), keep=["fold", "exam_score"]).toPandas()
    x, y, fold = np.array([f[at] for f in pdf["features"]]), pdf["exam_score"].to_numpy(), pdf["fold"].to_numpy()
    for r in isotonic_study_hours(spark, folder).collect():
        held = fold == r["fold"]
        e = y[held] - np.interp(x[held], *_plain_fit(x[~held], y[~held]))
        r2 = 1 - (e**2).sum() / ((y[held] - y[held].mean()) ** 2).sum()
        assert (r["rmse"], r["mae"], r["r2"]) == pytest.approx((np.sqrt((e**2).mean()), abs(e).mean(), r2))
