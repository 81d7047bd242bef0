"""Queries without a SQL statement, checked against brute-force NumPy and Python versions."""

import csv
import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.plans import exploration, jobs, modeling, preparation
from tabreg.plans.common import default_preparation
from tabreg.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _design(spark, folder):
    rows, state = default_preparation(spark, folder)
    pdf = state.transform(rows, keep=["id", "exam_score"]).toPandas()
    return np.array(pdf["features"].tolist()), pdf["exam_score"].to_numpy(), pdf["id"].to_numpy()


def _fold(i):
    return 1 + int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 5


def _min_norm(X, y):
    Xm, ym = X.mean(0), y.mean()
    w = np.linalg.pinv(X - Xm, rcond=1e-10) @ (y - ym)
    return ym - Xm @ w, w


def test_least_squares_coefficients(spark, folder):
    X, y, _ = _design(spark, folder)
    b, w = _min_norm(X, y)
    got = {r["position"]: r["value"] for r in modeling.linear_regression(spark, folder).collect()}
    assert got[-1] == pytest.approx(b, rel=1e-7, abs=1e-7)
    assert np.allclose([got[i] for i in range(len(w))], w, rtol=1e-6, atol=1e-7)


def test_ridge_coefficients(spark, folder):
    X, y, _ = _design(spark, folder)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(X.shape[1]), Xc.T @ yc)
    got = {r["position"]: r["value"] for r in modeling.ridge_regression(spark, folder).collect()}
    assert np.allclose([got[i] for i in range(len(w))], w, rtol=1e-7, atol=1e-8)


def test_fold_table_matches_per_fold_refits(spark, folder):
    X, y, ids = _design(spark, folder)
    folds = np.array([_fold(int(i)) for i in ids])
    table = {r["fold"]: r for r in jobs.train_job(spark, folder).collect()}
    for f in range(1, 6):
        tr, te = folds != f, folds == f
        b, w = _min_norm(X[tr], y[tr])
        e = y[te] - (b + X[te] @ w)
        assert table[f]["rmse"] == pytest.approx(math.sqrt(np.mean(e * e)), rel=1e-7)
        assert table[f]["mae"] == pytest.approx(np.mean(np.abs(e)), rel=1e-7)
        sst = np.sum((y[te] - y[te].mean()) ** 2)
        assert table[f]["r2"] == pytest.approx(1 - np.sum(e * e) / sst, rel=1e-7)


def _present(spark, folder, col):
    df = read_table(spark, folder, "exam_records")
    return np.sort(np.array([r[0] for r in df.select(col).collect() if r[0] is not None and not math.isnan(r[0])], dtype=float))


def test_approximate_quantiles_within_rank_error(spark, folder):
    rows = exploration.approx_numeric_quantiles(spark, folder).collect()
    for r in rows:
        vals = _present(spark, folder, r["column"])
        n = len(vals)
        lo = np.searchsorted(vals, r["value"], side="left")
        hi = np.searchsorted(vals, r["value"], side="right")
        target = r["q"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_approximate_median_within_rank_error(spark, folder):
    for r in preparation.approx_median_impute(spark, folder).collect():
        rows, _ = default_preparation(spark, folder)
        vals = np.sort(np.array([x[0] for x in rows.select(F.col(r["column"]).cast("double")).collect() if x[0] is not None and not math.isnan(x[0])]))
        n = len(vals)
        assert n == r["count"]
        lo, hi = np.searchsorted(vals, r["fill"], "left"), np.searchsorted(vals, r["fill"], "right")
        assert lo - 0.001 * n - 1 <= 0.5 * n <= hi + 0.001 * n + 1


def test_approximate_cardinality_within_five_percent(spark, folder):
    df = read_table(spark, folder, "score_requests")
    for r in exploration.approx_category_cardinality(spark, folder).collect():
        exact = df.select(r["column"]).filter(F.col(r["column"]).isNotNull()).distinct().count()
        assert abs(r["estimate"] - exact) <= max(0.05 * exact, 1)
