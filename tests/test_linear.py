import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.operators.linear import Moments, fit_linear, lasso_objective, moment_sums, solve
from tabreg.operators.preprocess import FeaturePreprocessor


def _state(spark, df, num, cat=(), scale=False):
    return FeaturePreprocessor(list(num), list(cat), scale_numerical=scale).fit(df)


def test_duplicate_column_gets_minimum_norm(spark):
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, 2.0, 4.0), (3.0, 3.0, 6.0)], "a double, b double, y double")
    st = _state(spark, df, ["a", "b"])
    m = fit_linear(st, df, "y")
    assert m.coef == pytest.approx([1.0, 1.0])
    assert m.intercept == pytest.approx(0.0, abs=1e-9)


def test_ridge_closed_form(spark):
    df = spark.createDataFrame([(-1.0, -2.0), (0.0, 0.0), (1.0, 2.0)], "x double, y double")
    m = fit_linear(_state(spark, df, ["x"]), df, "y", "ridge", {"alpha": 1.0})
    assert m.coef[0] == pytest.approx(4.0 / 3.0)


def test_lasso_soft_threshold(spark):
    df = spark.createDataFrame([(-1.0, -2.0), (0.0, 0.0), (1.0, 2.0)], "x double, y double")
    m = fit_linear(_state(spark, df, ["x"]), df, "y", "lasso", {"alpha": 1.0})
    assert m.coef[0] == pytest.approx(0.5)


def _random_frame(spark, n=300, seed=0):
    rng = np.random.default_rng(seed)
    x1, x2 = rng.normal(size=n), rng.uniform(0, 5, size=n)
    cats = rng.choice(["p", "q", "r"], size=n)
    g = rng.choice(["u", "v"], size=n)
    y = 3 * x1 - 2 * x2 + np.where(cats == "q", 4.0, 0.0) + np.where(g == "v", -1.0, 0.5) + rng.normal(scale=0.3, size=n)
    rows = [(i, float(a), float(b), str(c), str(d), float(t)) for i, (a, b, c, d, t) in enumerate(zip(x1, x2, cats, g, y))]
    return spark.createDataFrame(rows, "id long, x1 double, x2 double, c string, g string, y double")


def test_least_squares_matches_numpy_min_norm(spark):
    df = _random_frame(spark)
    st = FeaturePreprocessor(["x1", "x2"], ["c", "g"]).fit(df)
    m = fit_linear(st, df, "y")
    pdf = st.transform(df, keep=["y"]).toPandas()
    X = np.array(pdf["features"].tolist())
    y = pdf["y"].to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.pinv(Xc) @ yc
    assert np.allclose(m.coef, w, atol=1e-8)
    assert m.intercept == pytest.approx(y.mean() - X.mean(0) @ w)


def test_ridge_matches_numpy(spark):
    df = _random_frame(spark, seed=1)
    st = FeaturePreprocessor(["x1", "x2"], ["c", "g"]).fit(df)
    m = fit_linear(st, df, "y", "ridge", {"alpha": 10.0})
    pdf = st.transform(df, keep=["y"]).toPandas()
    X = np.array(pdf["features"].tolist())
    y = pdf["y"].to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + 10.0 * np.eye(X.shape[1]), Xc.T @ yc)
    assert np.allclose(m.coef, w, atol=1e-8)


def test_lasso_reaches_the_minimum(spark):
    df = _random_frame(spark, seed=2)
    st = FeaturePreprocessor(["x1", "x2"], ["c", "g"]).fit(df)
    mom = moment_sums(st, df, F.col("y"))[None]
    b, w = solve(mom, "lasso", {"alpha": 0.1})
    best = lasso_objective(mom, b, w, 0.1)
    rng = np.random.default_rng(0)
    for _ in range(200):
        w2 = w + rng.normal(scale=1e-3, size=len(w))
        b2 = mom.s[-1] / mom.n - float(np.dot(w2, mom.s[:-1] / mom.n + mom.shift[:-1]))
        assert lasso_objective(mom, b2, w2, 0.1) >= best - 1e-9


def test_fit_does_not_depend_on_partitioning(spark):
    df = _random_frame(spark, seed=3)
    st = FeaturePreprocessor(["x1", "x2"], ["c", "g"]).fit(df)
    a = fit_linear(st, df.repartition(1), "y")
    b = fit_linear(st, df.repartition(7), "y")
    assert np.allclose(a.coef, b.coef, atol=1e-9)


def test_scoring_plan_has_no_exchange_or_python(spark):
    df = _random_frame(spark, seed=4)
    st = FeaturePreprocessor(["x1", "x2"], ["c", "g"]).fit(df)
    m = fit_linear(st, df, "y")
    plan = df.select("id", m.raw_prediction(st, df).alias("p"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_a_very_rare_category_keeps_its_coefficient():
    """Moments of 10**11 rows in three categories with means 10, 20 and 50; the last has one row."""
    counts, means = np.array([5e10, 5e10 - 1, 1.0]), np.array([10.0, 20.0, 50.0])
    S = np.zeros((4, 4))
    S[:3, :3] = np.diag(counts)
    S[:3, 3] = S[3, :3] = counts * means
    S[3, 3] = (counts * means**2).sum()
    b, w = solve(Moments(counts.sum(), np.append(counts, (counts * means).sum()), S, np.zeros(4)))
    assert np.allclose(b + w, means, atol=1e-3)
    assert abs(w.sum()) < 1e-3  # of least norm
