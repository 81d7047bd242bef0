import math
import os

from pyspark.sql import functions as F

from tabreg.functions.metrics import evaluate
from tabreg.operators.backtest import backtest
from tabreg.operators.linear import fit_linear
from tabreg.operators.preprocess import FeaturePreprocessor

METRICS = ["rmse", "mae", "r2"]


def _year_by_year(rows, label, drop=()):
    """Each year's metrics from a preparation and model fitted for it alone."""
    years = sorted(r[0] for r in rows.select("year").distinct().collect())
    out = {}
    for y in years[1:]:
        train, test = rows.where(F.col("year") < y), rows.where(F.col("year") == y)
        state = FeaturePreprocessor().fit(train, exclude=[label, "year", *drop])
        scored = test.select(F.col(label).alias("label"), fit_linear(state, train, label).raw_prediction(state, test).alias("prediction"))
        out[y] = (train.count(), *evaluate(scored, metrics=METRICS, with_rows=True).first())
    return out


def _same(got, want):
    got = {r["year"]: tuple(r)[1:] for r in got.collect()}
    assert got.keys() == want.keys()
    for y, values in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-7) for a, b in zip(got[y], values)), (y, got[y], values)


def _odd_rows(spark):
    """Gaps, a constant column, a category that appears late and one that changes which is most frequent."""
    rows = []
    for i in range(240):
        year = 2001 + i % 4
        x = None if i % 7 == 0 else float(i * 37 % 101) + (year - 2001) * 5
        z = float("nan") if i % 11 == 0 else 3.0 if year < 2003 else float(i % 5)
        c = None if i % 13 == 0 else ["a", "b", "", "late"][i * 7 % (3 if year < 2004 else 4)] if year > 2001 else "b" if i % 3 else "a"
        rows.append((year, x, z, c, 2.0 * (x or 9.0) + (z if z == z else 1.0) + len(c or "xyz") + (i * 53 % 17)))
    return spark.createDataFrame(rows, "year int, x double, z double, c string, y double")


def test_equals_a_fit_for_every_year(spark):
    rows = _odd_rows(spark)
    _same(backtest(rows, "year", "y", ["x", "z"], ["c"], METRICS), _year_by_year(rows, "y"))


def test_later_rows_change_nothing_earlier(spark):
    rows = _odd_rows(spark)
    wild = rows.where("year = 2004").selectExpr("year", "x * 1e6 as x", "z", "concat(c, '!') as c", "-y * 1e6 as y")
    before = {r["year"]: tuple(r) for r in backtest(rows, "year", "y", ["x", "z"], ["c"], METRICS).where("year < 2004").collect()}
    after = {r["year"]: tuple(r) for r in backtest(rows.union(wild), "year", "y", ["x", "z"], ["c"], METRICS).where("year < 2004").collect()}
    assert before.keys() == after.keys() == {2002, 2003}
    assert all(math.isclose(a, b, rel_tol=1e-9) for y in before for a, b in zip(before[y], after[y]))


def test_one_year_scores_nothing(spark):
    assert backtest(_odd_rows(spark).where("year = 2001"), "year", "y", ["x"], ["c"], METRICS).collect() == []
