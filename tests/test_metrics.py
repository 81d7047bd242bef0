import math

import pytest

from tabreg.functions.metrics import evaluate, metric_rows


def _eval(spark, ys, ps, metrics=None):
    df = spark.createDataFrame(list(zip(ys, ps)), "label double, prediction double")
    return evaluate(df, metrics=metrics).collect()[0].asDict()


def test_four_metrics(spark):
    r = _eval(spark, [0.0, 2.0, 4.0], [1.0, 1.0, 5.0])
    assert r["rmse"] == pytest.approx(1.0)
    assert r["mae"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(0.625)
    assert r["mape"] == pytest.approx(0.375)


def test_constant_label_r2(spark):
    assert _eval(spark, [1.0, 1.0], [1.0, 1.0], ["r2"])["r2"] == 1.0
    assert _eval(spark, [1.0, 1.0], [2.0, 1.0], ["r2"])["r2"] == 0.0


def test_r2_single_row_is_nan(spark):
    assert math.isnan(_eval(spark, [3.0], [1.0], ["r2"])["r2"])


def test_mape_all_zero_labels_is_infinite(spark):
    assert _eval(spark, [0.0, 0.0], [1.0, 2.0], ["mape"])["mape"] == math.inf


def test_mape_skips_zero_labels(spark):
    assert _eval(spark, [0.0, 2.0], [5.0, 1.0], ["mape"])["mape"] == pytest.approx(0.5)


def test_unknown_metric_raises_before_work(spark):
    df = spark.createDataFrame([(1.0, 1.0)], "label double, prediction double")
    with pytest.raises(ValueError, match="rmsle"):
        evaluate(df, metrics=["rmse", "rmsle"])


def test_metric_rows_keep_requested_order(spark):
    df = spark.createDataFrame([(0.0, 1.0), (2.0, 1.0), (4.0, 5.0)], "label double, prediction double")
    rows = metric_rows(df, "label", "prediction", ["r2", "rmse"]).orderBy("position").collect()
    assert [r["metric"] for r in rows] == ["r2", "rmse"]
