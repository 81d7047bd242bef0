import math

import numpy as np
import pytest

from tabreg.operators.preprocess import FeaturePreprocessor, PreparedState
from tabreg.operators.quantiles import exact_quantiles


def _frame(spark, xs):
    return spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id long, x double")


def test_mean_and_median_fill_skip_null_and_nan(spark):
    df = _frame(spark, [1.0, 2.0, 3.0, 10.0, None, float("nan")])
    mean = FeaturePreprocessor(["x"], [], impute_strategy="mean").fit(df)
    median = FeaturePreprocessor(["x"], [], impute_strategy="median").fit(df)
    assert mean.numeric[0].fill == pytest.approx(4.0)
    assert median.numeric[0].fill == pytest.approx(2.5)


def test_mode_fill_ties_to_smallest(spark):
    df = spark.createDataFrame([(2.0, "b"), (2.0, "b"), (1.0, "a"), (1.0, "a"), (None, None)], "x double, c string")
    st = FeaturePreprocessor(["x"], ["c"], impute_strategy="most_frequent").fit(df)
    assert st.numeric[0].fill == 1.0
    assert st.categorical[0].fill == "a"


def test_constant_strategy_fills_zero(spark):
    st = FeaturePreprocessor(["x"], [], impute_strategy="constant").fit(_frame(spark, [1.0, None, 3.0]))
    assert st.numeric[0].fill == 0.0


def test_scale_is_population_std_after_fill(spark):
    st = FeaturePreprocessor(["x"], []).fit(_frame(spark, [1.0, 2.0, 3.0, 10.0]))
    assert st.numeric[0].center == pytest.approx(4.0)
    assert st.numeric[0].scale == pytest.approx(3.535534, rel=1e-6)


def test_constant_column_scales_to_zero(spark):
    df = _frame(spark, [5.0, 5.0, 5.0])
    st = FeaturePreprocessor(["x"], []).fit(df)
    out = st.transform(df, keep=["id"]).collect()
    assert all(r["features"] == [0.0] for r in out)


def test_one_hot_sorted_and_unseen_is_zero(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",)], "c string")
    st = FeaturePreprocessor([], ["c"]).fit(train)
    test = spark.createDataFrame([(1, "a"), (2, "z")], "id long, c string")
    rows = {r["id"]: r["features"] for r in st.transform(test, keep=["id"]).collect()}
    assert rows[1] == [1.0, 0.0, 0.0]
    assert rows[2] == [0.0, 0.0, 0.0]
    assert st.feature_names == ["c_a", "c_b", "c_c"]


def test_case_and_dots_make_distinct_categories(spark):
    train = spark.createDataFrame([("b.sc",), ("a",), ("A",)], "course string")
    st = FeaturePreprocessor([], ["course"]).fit(train)
    assert st.feature_names == ["course_A", "course_a", "course_b.sc"]


def test_all_missing_feature_raises(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, None, "b")], "id long, x double, c string")
    with pytest.raises(ValueError, match="x"):
        FeaturePreprocessor(["x"], ["c"]).fit(df)


def test_type_detection_drops_boolean_and_timestamp(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, "s", True, dt.datetime(2020, 1, 1))], "n long, s string, b boolean, t timestamp")
    assert FeaturePreprocessor().roles(df) == (["n"], ["s"])


def test_extra_and_reordered_columns_are_ignored(spark):
    train = spark.createDataFrame([(1.0, "a"), (3.0, "b")], "x double, c string")
    st = FeaturePreprocessor(["x"], ["c"]).fit(train)
    other = spark.createDataFrame([("b", 9, 3.0)], "c string, extra int, x double")
    assert st.transform(other).collect()[0]["features"] == pytest.approx([1.0, 0.0, 1.0])


def test_save_and_load_round_trip(spark, tmp_path):
    train = spark.createDataFrame([(1.0, "a"), (None, "b"), (3.0, None)], "x double, c string")
    st = FeaturePreprocessor(["x"], ["c"]).fit(train)
    st.save(spark, str(tmp_path / "prep"))
    loaded = PreparedState.load(spark, str(tmp_path / "prep"))
    assert loaded.state_rows() == st.state_rows()
    a = st.transform(train).collect()
    b = loaded.transform(train).collect()
    assert a == b


@pytest.mark.parametrize("n", [1, 2, 7, 500])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    xs = np.round(rng.normal(size=n) * 10, 1)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got, counts = exact_quantiles(df, ["x"], probs, accuracy=50, max_candidates=5)
    assert counts["x"] == n
    for q in probs:
        assert got[("x", q)] == pytest.approx(float(np.quantile(xs, q)), abs=1e-12)


def test_exact_quantile_of_empty_column_is_none(spark):
    df = spark.createDataFrame([(None,)], "x double")
    got, counts = exact_quantiles(df, ["x"], [0.5])
    assert counts["x"] == 0 and got[("x", 0.5)] is None


def test_category_cap_stops_before_collecting(spark):
    df = spark.createDataFrame([(str(i),) for i in range(50)], "c string")
    with pytest.raises(ValueError, match="c"):
        FeaturePreprocessor([], ["c"], max_categories=10).fit(df)


def test_nan_is_missing_at_transform(spark):
    train = _frame(spark, [1.0, 3.0])
    st = FeaturePreprocessor(["x"], [], scale_numerical=False).fit(train)
    out = st.transform(_frame(spark, [float("nan")])).collect()[0]["features"]
    assert out == [2.0] and not math.isnan(out[0])
