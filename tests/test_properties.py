"""Properties of folds and preparation on generated frames, odd rows included."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabreg.functions.folds import balanced_folds, hash_fold
from tabreg.operators.preprocess import FeaturePreprocessor

ROWS = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=40),
        st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-1e3, max_value=1e3, allow_nan=False)),
        st.one_of(st.none(), st.sampled_from(["a", "A", " a", "b.c", "é", "x y"])),
    ),
    min_size=6,
    max_size=40,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, x double, c string")


@SETTINGS
@given(rows=ROWS)
def test_hash_folds_cover_rows_and_keep_ids_together(spark, rows):
    df = _frame(spark, rows).withColumn("fold", hash_fold("id", 3, 11))
    got = df.collect()
    assert len(got) == len(rows)
    by_id = {}
    for r in got:
        assert 1 <= r["fold"] <= 3
        by_id.setdefault(r["id"], set()).add(r["fold"])
    assert all(len(v) == 1 for v in by_id.values())


@SETTINGS
@given(rows=ROWS)
def test_balanced_folds_are_exact_and_complete(spark, rows):
    df = _frame(spark, rows)
    out = balanced_folds(df, "id", 4, 3)
    sizes = {r["fold"]: r["count"] for r in out.groupBy("fold").count().collect()}
    n = len(rows)
    assert sum(sizes.values()) == n
    for f in range(1, 5):
        want = n // 4 + (1 if f <= n % 4 else 0)
        assert sizes.get(f, 0) == want


@SETTINGS
@given(rows=ROWS)
def test_indicator_blocks_sum_to_one_or_zero(spark, rows):
    df = _frame(spark, rows)
    present_c = [r for r in rows if r[2] is not None]
    present_x = [r for r in rows if r[1] is not None and not math.isnan(r[1])]
    if not present_c or not present_x:
        return
    state = FeaturePreprocessor(["x"], ["c"]).fit(df)
    feats = [r["features"] for r in state.transform(df).collect()]
    assert all(sum(f[1:]) == 1.0 for f in feats)
    other = spark.createDataFrame([(0, 1.0, "never seen"), (1, None, None)], "id long, x double, c string")
    sums = [sum(r["features"][1:]) for r in state.transform(other).collect()]
    assert sums == [0.0, 1.0]


@SETTINGS
@given(rows=ROWS)
def test_preparation_ignores_partitioning(spark, rows):
    df = _frame(spark, rows)
    if all(r[2] is None for r in rows) or all(r[1] is None or math.isnan(r[1]) for r in rows):
        return
    a = FeaturePreprocessor(["x"], ["c"]).fit(df.repartition(1))
    b = FeaturePreprocessor(["x"], ["c"]).fit(df.repartition(5, F.col("id")))
    assert a.state_rows() == b.state_rows() or all(
        (u[:5] == v[:5]) and all(p == q or (isinstance(p, float) and math.isclose(p, q, rel_tol=1e-12)) for p, q in zip(u, v))
        for u, v in zip(a.state_rows(), b.state_rows())
    )
