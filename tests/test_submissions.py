import os

import numpy as np
import pytest

from tabreg.operators.boosting import fit_several
from tabreg.operators.preprocess import FeaturePreprocessor
from tabreg.plans import jobs, preparation
from tabreg.sources.tables import read_table


def test_fill_counts_and_present_values_add_up(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = jobs.read_table(spark, folder, "exam_records").toPandas()
    rows = rows[rows["exam_score"].notna()]
    got = {r["column"]: (r["rule"], r["filled"]) for r in preparation.category_fill_counts(spark, folder).collect()}
    assert len(got) == 11
    for column, (rule, filled) in got.items():
        assert filled == rows[column].isna().sum()
        assert rule == ("median" if rows[column].dtype.kind in "fi" else "most_frequent")


def test_importance_is_measured_as_each_kind_does(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (400, 3))
    rows = spark.createDataFrame([(i, *map(float, a), float(a[0] * 3 + a[1] ** 2)) for i, a in enumerate(x.tolist())], "id long, a double, b double, c double, y double")
    state = FeaturePreprocessor(["a", "b", "c"], []).fit(rows)
    few = {"n_estimators": 2}
    for model in fit_several(spark, state, rows, "y", "id", {"gbdt": few, "xgboost": few, "lightgbm": few}):
        splits, gains = model.split_gains()
        assert splits.sum() == sum(f >= 0 for t in model.trees for f in t.feature)
        per_split = [g / s if s else 0.0 for g, s in zip(gains, splits)]
        expected = {"gbdt": gains / gains.sum(), "xgboost": np.array(per_split) / sum(per_split), "lightgbm": splits}[model.model_type]
        assert model.importance() == pytest.approx(list(expected))
