"""Jobs on tables in several files, very long fields and constant columns; all rows are made up."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tabreg.functions.folds import id_hash
from tabreg.operators.boosting import fit_boosted
from tabreg.operators.encoding import TargetEncoder
from tabreg.operators.preprocess import FeaturePreprocessor
from tabreg.plans import  validation
from tabreg.plans.bundle import Bundle, load_bundle, save_bundle
from tabreg.plans.jobs import train_default
from tabreg.session import run_folder


@pytest.mark.parametrize("strategy", ["median", "mean", "most_frequent"])
@pytest.mark.parametrize("value", [0.1, 5.3])
def test_constant_columns_with_gaps_scale_to_zero(spark, strategy, value):
    df = spark.createDataFrame([(value if i % 3 else None, float(i)) for i in range(301)], "c double, x double")
    state = FeaturePreprocessor(["c", "x"], [], impute_strategy=strategy).fit(df)
    assert {r.features[0] for r in state.transform(df).collect()} == {0.0}


def test_saved_trees_score_like_the_fitted_ones_and_name_missing_columns(spark):
    df = spark.createDataFrame([(i, i % 7.0, "ab"[i % 2], float(i % 7 + 3 * (i % 2))) for i in range(200)], "id long, x double, c string, y double")
    state = FeaturePreprocessor(["x"], ["c"]).fit(df)
    model = fit_boosted(spark, state, df, "y", "id", "gbdt", {"n_estimators": 5})
    path = run_folder(spark, "trees")
    save_bundle(spark, Bundle(state, model, {}), path)
    bundle = load_bundle(spark, path)
    want = {r.id: r.prediction for r in model.predict_frame(state, df, ["id"]).collect()}
    odd = df.select("y", "c", "x", "id").withColumn("extra", F.lit(1))
    assert {r.id: r.prediction for r in bundle.score(odd).collect()} == want
    with pytest.raises(ValueError, match=r"\['x'\]"):
        bundle.score(df.drop("x"))


def test_target_means_of_many_categories(spark):
    train = spark.range(6000).select(F.concat(F.lit("v"), F.col("id") % 3000).alias("c"), F.col("id").cast("double").alias("y"))
    coded = TargetEncoder(["c"], "y").fit(train).encode(spark.createDataFrame([(1, "v5"), (2, None), (3, "new"), (3, "v5")], "id long, c string"), ["id"])
    assert sorted(tuple(r) for r in coded.collect()) == [(1, 1505.0), (2, 2999.5), (3, 1505.0), (3, 2999.5)]


def test_holdout_sides_add_up(spark, sf0001):
    sizes = {r.split: (r.rows, r.ids) for r in validation.holdout_split_sizes(spark, sf0001).collect()}
    assert tuple(a + b for a, b in zip(sizes["train"], sizes["holdout"])) == sizes["all"]
    hashes = [r.h for r in spark.range(2000).select(id_hash("id", 42).alias("h")).collect()]
    assert spark.range(2000).where(validation.holdout_side() == "holdout").count() == sum(h < 0.2 * 2**32 for h in hashes)
