import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabreg.plans.validation import cv_score, oof_predictions
from tabreg.sources.tables import read_table


@pytest.mark.parametrize("scoring", ["neg_median_absolute_error", "explained_variance"])
def test_scores_follow_from_the_held_out_predictions(spark, data_root, scoring):
    folder = os.path.join(data_root, "sf0.001")
    rows = oof_predictions(spark, folder).toPandas()
    got = cv_score(spark, folder, scoring).first()["scores"]
    for fold, part in rows.groupby("fold"):
        error = part["exam_score"] - part["prediction"]
        want = np.median(np.abs(error)) if "median" in scoring else 1 - error.var(ddof=0) / part["exam_score"].var(ddof=0)
        assert np.isclose(got[fold - 1], want)


def test_constant_label_has_a_defined_score(spark, data_root, tmp_path):
    rows = read_table(spark, os.path.join(data_root, "sf0.001"), "exam_records").withColumn("exam_score", F.lit(50.0))
    rows.write.parquet(f"{tmp_path}/exam_records.parquet")
    # 1 if the errors are exactly constant, 0 if the fit left any rounding error.
    scores = cv_score(spark, str(tmp_path), "explained_variance").first()["scores"]
    assert len(scores) == 5 and set(scores) <= {0.0, 1.0}
