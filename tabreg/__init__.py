"""tabreg: tabular regression on Spark.

Load and validate exam-style tables, prepare features (impute, scale,
one-hot), fit linear and boosted regressors, cross-validate them, save a
bundle and score new rows in batch or as a stream. Every step is a Spark
DataFrame job; only fitted state (fills, scales, vocabularies,
coefficients, tree nodes) is brought to the driver, and its size does not
grow with the row count.
"""

from tabreg.operators.preprocess import FeaturePreprocessor, PreparedState
from tabreg.operators.linear import LinearModel, fit_linear
from tabreg.functions.metrics import evaluate, METRICS

__all__ = [
    "FeaturePreprocessor",
    "PreparedState",
    "LinearModel",
    "fit_linear",
    "evaluate",
    "METRICS",
]
