"""Regression metrics as Spark aggregate expressions.

All requested metrics are computed in one aggregate, optionally grouped
(for example by fold). Division guards use `when`, because ANSI mode makes
double division by zero raise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRICS = ("rmse", "mae", "r2", "mape")
DEFAULT_METRICS = ("rmse", "mae", "r2", "mape")

# Smallest positive double step above 1; the floor of MAPE's denominator.
EPSILON = 2.220446049250313e-16


def check_metrics(metrics: Sequence[str] | None) -> list[str]:
    """The metric list with defaults applied; unknown names raise before any work."""
    names = list(DEFAULT_METRICS if metrics is None else metrics)
    unknown = [m for m in names if m not in METRICS]
    if unknown:
        raise ValueError(f"unknown metric(s) {unknown}; supported: {list(METRICS)}")
    return names


def metric_expr(name: str, y: Column, p: Column) -> Column:
    """Aggregate expression of one metric over label y and prediction p."""
    e = y - p
    if name == "rmse":
        return F.sqrt(F.avg(e * e))
    if name == "mae":
        return F.avg(F.abs(e))
    if name == "r2":
        n = F.count(y)
        sse = F.sum(e * e)
        sst = F.var_pop(y) * n
        constant = F.min(y) == F.max(y)
        return (
            F.when(n < 2, F.lit(float("nan")))
            .when(constant, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
            .otherwise(1 - sse / sst)
        )
    if name == "mape":
        ratio = F.when(y != 0, F.abs(e) / F.greatest(F.abs(y), F.lit(EPSILON)))
        return F.coalesce(F.avg(ratio), F.lit(float("inf")))
    raise ValueError(f"unknown metric {name!r}")


def evaluate(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    metrics: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
    with_rows: bool = False,
) -> DataFrame:
    """One row per group with one column per metric, in the order asked."""
    names = check_metrics(metrics)
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    aggs = [metric_expr(m, y, p).alias(m) for m in names]
    if with_rows:
        aggs = [F.count(F.lit(1)).alias("rows")] + aggs
    if group_by:
        return df.groupBy(*group_by).agg(*aggs)
    return df.agg(*aggs)


def metric_rows(df: DataFrame, label: str, prediction: str, metrics: Sequence[str] | None = None) -> DataFrame:
    """Metrics as (position, metric, value) rows, in the order asked."""
    names = check_metrics(metrics)
    wide = evaluate(df, label, prediction, names)
    pairs = [F.struct(F.lit(i).alias("position"), F.lit(m).alias("metric"), F.col(m).alias("value")) for i, m in enumerate(names)]
    return wide.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")
