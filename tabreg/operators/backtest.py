"""Least squares for every period of a table, fitted on the periods before it.

Fitting each period's preparation and model by itself would read the early
rows again and again. Here one pass sums the cross-products of every period
over features that need no fitting: each number, a flag for its gap, and one
indicator per category, null being one too. Sums of periods
add up, and the preparation of any training span (median fill, scaling, most
frequent category for gaps) is a linear map of these features. So each model
follows from running sums, and the number of passes doesn't grow with the
number of periods.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.functions.metrics import evaluate
from tabreg.functions.missing import present_double
from tabreg.operators import quantiles as Q
from tabreg.operators.linear import Moments, indexed_frame, indexed_prediction, moment_sums, solve
from tabreg.operators.preprocess import MAX_CATEGORIES, CategoricalState, NumericState, PreparedState, category_states, check_cardinality

GAP = ""  # a missing category; present ones are marked by a leading "="


@dataclass
class PeriodModel:
    """Coefficients over the unfitted features, and the number of rows fitted."""

    intercept: float
    coef: np.ndarray
    n_samples: int


def _unfitted(rows: DataFrame, period: str, label: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    numbers = [present_double(rows, c) for c in numeric]
    return rows.select(
        F.col(f"`{period}`").cast("int").alias("_period"),
        F.col(f"`{label}`").cast("double").alias("_label"),
        *[x.alias(f"_v{i}") for i, x in enumerate(numbers)],
        *[F.when(x.isNull(), 1.0).otherwise(0.0).alias(f"_m{i}") for i, x in enumerate(numbers)],
        *[F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit(GAP)).alias(f"_c{j}") for j, c in enumerate(categorical)],
    )


def _medians(frame: DataFrame, periods: Sequence[int], n_numeric: int) -> dict[tuple[int, int], float]:
    """{(period, number's position): exact median over all earlier periods}; 0 where no value is present."""
    spans = [(p, i) for p in periods for i in range(n_numeric)]
    if not spans:
        return {}
    names = [f"_before{p}_{i}" for p, i in spans]
    columns = [F.when(F.col("_period") < p, F.col(f"_v{i}")).alias(name) for (p, i), name in zip(spans, names)]
    found, _ = Q.exact_quantiles(frame.select(*columns), names, [0.5])
    return {span: found[(name, 0.5)] or 0.0 for span, name in zip(spans, names)}


def _preparation_map(m: Moments, state: PreparedState, fills: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """The matrix and offsets that turn unfitted features into those prepared on the rows of `m`."""
    d, p = state.n_features, len(fills)
    A, c = np.zeros((d, d)), np.zeros(d)
    mean = m.s[:d] / m.n
    cov = m.S[:d, :d] / m.n - np.outer(mean, mean)
    for i, fill in enumerate(fills):
        s = state.numeric[i]
        row = np.zeros(d)
        row[i], row[p + i] = s.scale, fill - s.center
        center, variance = float(row @ mean), float(row @ cov @ row)
        if variance > 1e-12 * float(row**2 @ (np.diag(m.S)[:d] / m.n)):  # a constant column stays zero
            A[i], c[i] = row / np.sqrt(variance), -center / np.sqrt(variance)
    for s, start in zip(state.categorical, state.category_offsets()):
        counts = m.s[start : start + len(s.vocabulary)]
        seen = [j for j, v in enumerate(s.vocabulary) if v != GAP and counts[j] > 0.5]
        for j in seen:
            A[start + j, start + j] = 1.0
        if seen and GAP in s.vocabulary:
            most = max(seen, key=lambda j: (round(counts[j]), -j))  # ties go to the smallest
            A[start + most, start + s.vocabulary.index(GAP)] = 1.0
    return A, c


def _fit(m: Moments, state: PreparedState, fills: Sequence[float]) -> PeriodModel:
    """Least squares on the prepared features, stated over the unfitted ones."""
    A, c = _preparation_map(m, state, fills)
    d = len(c)
    B, e = np.eye(d + 1), np.append(c, 0.0)
    B[:d, :d] = A
    s = B @ m.s
    prepared = Moments(m.n, s + m.n * e, B @ m.S @ B.T + np.outer(s, e) + np.outer(e, s) + m.n * np.outer(e, e), np.append(np.zeros(d), m.shift[d]))
    b, w = solve(prepared, "lr")
    return PeriodModel(b + float(w @ c), A.T @ w, int(round(m.n)))


def backtest(rows: DataFrame, period: str, label: str, numeric: Sequence[str], categorical: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Score every period but the earliest by least squares fitted on all earlier ones.

    One row per scored period: the period, train_rows, rows and the metrics.
    Periods are integers; period and label must be present in every row. A
    category that is new in a period counts for nothing there, and so does a
    column without any earlier value.
    """
    frame = _unfitted(rows, period, label, numeric, categorical)
    first = [F.avg("_label").alias("_label")]
    first += [x for i in range(len(numeric)) for x in (F.avg(f"_v{i}").alias(f"_mean{i}"), F.stddev_pop(f"_v{i}").alias(f"_std{i}"))]
    found = sorted(frame.groupBy("_period").agg(*first).collect(), key=lambda r: r["_period"])
    scored = [r["_period"] for r in found[1:]]
    spark, kept = rows.sparkSession, [period, "train_rows", "rows", *metrics]
    if not scored:
        return spark.createDataFrame([], ", ".join([f"`{period}` int", "train_rows long", "rows long"] + [f"{m} double" for m in metrics]))

    # Numbers are shifted and scaled by the earliest period, so that later rows can't touch earlier results.
    texts = [f"_c{j}" for j in range(len(categorical))]
    if texts:
        check_cardinality(frame, texts, MAX_CATEGORIES + 1)
    start = found[0]
    state = PreparedState(
        [NumericState(f"_v{i}", start[f"_mean{i}"] or 0.0, start[f"_mean{i}"] or 0.0, start[f"_std{i}"] or 1.0) for i in range(len(numeric))]
        + [NumericState(f"_m{i}", 0.0, 0.0, 1.0) for i in range(len(numeric))],
        [CategoricalState(s.name, GAP, s.vocabulary) for s in category_states(frame, texts, MAX_CATEGORIES + 1)] if texts else [],
    )
    medians = _medians(frame, scored, len(numeric))
    indexed = indexed_frame(state, frame, F.col("_label"), F.col("_period"))
    sums = moment_sums(state, indexed, F.col("_y"), start["_label"])

    models, earlier = {}, sums[start["_period"]]
    for p in scored:
        models[p] = _fit(earlier, state, [medians[(p, i)] for i in range(len(numeric))])
        earlier = earlier + sums[p]
    later = indexed.where(F.col("_g") > start["_period"])
    predicted = later.select(F.col("_g").alias(period), F.col("_y").alias("label"), indexed_prediction(models, state, F.col("_g")).alias("prediction"))
    sizes = spark.createDataFrame([(p, m.n_samples) for p, m in models.items()], f"`{period}` int, train_rows long")
    return evaluate(predicted, "label", "prediction", metrics, group_by=[period], with_rows=True).join(F.broadcast(sizes), period).select(*kept)
