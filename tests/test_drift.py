import math
import os
from collections import Counter

import numpy as np

from tabreg.operators.drift import distribution_drift
from tabreg.plans.monitoring import request_drift
from tabreg.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from tabreg.sources.tables import labelled_records, read_table


def _present(values):
    return [float(v) for v in values if v is not None and not math.isnan(v)]


def _largest_gap(a, b):
    a, b = _present(a), _present(b)
    if not a or not b:
        return None
    at = np.union1d(a, b)
    return np.abs(np.searchsorted(np.sort(a), at, "right") / len(a) - np.searchsorted(np.sort(b), at, "right") / len(b)).max()


def _half_difference(a, b):
    a, b, n, m = Counter(a), Counter(b), len(a), len(b)
    return sum(abs(a[v] / n - b[v] / m) for v in set(a) | set(b)) / 2


def _check(got, reference, current, numeric, categorical):
    """`current` is {group: rows as dicts}."""
    got = {(r[0], r["column"]): r for r in got.collect()}
    assert len(got) == len(current) * (len(numeric) + len(categorical))
    for g, rows in current.items():
        for c in numeric + categorical:
            ours, values = got[(g, c)], [r[c] for r in rows]
            want = (_largest_gap if c in numeric else _half_difference)(values, [r[c] for r in reference])
            missing = sum(v is None or v != v for v in values) / len(values)
            assert ours["rows"] == len(values) and math.isclose(ours["missing_share"], missing, abs_tol=1e-12)
            assert ours["distance"] is None if want is None else math.isclose(ours["distance"], want, abs_tol=1e-12), (g, c)


def test_small_groups_equal_brute_force(spark):
    nan = float("nan")
    reference = [(1.0, "a"), (2.0, "a"), (2.0, None), (5.0, "b"), (nan, "b"), (None, " a"), (-0.0, "")]
    groups = {
        "same": reference * 3,
        "above": [(9.0, "z"), (9.5, "z")],
        "below": [(-9.0, None)],
        "missing": [(None, None), (nan, "a")],
        "mixed": [(0.0, "a"), (2.0, "A"), (3.0, None), (5.0, "b")],
    }
    schema = "x double, s string"
    rows = [(g, *r) for g, part in groups.items() for r in part] + [(None, 1.0, "a")]
    got = distribution_drift(spark.createDataFrame(reference, schema), spark.createDataFrame(rows, f"g string, {schema}"), "g", ["x"], ["s"])
    as_rows = lambda part: [{"x": x, "s": s} for x, s in part]
    _check(got, as_rows(reference), {g: as_rows(part) for g, part in groups.items()}, ["x"], ["s"])
    assert {r["distance"] for r in got.where("g = 'same'").collect()} == {0.0}


def test_empty_reference(spark):
    schema = "x double, s string"
    got = distribution_drift(spark.createDataFrame([], schema), spark.createDataFrame([(1, 2.0, "a")], f"g int, {schema}"), "g", ["x"], ["s"])
    assert sorted((r["column"], r["rows"], r["distance"]) for r in got.collect()) == [("s", 1, None), ("x", 1, None)]


def test_days_of_requests(spark, data_root):
    folder = os.path.join(data_root, "odd")
    reference = labelled_records(spark, folder).toPandas().astype(object).to_dict("records")
    clean = lambda rows: [{k: None if k in CATEGORICAL_FEATURES and v != v else v for k, v in r.items()} for r in rows]
    days: dict = {}
    for r in read_table(spark, folder, "score_requests").toPandas().astype(object).to_dict("records"):
        days.setdefault(r["sent_at"].date(), []).append(r)
    _check(request_drift(spark, folder), clean(reference), {d: clean(rows) for d, rows in days.items()}, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
