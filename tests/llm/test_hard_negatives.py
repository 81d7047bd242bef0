import math

import numpy as np
import pytest

from tabreg.llm import hard_negatives


def _plain(rows, every):
    """Every pair scored and looked through, anchor by anchor."""
    live = {}
    for i, v, label in sorted((r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None), key=lambda r: (r[0], r[2])):
        if all(c is not None and math.isfinite(c) for c in v):
            live.setdefault(i, (label, [math.floor(256 * c) for c in v]))
    out = set()
    for a, (label, v) in live.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in live.items() if i != a)
        for ps, p, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -ps <= 100 * -s <= 95 * -ps]
            out.update((a, p, rank, n, -ps, s) for rank, (n, s) in enumerate(fits[:3], 1))
    return out


@pytest.mark.parametrize("cell", [4096, 37])
def test_equals_looking_through_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_CELL", cell)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=4), 1)], int(rng.integers(3))) for i in range(300)]
    rows += [(1000 + i, [0.5, 0.5, 0.0, 0.0], i % 2) for i in range(40)]  # ties
    rows += [
        (400, None, 1), (410, [1.0, None, 1.0, 1.0], 1), (420, [1.0, float("nan"), 1.0, 1.0], 1), (430, [1.0, float("inf"), 0.0, 0.0], 1),
        (440, [1.0] * 4, None), (None, [1.0] * 4, 1), (450, [], 1), (460, [2.0, 1.0], 2), (10, rows[10][1], rows[10][2]), (470, [-1.0] * 4, 9),
    ]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in frame.collect()]
    got = [tuple(r) for r in hard_negatives.hard_negatives(frame, 10).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == _plain(rows, 10)


def test_no_vectors(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 10).count() == 0
