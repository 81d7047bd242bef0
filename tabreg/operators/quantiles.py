"""Exact quantiles without holding a column in one buffer.

`percentile` keeps every distinct value of a column in a single aggregation
buffer, which does not scale to continuous columns over billions of rows.
Here an approximate-percentile pass first brackets the wanted rank, then a
second pass counts only the distinct values inside the bracket plus the
rows below it. At most `max_candidates` (value, count) rows reach the
driver; a bracket that is too wide is narrowed by another approximate pass
over the bracketed rows only, which shrinks it about `accuracy / 4` times.

The quantile at probability q is the value at 0-based position q * (n - 1)
of the sorted present values, interpolating linearly between neighbours;
q = 0.5 with an even count is the mean of the two middle values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10000
MAX_CANDIDATES = 200_000

# Schema shared by every entry of the counting pass:
# k (which bracket or column), kind (0 below, 1 inside), v (double), s (string).


def positions(n: int, q: float) -> tuple[int, int, float]:
    h = q * (n - 1)
    a = int(math.floor(h))
    return a, int(math.ceil(h)), h - a


def bracket_aggs(columns: Sequence[str], probs: Sequence[float], accuracy: int = ACCURACY) -> list[Column]:
    """First-pass aggregates: present count and approximate bracket per column."""
    margin = 2.0 / accuracy
    out = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`")
        ps = []
        for q in probs:
            ps += [max(0.0, q - margin), min(1.0, q + margin)]
        out += [F.count(x).alias(f"_qn{i}"), F.percentile_approx(x, ps, accuracy).alias(f"_qp{i}")]
    return out


def brackets_from_row(row: dict, columns: Sequence[str], probs: Sequence[float]):
    counts = {c: int(row[f"_qn{i}"]) for i, c in enumerate(columns)}
    brackets = {}
    for i, c in enumerate(columns):
        if counts[c] == 0:
            continue
        approx = row[f"_qp{i}"]
        for j, q in enumerate(probs):
            brackets[(c, float(q))] = (float(approx[2 * j]), float(approx[2 * j + 1]))
    return counts, brackets


def bracket_entries(brackets: dict, key_of: dict) -> list[Column]:
    """Counting-pass entries for each bracket: below rows and inside values."""
    out = []
    for key, (lo, hi) in brackets.items():
        x = F.col(f"`{key[0]}`")
        kind = F.when(x < F.lit(lo), F.lit(0)).when(x <= F.lit(hi), F.lit(1))
        out.append(
            F.struct(
                F.lit(key_of[key]).alias("k"),
                kind.alias("kind"),
                F.when(kind == 1, x).alias("v"),
                F.lit(None).cast("string").alias("s"),
            )
        )
    return out


def count_entries(df: DataFrame, entries: Sequence[Column], limit: int):
    """Run the counting pass: (k, kind, v, s) -> count, at most `limit` rows."""
    grouped = (
        df.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.*")
        .filter(F.col("kind").isNotNull())
        .groupBy("k", "kind", "v", "s")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    rows = grouped.limit(limit + 1).collect()
    return rows, len(rows) > limit


def resolve(brackets: dict, key_of: dict, counts: dict, rows, truncated: bool):
    """Quantiles whose bracket holds the wanted ranks; the rest are returned as pending."""
    per = {key_of[k]: {"below": 0, "vals": []} for k in brackets}
    for r in rows:
        if r["k"] not in per:
            continue
        if r["kind"] == 0:
            per[r["k"]]["below"] += int(r["cnt"])
        else:
            per[r["k"]]["vals"].append((float(r["v"]), int(r["cnt"])))
    found, pending = {}, {}
    for key, (lo, hi) in brackets.items():
        if truncated:
            pending[key] = (lo, hi, True)
            continue
        c, q = key
        a, b, frac = positions(counts[c], q)
        below = per[key_of[key]]["below"]
        vals = sorted(per[key_of[key]]["vals"])
        inside = sum(cnt for _, cnt in vals)
        if not (below <= a and below + inside > b):
            pending[key] = (-math.inf, math.inf, False)
            continue
        va = vb = None
        pos = below
        for v, cnt in vals:
            if va is None and pos + cnt > a:
                va = v
            if pos + cnt > b:
                vb = v
                break
            pos += cnt
        found[key] = va + frac * (vb - va) if frac else va
    return found, pending


def narrow(df: DataFrame, key, lo: float, hi: float, n: int, accuracy: int, max_candidates: int = MAX_CANDIDATES):
    """A tighter bracket from an approximate pass over the bracketed rows only
    (the bracket itself when it already holds few enough rows)."""
    c, q = key
    x = F.col(f"`{c}`")
    a, b, _ = positions(n, q)
    r = df.agg(
        F.count(F.when(x < F.lit(lo), 1)).alias("below"),
        F.count(F.when((x >= F.lit(lo)) & (x <= F.lit(hi)), 1)).alias("inside"),
    ).collect()[0]
    below, inside = int(r["below"]), int(r["inside"])
    if inside <= max_candidates:
        return lo, hi
    margin = 2.0 / accuracy
    p_lo = max(0.0, (a - below) / max(inside, 1) - margin)
    p_hi = min(1.0, (b - below + 1) / max(inside, 1) + margin)
    sub = df.filter((x >= F.lit(lo)) & (x <= F.lit(hi)))
    v = sub.agg(F.percentile_approx(x, [p_lo, p_hi], accuracy).alias("p")).collect()[0]["p"]
    return float(v[0]), float(v[1])


def finish(df: DataFrame, pending: dict, counts: dict, accuracy: int = ACCURACY, max_candidates: int = MAX_CANDIDATES):
    """Resolve pending brackets, narrowing those that were too wide."""
    found = {}
    rounds = 0
    while pending:
        brackets = {}
        for key, (lo, hi, wide) in pending.items():
            brackets[key] = narrow(df, key, lo, hi, counts[key[0]], accuracy, max_candidates) if wide else (lo, hi)
        key_of = {k: i for i, k in enumerate(brackets)}
        rows, truncated = count_entries(df, bracket_entries(brackets, key_of), max_candidates * len(brackets))
        got, pending = resolve(brackets, key_of, counts, rows, truncated)
        found.update(got)
        rounds += 1
        if rounds > 12:
            raise RuntimeError("exact quantile search did not converge")
    return found


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    accuracy: int = ACCURACY,
    max_candidates: int = MAX_CANDIDATES,
) -> tuple[dict, dict]:
    """({(column, q): value, None when the column is empty}, {column: present count})."""
    columns, probs = list(columns), [float(q) for q in probs]
    row = df.agg(*bracket_aggs(columns, probs, accuracy)).collect()[0].asDict()
    counts, brackets = brackets_from_row(row, columns, probs)
    key_of = {k: i for i, k in enumerate(brackets)}
    result = {(c, q): None for c in columns for q in probs}
    if brackets:
        rows, truncated = count_entries(df, bracket_entries(brackets, key_of), max_candidates * len(brackets))
        found, pending = resolve(brackets, key_of, counts, rows, truncated)
        result.update(found)
        result.update(finish(df, pending, counts, accuracy, max_candidates))
    return result, counts
