"""Hard negatives for contrastive training, by a secondary sort of scored pairs.

A score is the integer inner product of two quantised vectors. An anchor's
positives are the best-scoring rows of its own label. For each positive the
negatives wanted are the best rows of other labels that score well, but not as
well as the positive: above a lower and below an upper share of its score. Rows
above the upper share are probably positives with a wrong label.

Anchors and rows are dealt out to cells of bounded size. Every pair meets in
exactly one cell, where one matrix product scores all of them. A cell passes on
only what can still be among the first: its best positives of each anchor, and,
once the positives are known, its best rows in each positive's window.

These pairs are shuffled by anchor and sorted by (anchor, descending score, id)
within their partitions. One pass over the sorted pairs opens a window at each
positive, hands every negative to the windows it falls into, and is done with
an anchor when the next one begins, so no anchor's pairs are ever held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabreg.llm.tables import written

POSITIVES = 5
NEGATIVES = 3
LOWER_PERCENT = 50
UPPER_PERCENT = 95
LEVELS = 256
ROWS_PER_CELL = 4096
_PAIRS = "anchor_id long, score long, id long, positive boolean"
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def quantised(vectors: DataFrame) -> DataFrame:
    """(id, label, v) of the rows that take part, each component x as floor(LEVELS * x).

    Left out are rows with a null id or label, a null vector, or a null or
    non-finite component. Of rows that share an id, the one of smallest label
    and vector stays.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull()).where(finite)
    whole = F.transform(x, lambda c: F.floor(c * LEVELS).cast("long"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("v"))).alias("r")).select("id", "r.*")


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _scores(anchors: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    width = max([1, *anchors["v"].map(len), *rows["v"].map(len)])
    a, r = _matrix(anchors["v"], width), _matrix(rows["v"], width)
    # Floating numbers hold these sums exactly up to 2**53, and multiply much faster.
    exact = float(np.abs(a).max(initial=0)) * float(np.abs(r).max(initial=0)) * width < 2**53
    return (a.astype(float) @ r.T.astype(float)).astype(np.int64) if exact else a @ r.T


def _in_cells(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, pairs_of) -> DataFrame:
    """What `pairs_of(label, scores, ids, labels, anchor)` finds, over cells in which every anchor meets every row once."""
    tall, wide = -(-max(n_anchors, 1) // ROWS_PER_CELL), -(-max(n_rows, 1) // ROWS_PER_CELL)

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        df = df.select([F.col(c).alias(c) for c in df.columns])  # both sides may come from one table
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    def cell(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        ids, labels = rows["id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64)
        found = [np.zeros((0, 4), np.int64)]
        for at in range(0, len(anchors), 256):
            part = anchors.iloc[at : at + 256]
            for anchor, scores in zip(part.itertuples(), _scores(part, rows) if len(rows) else []):
                order = np.argsort(-scores, kind="stable")
                order = order[ids[order] != anchor.id]
                for chosen, positive in pairs_of(anchor, scores[order], labels[order]):
                    picked = order[chosen]
                    found.append(np.column_stack([np.full(len(picked), anchor.id), scores[picked], ids[picked], np.full(len(picked), positive)]))
        out = pd.DataFrame(np.concatenate(found), columns=["anchor_id", "score", "id", "positive"])
        return out.astype({"positive": bool})

    left = dealt(anchors, "tall", tall, "wide", wide).groupBy("tall", "wide")
    return left.cogroup(dealt(rows, "wide", wide, "tall", tall).groupBy("tall", "wide")).applyInPandas(cell, _PAIRS)


def _best_positives(anchor, scores: np.ndarray, labels: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    yield np.flatnonzero(labels == anchor.label)[:POSITIVES], True


def _best_negatives(anchor, scores: np.ndarray, labels: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    """The first negatives in the window of each of the anchor's positive scores."""
    chosen = set()
    other = np.flatnonzero(labels != anchor.label)
    high = 100 * scores[other]
    for positive in set(anchor.positives):
        fits = np.flatnonzero((LOWER_PERCENT * positive <= high) & (high <= UPPER_PERCENT * positive))
        chosen.update(other[fits[:NEGATIVES]].tolist())
    yield np.array(sorted(chosen), np.int64), False


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One pass over pairs sorted by anchor, descending score and id; only the current anchor's open windows are held."""
    current, windows = None, []
    for batch in batches:
        out = []
        for anchor, score, row, positive in zip(*(c.to_pylist() for c in batch.columns)):
            if anchor != current:
                current, windows = anchor, []
            if positive:
                windows.append([row, score, 0])
                continue
            for window in windows:
                if window[2] < NEGATIVES and LOWER_PERCENT * window[1] <= 100 * score <= UPPER_PERCENT * window[1]:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], row, window[1], score))
        columns = list(zip(*out)) or [()] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in _FOUND.split(", ")])


def hard_negatives(vectors: DataFrame, every: int) -> DataFrame:
    """The first negatives of each anchor and positive, best first.

    `vectors` has vec_id, embedding and label; anchors are the rows whose id is
    divisible by `every`. Equal scores are ordered by id. See `quantised` for
    rows that are left out. A window of a negative positive score is empty, and
    anchors without positives or negatives give no rows.
    """
    rows = written(quantised(vectors), "vectors")
    anchors = rows.where(F.col("id") % every == 0)
    sizes = rows.agg(F.count_if(F.col("id") % every == 0).alias("anchors"), F.count(F.lit(1)).alias("rows")).collect()[0]
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id"))
    positives = written(_in_cells(anchors, rows, *sizes, _best_positives).withColumn("place", place).where(F.col("place") <= POSITIVES).drop("place"), "positives")
    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    negatives = _in_cells(anchors.join(scores, "id"), rows, *sizes, _best_negatives)
    # A positive comes before the negatives of its score; its window lies below it.
    dealt = positives.union(negatives).repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")
    return dealt.mapInArrow(_open_windows, _FOUND)
