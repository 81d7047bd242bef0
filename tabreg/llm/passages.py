"""Remove passages that repeat across documents, also with some words changed.

Long word sequences whose hash is the lowest of its neighbourhood are seeds: a
passage pasted into another text has the same ones there. Each seed points to
the first places where its words stand. Around these the two texts are compared
shingle by shingle, so a passage is judged as a whole and goes to its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tabreg.llm.hashes import mixed, shingle_hashes, window_minima, word_hashes
from tabreg.llm.tables import per_batch, texts, written
from tabreg.sources.tables import read_table

SHINGLE_WORDS = 5
WINDOW = 16
LEAST_WORDS = 30
#: Passages of equal length with a Jaccard similarity of 0.8 share 8 of 9 shingles.
SHARED = 8
#: A seed's words, and how many neighbouring ones compete. Two passages of that similarity have 22 equal words in a row, so they share a seed.
SEED_WORDS = 12
SEED_WINDOW = 11
#: Words after a seed's start that tell its places apart; every repeat of 30 words has a seed with so many words behind it.
WIDE_WORDS = 20
#: Words compared beyond the outermost seeds.
REACH = 64


def lowest(x: np.ndarray, width: int) -> np.ndarray:
    """Whether each value is the smallest of some `width` neighbours."""
    width = min(width, len(x))
    edge = np.zeros(width - 1, np.uint64)
    minima = np.concatenate((edge, window_minima(x, width), edge))
    return ~window_minima(~minima, width) == x  # the highest minimum of the windows around a place is its own value


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(shingles, first, start, end) of one text.

    Paragraph k has the shingles from first[k] up to first[k + 1]; `start` and
    `end` are the words' places in the text's UTF-8 bytes. A text of fewer
    than five words has no shingle and no paragraph.
    """
    words, start, end = word_hashes(text)
    shingles = shingle_hashes(words, list(range(SHINGLE_WORDS)))
    if not len(shingles):
        return shingles, np.zeros(1, np.int64), start, end
    cut = lowest(shingles, WINDOW)
    cut[0] = True
    return shingles, np.append(np.flatnonzero(cut), len(shingles)), start, end


def _seeds(docs: DataFrame) -> DataFrame:
    """A row for each seed: its hash, that of the wider sequence from there, the document and the first word's place."""
    names = ("seed", "wide", "doc", "key", "at")
    ahead = WIDE_WORDS - SEED_WORDS

    def step(batch):
        parts = []
        for key, doc, text in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "text"))):
            hashes = shingle_hashes(word_hashes(text)[0], list(range(SEED_WORDS)))
            if len(hashes):
                at = np.flatnonzero(lowest(hashes, SEED_WINDOW))
                later = np.append(hashes, np.zeros(ahead, np.uint64))[at + ahead]
                seed = hashes[at]
                parts.append((seed.view(np.int64), mixed(seed + np.uint64(3) * later).view(np.int64), np.full(len(at), doc), np.full(len(at), key), at))
        if parts:
            yield dict(zip(names, map(np.concatenate, zip(*parts))))

    last = F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id")
    return per_batch(docs.select("key", last, "text"), step, "seed long, wide long, doc long, key long, at int")


def stretches(at: np.ndarray, other: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, end, other, low, high): shingles [start, end) of a text to compare with [low, high) of another.

    The text has seeds at `at` that stand in the text `other` at `there`.
    Neighbouring seeds that lead to neighbouring places are one stretch.
    """
    order = np.lexsort((there, at, other))
    at, other, there = at[order], other[order], there[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(other) != 0) | (np.diff(at) > REACH) | (np.abs(np.diff(there)) > 2 * REACH))))
    start, low = (np.maximum(np.minimum.reduceat(x, new) - REACH, 0) for x in (at, there))
    end, high = (np.maximum.reduceat(x, new) + SEED_WORDS + REACH for x in (at, there))
    return start, end, other[new], low, high


def _earlier_texts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """For each key the stretches of earlier texts to compare it with, in an array `again`."""
    place = F.struct("doc", "key", "at")
    hits = []
    for by in ("seed", "wide"):
        spans = places.groupBy(by).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select(by, "first")
        hits.append(places.join(written(spans, f"first-{by}s"), by).where(F.col("first") != place).select("key", "at", F.col("first.key").alias("other"), F.col("first.at").alias("there")))
    found = written(hits[0].union(hits[1]), "seeds-again").groupBy("key").agg(F.collect_set(F.struct("at", "other", "there")).alias("x"))
    names = ("start", "end", "other", "low", "high")

    def chain(batch):
        parts = []
        for key, *hit in zip(batch.column("key").to_pylist(), *(batch.column(c) for c in ("at", "other", "there"))):
            part = stretches(*(x.values.to_numpy().astype(np.int64) for x in hit))
            parts.append((np.full(len(part[0]), key), *part))
        if parts:
            yield dict(zip(("key", *names), map(np.concatenate, zip(*parts))))

    pairs = per_batch(found.select("key", "x.at", "x.other", "x.there"), chain, "key long, start int, end int, other long, low int, high int")
    pairs = written(pairs, "stretches")
    wanted = pairs.select("other", "low", "high").distinct().groupBy(F.col("other").alias("key")).agg(F.collect_list("low").alias("low"), F.collect_list("high").alias("high"))

    def look_up(batch):
        rows = []
        for key, text, low, high in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "low", "high"))):
            shingles = shingle_hashes(word_hashes(text)[0], list(range(SHINGLE_WORDS))).astype(np.uint32).view(np.int32)
            rows += [(key, a, b, shingles[a:b]) for a, b in zip(low, high)]
        if rows:
            yield dict(zip(("other", "low", "high", "shingles"), zip(*rows)))

    chosen = docs.join(written(wanted, "stretches-wanted"), "key").dropDuplicates(["key"])
    known = written(per_batch(chosen.select("key", "text", "low", "high"), look_up, "other long, low int, high int, shingles array<int>"), "earlier-texts")
    both = written(pairs.join(known, ["other", "low", "high"]), "compared-texts")
    own = (F.col("other") == F.col("key")).alias("own")
    return both.groupBy("key").agg(F.collect_list(F.struct("start", "end", "low", own, "shingles")).alias("again"))


def similar(found: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches [start, end) of which at least 8 of 9 places are true, as at both ends.

    They go on over at most five changed words, which are up to nine places.
    """
    true = np.flatnonzero(found)
    if not len(true):
        return
    parts = [(int(p[0]), int(p[-1]) + 1) for p in np.split(true, np.flatnonzero(np.diff(true) > 2 * SHINGLE_WORDS) + 1)]
    while parts:
        low, high = parts.pop()
        total = np.concatenate(([0], np.cumsum(np.where(found[low:high], 1, -SHARED))))
        start = np.searchsorted(-np.minimum.accumulate(total), -total)  # the first place from which the sum is not negative
        end = int((np.arange(len(total)) - start).argmax())
        inside = low + int(start[end]) + np.flatnonzero(found[low + int(start[end]) : low + end])
        if len(inside) and inside[-1] - inside[0] + SHINGLE_WORDS >= LEAST_WORDS:
            a, b = int(inside[0]), int(inside[-1]) + 1
            yield a, b
            parts += [(x, y) for x, y in ((low, a), (b, high)) if y - x + SHINGLE_WORDS > LEAST_WORDS]


def repeated_words(shingles: np.ndarray, again: pa.StructArray | None) -> list[tuple[int, int]]:
    """Spans of words that repeat one of the stretches `again` of earlier texts."""
    spans = []
    if again is None:
        return spans
    mine = shingles.astype(np.uint32).view(np.int32)
    start, end, low, own, others = again.flatten()
    for a, b, first, same, other in zip(*(x.to_pylist() for x in (start, end, low, own)), others):
        other, part = other.values.to_numpy(), mine[a:b]
        if not len(other):
            continue
        order = np.argsort(other, kind="stable")
        at = order[np.minimum(np.searchsorted(other[order], part), len(other) - 1)]
        found = other[at] == part
        if same:
            found &= first + at < a + np.arange(len(part))
        spans += [(a + x, a + y + SHINGLE_WORDS - 1) for x, y in similar(found)]
    return spans


def cut_words(text: str, spans: list[tuple[int, int]], start: np.ndarray, end: np.ndarray) -> tuple[str, int, int]:
    """(text left, bytes removed, spans removed) without the words in `spans`; `start` and `end` are the words' places."""
    if not spans:
        return text, 0, 0
    repeat = np.zeros(len(start) + 2, np.int8)
    for low, high in spans:
        repeat[low + 1 : high + 1] = 1
    edge = np.diff(repeat)
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    data, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for low, high in zip(start[first], end[last - 1]):
        kept.append(data[at:low])
        at = high
    left = b"".join([*kept, data[at:]])
    return left.decode("utf-8", "surrogatepass"), len(data) - len(left), len(first)


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with repeated passages cut from `text`, and n_paragraphs, n_removed (bytes) and n_spans.

    A passage of 30 words or more goes if an earlier place has it too, with at
    least 8 of 9 of its five-word shingles; shorter repeats stay. Earlier is
    the lower doc_id, and in a document what comes first. Null texts are read
    as empty. Rows that agree in doc_id and text count as one document; rows
    without an id come last. Other columns pass through, except that columns
    named key, again or like the three added ones are replaced.
    """
    added = ["n_paragraphs", "n_removed", "n_spans"]
    rest = [c for c in docs.columns if c not in ("text", "key", "again", *added)]
    keyed = texts(docs.withColumn("key", F.xxhash64("doc_id", "text")), "key", *rest)
    slim = keyed.select("key", F.col("doc_id").cast("long"), "text")
    every = _seeds(slim)
    repeated = written(every.groupBy("seed").agg(F.count("*").alias("many")).where("many > 1").select("seed"), "repeated-seeds")
    places = written(every.join(repeated, "seed"), "seeds")

    marked = keyed.join(written(_earlier_texts(slim.select("key", "text"), places), "texts-again"), "key", "left").select(*rest, "text", "again")
    schema = StructType([*marked.drop("again").schema, *(StructField(c, LongType()) for c in added)])

    def cut(batches):
        for batch in batches:
            rows = []
            for text, again in zip(batch.column("text").to_pylist(), batch.column("again")):
                shingles, first, start, end = paragraphs(text)
                left, removed, spans = cut_words(text, repeated_words(shingles, again.values), start, end)
                rows.append((left, len(first) - 1, removed, spans))
            text, *counts = zip(*rows) if rows else [()] * 4
            columns = [*(batch.column(c) for c in rest), pa.array(text, pa.string()), *(pa.array(c, pa.int64()) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "text", *added])

    order = [c for c in docs.columns if c in (*rest, "text")]
    return marked.mapInArrow(cut, schema).select(*order, *added)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
