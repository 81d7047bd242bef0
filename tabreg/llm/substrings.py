"""Remove long byte strings that occur more than once, in the manner of a suffix array.

Suffixes are sorted into buckets by their first bytes, and a bucket is refined
by the bucket numbers of later offsets: the bucket of the first 2q bytes at i
is the pair of the q-byte buckets at i and i + q. Those numbers are used again
for 4q bytes, and so on. Here a bucket's number is a hash, which every task
can compute by itself, so the steps inside a text need no exchange.

Across texts the refinement goes over sampled suffixes first. In every window
of `length` bytes the half-length bucket of lowest number names the window's
bucket, and neighbouring windows of one bucket form a run. Only runs in a
bucket that occurs again are compared as a whole, and only those that are then
still neither unique nor repeated in full are refined to single windows.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.hashes import mixed, prefix_sums, span_hashes, window_minima
from tabreg.llm.tables import per_batch, texts, written
from tabreg.sources.tables import read_table

LENGTH = 400
_FIRST = np.random.default_rng(2).integers(1, 2**63, 256, np.uint64)
_ODD = np.uint64(0x9FB21C651E98DF25)


def refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Bucket numbers refined by those `offset` places later."""
    x = buckets[: len(buckets) - offset] * _ODD + buckets[offset:]
    return (x ^ (x >> np.uint64(32))) * _ODD


def buckets(data: np.ndarray, length: int) -> np.ndarray:
    """The bucket number of the `length` bytes at every place of `data`, by doubling."""
    numbers, done = _FIRST[data], 1
    while done < length:
        step = min(done, length - done)
        numbers, done = refined(numbers, step), done + step
    return numbers


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(bucket, whole, start, end, twice) of the runs of windows of one text.

    A run holds the windows that start in [start, end). `whole` is the hash of
    all its bytes. `twice`: its naming string occurs in it more than once, so
    that its windows may repeat within the run.
    """
    half = length // 2
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    core = buckets(data, half)
    width = length - half + 1
    lowest = window_minima(core, width)
    start = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
    end = np.append(start[1:], len(lowest))
    bucket = lowest[start]
    whole = mixed(span_hashes(prefix_sums(data), start, end + length - 1) + (end - start).astype(np.uint64))

    edge = np.zeros(width - 1, np.uint64)
    naming = np.flatnonzero(~window_minima(~np.concatenate((edge, lowest, edge)), width) == core)
    names, kind = np.unique(core[naming], return_inverse=True)
    place = np.sort(kind * len(data) + naming)
    base = np.searchsorted(names, bucket) * len(data)
    twice = np.searchsorted(place, base + np.minimum(end + width - 1, len(data))) - np.searchsorted(place, base + start) > 1
    return bucket.view(np.int64), whole.view(np.int64), start, end, twice.astype(np.int64)


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, start, end): the windows starting in [start, end) of the text of `key` that occur again.

    `docs` has key and text.
    """

    def step(batch):
        names = ("key", "bucket", "whole", "start", "end", "twice")
        parts = []
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            found = runs(_bytes(text), length)
            parts.append((np.full(len(found[0]), key), *found))
        if parts:
            yield dict(zip(names, map(np.concatenate, zip(*parts))))

    every = per_batch(docs, step, "key long, bucket long, whole long, start int, end int, twice int")
    common = every.groupBy("bucket").agg(F.count("*").alias("many"), F.min("whole").alias("low"), F.max("whole").alias("high"), F.max("twice").alias("twice"))
    common = written(common.where("many > 1 or twice = 1").select("bucket", (F.expr("low <> high or twice = 1")).alias("open")), "buckets")
    again = written(every.drop("twice").join(common, "bucket"), "runs")

    kinds = written(again.groupBy("bucket", "whole").agg(F.count("*").alias("many"), F.min(F.struct("key", "start", "end")).alias("first"), F.max("open").alias("open")), "run-kinds")
    full = again.join(kinds.where("many > 1").select("bucket", "whole"), ["bucket", "whole"]).select("key", "start", "end")

    wanted = kinds.where("open").select("first.*", (F.col("many") == 1).alias("asks")).groupBy("key").agg(F.collect_list(F.struct("start", "end", "asks")).alias("runs"))
    wanted = written(wanted.select("key", *(F.col(f"runs.{c}").cast("array<int>").alias(c) for c in ("start", "end", "asks"))), "runs-refined")

    def windows(batch):
        parts = []
        columns = [batch.column(c).to_pylist() for c in ("key", "text", "start", "end", "asks")]
        for key, text, starts, ends, asks in zip(*columns):
            data = _bytes(text)
            for start, end, ask in zip(starts, ends, asks):
                window, n = buckets(data[start : end + length - 1], length), end - start
                parts.append((window.view(np.int64), np.full(n, key), np.arange(start, end) if ask else np.full(n, -1)))
        if parts:
            yield dict(zip(("window", "key", "start"), map(np.concatenate, zip(*parts))))

    single = written(per_batch(docs.join(wanted, "key"), windows, "window long, key long, start int"), "single-windows")
    twice = written(single.groupBy("window").agg(F.count("*").alias("many")).where("many > 1").select("window"), "windows")
    rest = single.where("start >= 0").join(twice, "window").select("key", "start", (F.col("start") + 1).alias("end"))
    return full.union(rest)


def left_over(text: str, starts: list[int], ends: list[int], length: int) -> tuple[int, int, int, str]:
    """(bytes, bytes removed, spans removed, SHA-256 of the rest) of a text with those windows repeated."""
    data = text.encode("utf-8", "surrogatepass")
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, np.asarray(ends, np.int64) + (length - 1 if len(ends) else 0), -1)
    gone = np.cumsum(change)[:-1] > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if spans else data
    return len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


def without_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each row of `docs` (doc_id, text) without its repeated strings.

    Every byte goes that is covered by a string of `length` bytes which also
    starts anywhere else in the table, in the same text or another. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256
    (of the remaining bytes). A null text is empty; rows with a null or
    repeated doc_id keep their row, and equal rows repeat each other. Other
    columns are not read.
    """
    keyed = texts(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id").withColumn("key", F.xxhash64("doc_id", "text"))
    found = repeated_windows(keyed.select("key", "text"), length)
    spans = found.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("s")).select("key", F.col("s.start").alias("start"), F.col("s.end").alias("end"))

    def step(batch):
        columns = [batch.column(c).to_pylist() for c in ("text", "start", "end")]
        rows = [left_over(t, a or [], b or [], length) for t, a, b in zip(*columns)]
        yield {"doc_id": batch.column("doc_id")} | dict(zip(("n_bytes", "n_removed", "n_spans", "kept_sha256"), list(zip(*rows)) or [()] * 4))

    marked = keyed.join(written(spans, "repeated-spans"), "key", "left")
    return per_batch(marked, step, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 400-byte strings that occur more than once."""
    return without_repeated_strings(read_table(spark, folder, "documents"))
