"""Pack documents into training sequences of fixed length.

Documents longer than a sequence are cut; every piece then has a length up to
the capacity, and only the histogram of lengths matters. Patterns of two or
three pieces that fill a sequence exactly are fitted to the histogram by
non-negative least squares, their repeat counts are rounded, and what is left
over is packed best fit, longest first. The histogram and the plan have a size
set by the capacity alone; documents are matched to their places in Spark.
"""

from __future__ import annotations

import json
import os
import struct
import zlib

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabreg.llm.tables import per_batch, texts, written
from tabreg.sources.tables import read_table

CAPACITY = 2048
SEPARATOR = 0
VOCABULARY = "word_bpe_49k.json"
_MEMO = 800_000
_PER_SLOT = 100_000  # pieces of one length that a task ranks together
_RUN = 10_000  # longest run of places listed from one row
_PER_TASK = 1_000_000  # places listed by one task


class WordEncoder(dict):
    """Token ids, as bytes, of pieces of text between white space.

    Text is split at white space, which the vocabulary drops, so a text's ids
    are its words' ids in a row. Words that occur again are looked up; the
    memory of them starts anew when it is full.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        with open(path, encoding="utf-8") as f:
            self.split = regex.compile(json.load(f)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

    def __missing__(self, word: str) -> bytes:
        t = self.tokenizer
        if "<|" in word:
            ids = self.ids_of(t.encode(word, add_special_tokens=False).ids)
        elif word.isascii() and word.isprintable():  # for these, normalising only lowers the case
            ids = b"".join(map(self.part, self.split(word.lower())))
        else:
            ids = b"".join(self.part(p) for p, _ in t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(word)))
        if len(self) >= _MEMO:
            self.clear()
        self[word] = ids
        return ids

    def part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            if len(self.parts) >= _MEMO:
                self.parts.clear()
            ids = self.parts[part] = self.ids_of([token.id for token in self.tokenizer.model.tokenize(part)])
        return ids

    @staticmethod
    def ids_of(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def text(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space for str.split, but not for the vocabulary
            return self.ids_of(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(map(self.__getitem__, text.split()))


_encoders: dict[str, WordEncoder] = {}


def pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens and a closing separator, cut into pieces of at most `capacity`.

    Returns doc_id, piece (from 0), start, length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers).
    """

    def step(batch):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(vocabulary) or _encoders.setdefault(vocabulary, WordEncoder(vocabulary))
        rows = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = encoder.text(text) + np.uint32(SEPARATOR).tobytes()
            for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at : at + 4 * capacity]
                rows.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part)))
        columns = list(zip(*rows)) or [()] * 5
        yield dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), columns))

    slim = texts(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    return per_batch(slim, step, "doc_id long, piece int, start long, length long, ids_crc32 long")


def exact_patterns(capacity: int) -> np.ndarray:
    """All a >= b >= c with a + b + c = capacity, b >= 1 and c >= 0, as rows."""
    b, c = np.meshgrid(np.arange(1, capacity), np.arange(capacity), indexing="ij")
    a = capacity - b - c
    ok = (a >= b) & (b >= c)
    return np.stack([a[ok], b[ok], c[ok]], axis=1)


def pattern_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 150) -> np.ndarray:
    """How often to use each pattern: non-negative least squares against the histogram, rounded.

    Solved by accelerated projected gradients. A pattern gets the whole part
    of the running sum of the solution, so that small shares add up, and
    never more than the histogram still holds.
    """
    size = len(histogram)
    used = [(patterns[:, k], patterns[:, k] > 0) for k in range(3)]
    weight = 1 / np.sqrt(np.maximum(histogram, 1.0))
    load = lambda x: sum(np.bincount(at[on], x[on], size) for at, on in used)
    back = lambda r: sum(np.where(on, r[at], 0.0) for at, on in used)
    bound = back(weight**2 * load(np.ones(len(patterns)))).max()  # no eigenvalue exceeds the largest row sum
    x = y = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(0.0, y - back(weight**2 * (load(y) - histogram)) / bound)
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        x, y, pace = new, new + (pace - 1) / faster * (new - x), faster
    whole = np.diff(np.floor(np.cumsum(x) + 1e-9), prepend=0.0).astype(np.int64)
    left = histogram.astype(np.int64).copy()
    for p in np.flatnonzero(whole):
        lengths, times = np.unique(patterns[p][patterns[p] > 0], return_counts=True)
        whole[p] = min(whole[p], (left[lengths] // times).min())
        left[lengths] -= whole[p] * times
    return whole


def packing_plan(histogram: np.ndarray) -> pd.DataFrame:
    """Places for all pieces of a histogram over lengths 0 to the capacity.

    A row says: the pieces of `length` ranked first, first + 1, ... (`times`
    of them) go to sequences base, base + 1, ..., each at `offset`.
    """
    capacity = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    rank = np.zeros(capacity + 1, np.int64)
    plan, sequences = [], 0

    def place(length: int, times: int, base: int, offset: int) -> None:
        plan.append((length, int(rank[length]), times, base, offset))
        rank[length] += times
        left[length] -= times

    if left[capacity]:
        place(capacity, int(left[capacity]), sequences, 0)
        sequences += int(rank[capacity])
    if left.any():
        patterns = exact_patterns(capacity)
        patterns = patterns[(left[patterns[:, 0]] > 0) & (left[patterns[:, 1]] > 0) & ((patterns[:, 2] == 0) | (left[patterns[:, 2]] > 0))]
        counts = pattern_counts(patterns, left) if len(patterns) else np.zeros(0, np.int64)
        for p in np.flatnonzero(counts):
            offset = 0
            for length in patterns[p][patterns[p] > 0]:
                place(int(length), int(counts[p]), sequences, offset)
                offset += int(length)
            sequences += int(counts[p])
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free space: runs of (first sequence, number)
    for length in range(capacity, 0, -1):
        free = length
        while left[length]:
            while free < capacity and not room[free]:
                free += 1
            if free < capacity:
                base, many = room[free].pop()
                times = min(many, int(left[length]))
                if times < many:
                    room[free].append((base + times, many - times))
            else:
                base, times = sequences, int(left[length])
                sequences += times
            place(length, times, base, capacity - free)
            room[free - length].append((base, times))
            if free - length >= length:
                free = length
    return pd.DataFrame(plan, columns=["length", "first", "times", "base", "offset"])


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all rows of `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset. The pieces of a sequence follow each other without
    gaps. A null or empty text is a separator alone; rows with a null or
    repeated doc_id are packed like any other; an empty table gives an empty
    result. Only `doc_id` and `text` are read.
    """
    cut = written(pieces(docs, vocabulary, capacity), "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect():
        histogram[r.length] = r.n
    plan = cut.sparkSession.createDataFrame(packing_plan(histogram), "length long, first long, times long, base long, offset long")
    ranked = _ranked(cut, histogram)
    return ranked.join(places(plan, int(histogram.sum())), ["length", "rank"]).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def places(plan: DataFrame, total: int) -> DataFrame:
    """(length, rank, sequence_id, offset) for each of the `total` places of a packing plan.

    A plan row may stand for any number of places, so it is first split into
    runs of at most _RUN, which are dealt out to tasks before they are listed.
    """
    runs = plan.select("*", F.explode(F.sequence(F.lit(0), F.col("times") - 1, F.lit(_RUN))).alias("skip"))
    runs = runs.repartition(1 + total // _PER_TASK, "length", "first", "skip")
    run = F.sequence("skip", F.least(F.col("skip") + _RUN, "times") - 1)
    return runs.select("length", "first", "base", "offset", F.explode(run).alias("k")).select(
        "length", (F.col("first") + F.col("k")).alias("rank"), (F.col("base") + F.col("k")).alias("sequence_id"), "offset"
    )


def _ranked(cut: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Number the pieces of each length from 0 as `rank`, in slots of about _PER_SLOT pieces."""
    slots = [(n, int(1 + histogram[n] // _PER_SLOT)) for n in np.flatnonzero(histogram).tolist()]
    sizes = cut.sparkSession.createDataFrame(slots, "length long, slots long")  # at most one row per length
    dealt = cut.join(F.broadcast(sizes), "length").withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "slots")).drop("slots")
    earlier = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "slot").agg(F.count("*").alias("n")).select("length", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32"))
    # One row per slot is broadcast: the number of lengths and one more for every _PER_SLOT pieces.
    return dealt.withColumn("within", within).join(F.broadcast(starts), ["length", "slot"]).withColumn("rank", F.col("before") + F.col("within") - 1)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
