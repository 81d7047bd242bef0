"""Near-duplicate documents by SimHash and a binary trie self-join.

A document's 64-bit fingerprint is the bitwise majority over the XXH64 hashes
of its word shingles. Two documents link when their fingerprints differ in at
most `max_bits` bits. The links are found by walking a binary trie of the
distinct fingerprints against itself: pairs of nodes are expanded together,
their differing bits add up, and a pair is dropped once it is over the budget.

Differing bits touch at most `max_bits` of the eight bytes. So the trie is
built once for every choice of that many free bytes, with the other bytes on
top: there the walk only ever follows a node paired with itself, and the nodes
below which pairs branch are the groups that Spark deals out. With two free
bytes such a group has at most 65,536 members, whatever the data.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.components import connected_components
from tabreg.llm.tables import per_batch, texts, written
from tabreg.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
_CHUNK = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bitwise majority of the shingles' XXH64 (seed 42); zero without words.

    A-Z count as a-z, words end at ASCII white space, repeated shingles count
    each time, and a text shorter than a shingle is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, _CHUNK):
        part = words[at : min(n, at + _CHUNK) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): the signed 64-bit fingerprint of every row; a null text is empty."""

    def step(batch):
        prints = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
        yield {"doc_id": batch.column("doc_id"), "print": pa.array(np.array(prints, np.uint64).view(np.int64))}

    return per_batch(texts(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id"), step, "doc_id long, print long")


def trie_self_join(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, bits: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions in one group whose values differ in 1 to `budget` bits.

    `values` are sorted and distinct within each group [start, end). A trie
    node is a range of positions; `a` and `b` are the two nodes of each pair.
    """
    a0, a1, b0, b1, spent = starts, ends, starts, ends, np.zeros(len(starts), np.int8)
    for bit in range(bits - 1, -1, -1):
        ones = np.concatenate(([0], np.cumsum((values >> bit) & 1)))
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0
        a0, a1, b0, b1, spent = (
            np.concatenate(x)
            for x in (
                (a0, am, a0, am[other]), (am, a1, am, a1[other]),
                (b0, bm, bm, b0[other]), (bm, b1, b1, bm[other]),
                (spent, spent, spent + 1, spent[other] + 1),
            )
        )
        live = (a0 < a1) & (b0 < b1) & (spent <= budget) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, spent = (x[live] for x in (a0, a1, b0, b1, spent))
    return a0, b0


def _lowest_linked(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of n positions the lowest one that the pairs (i, j) connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct `print` values within `max_bits` bits.

    Within a group of the trie every fingerprint is linked to the lowest one
    it is connected with there, so links grow with the fingerprints and not
    with the number of pairs. `max_bits` is 1 to 3.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1 to 3")
    spark = prints.sparkSession
    tries = []
    for k, free in enumerate(combinations(range(8), max_bits)):
        mask = sum(0xFF << (8 * byte) for byte in free)
        top = F.col("print").bitwiseAND(F.lit(_signed(~mask & (2**64 - 1))))
        low = sum((F.shiftrightunsigned("print", 8 * byte).bitwiseAND(F.lit(255)) * 256**n for n, byte in enumerate(free)), F.lit(0))
        tries.append(F.struct(F.lit(k).alias("trie"), top.alias("top"), low.cast("long").alias("low")))
    nodes = prints.select("print").distinct().select("print", F.explode(F.array(*tries)).alias("n")).select("print", "n.*")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = nodes.repartition(parts, "trie", "top").sortWithinPartitions("trie", "top", "low")

    def groups(batches):
        """Whole groups only: the last group of a batch waits for the next batch."""
        rest = None
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("trie", "top", "low", "print")]
            if rest is not None:
                columns = [np.concatenate(x) for x in zip(rest, columns)]
            trie, top = columns[:2]
            if not len(trie):
                continue
            new = np.flatnonzero((trie[1:] != trie[:-1]) | (top[1:] != top[:-1])) + 1
            cut = new[-1] if len(new) else 0
            rest = [x[cut:] for x in columns]
            if cut:
                yield np.concatenate(([0], new)), columns[2][:cut], columns[3][:cut]
        if rest is not None:
            yield np.array([0, len(rest[0])]), rest[2], rest[3]

    def link(batches):
        for edges, low, value in groups(batches):
            starts, ends = edges[:-1], edges[1:]
            many = ends - starts > 1
            i, j = trie_self_join(low, starts[many], ends[many], 8 * max_bits, max_bits)
            if len(i):
                root = _lowest_linked(i, j, len(low))
                linked = np.flatnonzero(root != np.arange(len(low)))
                yield pa.RecordBatch.from_arrays([pa.array(value[root[linked]]), pa.array(value[linked])], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long").distinct()


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def near_copies(docs: DataFrame, max_bits: int = MAX_BITS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    `component_id` is the smallest doc_id that can be reached over links.
    Rows with a null or empty text have fingerprint zero and link like any
    other; a row with a null doc_id gets the component of its fingerprint,
    which is null if only such rows are in it. Repeated ids keep all their
    rows, and an empty table gives an empty result. Only `doc_id` and `text`
    are read.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    labels = connected_components(fingerprint_links(prints, max_bits))
    smallest = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    named = written(smallest.join(labels, smallest.print == labels.node, "left").select("print", "least", F.coalesce("component", "print").alias("component")), "classes")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.select("print", "component").join(least, "component").select("print", "component_id")
    return prints.join(classes, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_copies(read_table(spark, folder, "documents"))
