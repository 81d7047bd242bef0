"""Find benchmark passages in training documents with spaced seeds.

A seed is a mask over neighbouring words that ignores some places, so one hash
still matches when an ignored word was replaced. Documents and benchmark items
meet on equal hashes of several masks; around each hit the two texts are laid
over each other and compared word by word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.hashes import shingle_hashes, word_hashes
from tabreg.llm.tables import per_batch, texts, written
from tabreg.sources.tables import read_table

#: Places that each mask compares, of ten neighbouring words.
MASKS = ([0, 1, 3, 6, 7, 8], [0, 1, 4, 6, 8, 9], [0, 1, 2, 3, 4, 5], [0, 2, 3, 6, 7, 9])
LEAST_WORDS = 10
LEAST_SHARE = 0.5
#: So many words are a leak, however long the item is.
ENOUGH_WORDS = 30
BLOCK_CHARS = 20_000_000
_FILTER_BITS = 22


class SeedIndex:
    """Seeds of a block of benchmark items, to be looked up from documents."""

    def __init__(self, items: list[tuple[int, str]]):
        words = [word_hashes(t)[0] for _, t in items]
        kept = [i for i, w in enumerate(words) if len(w) >= LEAST_WORDS]
        self.ids = [items[i][0] for i in kept]
        self.words = [words[i] for i in kept]
        parts = [(shingle_hashes(w, mask) + np.uint64(m), n) for n, w in enumerate(self.words) for m, mask in enumerate(MASKS)]
        seeds = np.concatenate([s for s, _ in parts] or [np.zeros(0, np.uint64)])
        item = np.repeat([n for _, n in parts], [len(s) for s, _ in parts]).astype(np.int64)
        place = np.concatenate([np.arange(len(s)) for s, _ in parts] or [np.zeros(0, np.int64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item, self.place = seeds[order], item[order], place[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - _FILTER_BITS)] = True

    def overlaps(self, words: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item id, first word in the document, words compared, words equal), the best for each item."""
        hits = set()
        for m, mask in enumerate(MASKS):
            found = shingle_hashes(words, mask) + np.uint64(m)
            at = np.flatnonzero(self.filter[found >> np.uint64(64 - _FILTER_BITS)])
            low, high = (np.searchsorted(self.seeds, found[at], side) for side in ("left", "right"))
            many = high - low
            seed = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            hits.update(zip(self.item[seed].tolist(), (np.repeat(at, many) - self.place[seed]).tolist()))
        best: dict[int, tuple[int, int, int, int]] = {}
        for item, shift in hits:
            other = self.words[item]
            low, high = max(0, shift), min(len(words), shift + len(other))
            equal = words[low:high] == other[low - shift : high - shift]
            start, end = longest(equal)
            n = int(equal[start:end].sum())
            if end - start >= max(LEAST_WORDS, min(ENOUGH_WORDS, LEAST_SHARE * len(other))) and n > best.get(item, (0, 0, 0, 0))[3]:
                best[item] = (self.ids[item], low + start, end - start, n)
        return sorted(best.values())


def longest(equal: np.ndarray) -> tuple[int, int]:
    """The longest stretch [start, end) of which at least 80% is true."""
    total = np.concatenate(([0], np.cumsum(np.where(equal, 1, -4))))
    start = np.searchsorted(-np.minimum.accumulate(total), -total)  # the first place from which the sum is not negative
    end = int((np.arange(len(total)) - start).argmax())
    return int(start[end]), end


def benchmark_overlaps(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents, also with some words replaced.

    `docs` has doc_id and text, `items` item_id and text. Returns doc_id,
    item_id, first_word, n_words, n_equal, one row for each item in a document:
    at least 80% of the words compared are equal, and they cover half of the
    item or 30 words, and ten words or more. Items of fewer than ten words cannot be told
    from chance and are not searched. Words are compared without case and
    punctuation. Null texts are empty; a null or repeated id is reported like
    any other. Items are sent to the tasks in blocks of about `BLOCK_CHARS`
    characters, each block with a pass over the documents.
    """
    spark = docs.sparkSession
    items = texts(items.select(F.col("item_id").cast("long"), "text"), "item_id").distinct()
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_CHARS
    slim = texts(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        index = spark.sparkContext.broadcast(SeedIndex([(r.item_id, r.text) for r in block]))

        def step(batch, index=index):
            rows = [(d, *o) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) for o in index.value.overlaps(word_hashes(t)[0])]
            yield dict(zip(("doc_id", "item_id", "first_word", "n_words", "n_equal"), list(zip(*rows)) or [()] * 5))

        part = per_batch(slim, step, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
        found = part if found is None else found.union(part)
    return found


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without the documents that contain a benchmark item; rows without an id stay."""
    leaks = written(benchmark_overlaps(docs, items).where("doc_id is not null").select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
