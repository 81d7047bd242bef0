"""What a chain of document filters removes, in every order of the filters.

Five filters judge a document. Four look at its text alone: too few words (A),
too few distinct words (B), too many capital letters (C), a symbol that prose
does not use (D). The fifth (E) is exact deduplication: a document fails when
one with a smaller id has the same text anywhere in the table.

The files are read as a stream. Its state holds, for every text, the document
of smallest id so far. That document passes E, and each later one with the same
text fails it. When a smaller id arrives, the mask of the document that held the
text is taken out of its part's counters and put back with E failed. So the
counters are right after every micro-batch, and new files can be added to an
audit without reading the old ones again.

What the filters do in any order follows from the counters alone: how many
documents of a part fail exactly which filters.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.tables import per_batch, written
from tabreg.session import run_folder
from tabreg.sources.tables import read_table, stream_location

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
SYMBOLS = b"#$%&*|"
TEXTS_PER_STATE = 100
# Some 60 bytes a text, spread over the executors, so the state fits in their memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))
_HELD_AT_ONCE = 100_000
_COUNTS = "part string, mask int, good boolean, toxic boolean, n long"


def text_mask(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, as bits; words end at ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * characters,
        len(text.translate(None, SYMBOLS)) < len(text),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def _measured(docs: DataFrame) -> DataFrame:
    """(doc_id, part, text, mask): `text` is a digest that only equal texts share."""
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def step(batch):
        texts = batch.column("text").to_pylist()
        yield {
            "doc_id": batch.column("doc_id"), "part": batch.column("part"),
            "text": [hashlib.blake2b(t, digest_size=16).hexdigest() for t in texts], "mask": [text_mask(t) for t in texts],
        }

    return per_batch(docs, step, "doc_id long, part string, text string, mask int")


def _collapsed(rows: DataFrame) -> DataFrame:
    """Copies within a task as counts, so that a text sends few rows to its state however often it occurs.

    `first` marks the one document of a text that may be its original.
    """

    def run(batches):
        held: dict = {}
        copies: Counter = Counter()

        def out():
            rows = [(text, *first, 1, True) for text, first in held.items()] + [(text, None, *rest, n, False) for (text, *rest), n in copies.items()]
            columns = list(zip(*rows)) or [()] * len(schema)
            held.clear()
            copies.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for text, *document in zip(*(batch.column(c).to_pylist() for c in ("text", "doc_id", "part", "mask", "good", "toxic"))):
                other = held.get(text)
                if other is None:
                    held[text] = document
                    continue
                first, copy = sorted((other, document), key=_rank)
                held[text] = first
                copies[(text, *copy[1:])] += 1
            if len(held) + len(copies) > _HELD_AT_ONCE:
                yield out()
        yield out()

    schema = pa.schema([
        ("text", pa.string()), ("doc_id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()),
        ("good", pa.bool_()), ("toxic", pa.bool_()), ("n", pa.int64()), ("first", pa.bool_()),
    ])
    return rows.mapInArrow(run, "text string, doc_id long, part string, mask int, good boolean, toxic boolean, n long, first boolean")


def _rank(document: list) -> tuple:
    """Documents of one text in order: by id, those without an id last."""
    return document[0] is None, document[0] or 0, document[1:]


def _update_originals(key, frames, state):
    """Counter changes for one group of texts, whose originals are in `state`."""
    originals = json.loads(state.get[0]) if state.exists else {}
    change: Counter = Counter()
    for frame in frames:
        for text, doc_id, part, mask, good, toxic, n, first in zip(*(frame[c].tolist() for c in frame.columns[1:])):
            if not first:
                change[part, mask | COPY, good, toxic] += n
                continue
            document, held = [int(doc_id) if doc_id else None, part, mask, good, toxic], originals.get(text)
            if held is None or _rank(document) < _rank(held):
                originals[text] = document
                change[part, mask, good, toxic] += 1
                if held is None:
                    continue
                change[tuple(held[1:])] -= 1
                document = held
            _, part, mask, good, toxic = document
            change[part, mask | COPY, good, toxic] += 1
    state.update((json.dumps(originals),))
    rows = [(*k, n) for k, n in change.items() if n]
    yield pd.DataFrame(rows, columns=["part", "mask", "good", "toxic", "n"])


def count_masks(docs: DataFrame, labels: DataFrame, folder: str, texts: int) -> DataFrame:
    """How many documents of every part fail which filters: (part, mask, good, toxic, n).

    `docs` is a stream of (doc_id, text, source), `labels` a table of (doc_id,
    quality, toxic). Counters and progress are kept in `folder`; a later call
    with the same folder adds what has come in since. `texts` is about how many
    distinct texts to expect, which sets how finely the state is divided.
    """
    spark, groups = docs.sparkSession, max(1, texts // TEXTS_PER_STATE)
    spark.createDataFrame([], _COUNTS).write.mode("overwrite").parquet(f"{folder}/counts/epoch=-1")
    known = written(labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")), "labels")
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    labelled = _measured(docs).join(known, "doc_id", "left").select("text", "doc_id", "part", "mask", *flags)
    # Nulls would turn ids into floating numbers in pandas, so ids travel as text.
    # Copies need no state, so they may be counted in any group.
    place = F.when(F.col("first"), F.xxhash64("text")).otherwise(F.xxhash64(F.spark_partition_id(), "part", "mask", "good", "toxic"))
    keyed = _collapsed(labelled).select(F.pmod(place, F.lit(groups)).alias("group"), "text", F.col("doc_id").cast("string"), "part", "mask", "good", "toxic", "n", "first")
    changes = keyed.groupBy("group").applyInPandasWithState(_update_originals, _COUNTS, "originals string", "update", "NoTimeout")

    def add(batch: DataFrame, epoch: int) -> None:
        batch.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/counts/epoch={epoch}")

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    query = changes.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    counts = spark.read.schema(_COUNTS).parquet(f"{folder}/counts")
    return counts.groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n > 0")


def _rules(spark: SparkSession) -> DataFrame:
    """What happens to documents with each mask at each step of each order."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        name = "".join(FILTERS[i] for i in order)
        for step, i in enumerate(order):
            before, bit = sum(1 << j for j in order[:step]), 1 << i
            for mask in range(1 << len(FILTERS)):
                fails, gone = bool(mask & bit), bool(mask & before)
                # Of all orders, a filter comes first among the k that a document fails in one of k.
                share = 120 // mask.bit_count() if fails else 0
                rows.append((mask, name, step + 1, int(not (fails or gone)), int(fails and not gone), int(fails and gone), int(mask == bit), share))
    return spark.createDataFrame(rows, "mask int, filter_order string, step int, keeps long, removes long, repeats long, alone long, share long")


def interactions(counts: DataFrame) -> DataFrame:
    """Per part, filter order and step: what the step keeps, removes and costs.

    kept: documents left after the step; removed: taken out by it; redundant:
    failing it, but removed before; unique_fails: failing no other filter;
    good_lost and toxic_lost: removed documents with that label; shapley: what
    the step's filter removes, summed over all orders.
    """
    parts = counts.groupBy("part", "mask").agg(F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])

    def total(rule: str, n: str, name: str) -> Column:
        return F.sum(F.col(rule) * F.col(n)).alias(name)

    return parts.join(_rules(counts.sparkSession), "mask").groupBy("part", "filter_order", "step").agg(
        total("keeps", "n", "kept"), total("removes", "n", "removed"), total("repeats", "n", "redundant"), total("alone", "n", "unique_fails"),
        total("removes", "good", "good_lost"), total("removes", "toxic", "toxic_lost"), total("share", "n", "shapley"),
    )


def document_filters(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """The audit of all documents by source, read in about `batches` micro-batches of files.

    Null texts and sources are empty. Of documents with equal text and equal id
    one counts as the original; documents without an id come last. Without any
    document there are no parts and so no rows.
    """
    table = read_table(spark, folder, "documents")
    source, pattern = stream_location(spark, folder, "documents")
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, -(-len(table.inputFiles()) // batches)))
    docs = (stream.option("pathGlobFilter", pattern) if pattern else stream).parquet(source)
    return interactions(count_masks(docs, read_table(spark, folder, "labels"), run_folder(spark, "filter_audit"), table.count()))
