"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is
written and read back before the next stage works on what was kept. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.decontamination import without_benchmark
from tabreg.llm.languages import keep_known_languages
from tabreg.llm.near_copies import near_copies
from tabreg.llm.packing import VOCABULARY, pack
from tabreg.llm.passages import without_repeats
from tabreg.llm.tables import written
from tabreg.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents written in one of the corpus's languages."""
    return keep_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of lowest id from every group of near copies."""
    others = near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(written(others, "copies"), "doc_id", "left_anti").select(docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand elsewhere; those of which nothing is left go."""
    cut = without_repeats(docs).where("n_removed = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language identification", known_languages),
    ("near copies", one_of_each_group),
    ("repeated passages", unrepeated_passages),
    ("benchmark decontamination", no_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
