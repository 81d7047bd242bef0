"""Intermediate tables of the corpus jobs.

Everything that one step hands to the next is written under the shared
checkpoint folder, so a lost executor costs a re-read and not a re-run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreg.session import run_folder, ship_package


def written(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written as a table of its own and read back."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by(df: DataFrame, column: str, purpose: str) -> DataFrame:
    """`df` written in buckets of `column`: later joins on it move only their other side."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    (
        df.repartition(parts, column)
        .write.bucketBy(parts, column)
        .option("path", run_folder(spark, purpose))
        .saveAsTable(name)
    )
    return spark.table(name)


def per_batch(df: DataFrame, step: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Apply `step`, which turns an Arrow batch into dictionaries of columns, to every batch of `df`."""
    ship_package(df.sparkSession)

    def run(batches):
        target = None
        for batch in batches:
            for columns in step(batch):
                target = target or arrow_schema(schema)
                yield pa.RecordBatch.from_arrays(
                    [columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type) for f in target],
                    schema=target,
                )

    return df.mapInArrow(run, schema)


_ARROW = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
    "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()),
}


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema such as "doc_id long, words array<string>"."""
    return pa.schema([pa.field(name, _ARROW[kind]) for name, kind in (part.split() for part in schema.split(","))])


def texts(df: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The columns `keep` and the text, null read as empty."""
    return df.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("text"))
