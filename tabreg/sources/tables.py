"""Reading the named tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabreg.functions.missing import labelled
from tabreg.schema import TARGET


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` in `folder` (`<folder>/<name>.parquet`)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_location(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """The folder to stream the table `name` from, and the file name to keep there.

    A streaming source reads folders only, so a table that is one file is read
    from the folder around it.
    """
    folder = folder.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isFile():
        return folder, f"{name}.parquet"
    return f"{folder}/{name}.parquet", None


def labelled_records(spark: SparkSession, folder: str, target: str = TARGET) -> DataFrame:
    """Training rows whose target is present (neither null nor NaN); repeats kept."""
    return labelled(read_table(spark, folder, "exam_records"), target)
