"""Loading one headed CSV file of any size from its path.

Quoted fields may run over several lines, so whether a line end closes a record
depends on all quotes before it. The file is still read in blocks by many
tasks:

1. every block reports its number of lines, whether it holds an odd number of
   quotes, and where its last record begins in either case;
2. running sums over the blocks, one row each, tell whether a block begins
   inside quotes, and in which record;
3. every block joins its lines to records, and only records cut by a block's
   border are put together afterwards.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.operators.quality import fail_on_absent, missing_counts, required_columns, warn_missing
from tabreg.session import run_folder
from tabreg.sources.csv_lines import field_value, null_token, split_fields, typed

log = logging.getLogger(__name__)

_TOTALS = "block long, lines long, quotes long, last_outside long, last_inside long"
_RECORDS = "line_number long, block long, whole boolean, text string"


def _runs(batch):
    """(first row, end, block) for every stretch of one block in an Arrow batch."""
    import numpy as np

    blocks = batch.column("block").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
    return [(int(lo), int(hi), int(blocks[lo])) for lo, hi in zip(cuts, cuts[1:]) if hi > lo]


def _inside_quotes(values, inside: int):
    """For each line, 1 where it begins inside quotes; one entry more for the end."""
    import numpy as np
    import pyarrow.compute as pc

    quotes = pc.count_substring(values, '"').to_numpy(zero_copy_only=False)
    return (inside + np.concatenate(([0], np.cumsum(quotes)))) % 2


def _block_totals(batches):
    """Per block: lines, parity of quotes, and the last line that begins a record
    if the block begins outside quotes, or inside them (-1 if there is none)."""
    import numpy as np
    import pyarrow as pa

    found: dict[int, list[int]] = {}
    for batch in batches:
        for lo, hi, block in _runs(batch):
            total = found.setdefault(block, [0, 0, -1, -1])
            inside = _inside_quotes(batch.column("value").slice(lo, hi - lo), total[1])
            for odd in (0, 1):
                starts = np.flatnonzero(inside[:-1] == odd)
                if len(starts):
                    total[2 + odd] = total[0] + int(starts[-1])
            total[0] += hi - lo
            total[1] = int(inside[-1])
    if found:
        columns = zip(*[(block, *total) for block, total in found.items()])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["block", "lines", "quotes", "last_outside", "last_inside"])


def _records(batches):
    """Join each block's lines to records; those cut by its borders come as parts."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    names = ["line_number", "block", "whole", "text"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.string()]
    block, line, inside = None, 0, 0
    held = None  # line number, whether it begins in this block, and texts of the record still open

    def one(whole: bool):
        values = (held[0], block, whole, "\n".join(held[2]))
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)

    for batch in batches:
        for lo, hi, here in _runs(batch):
            if here != block:
                if held:
                    yield one(False)
                held, block = None, here
                line, inside = batch.column("lines_before")[lo].as_py(), batch.column("inside")[lo].as_py()
                if inside:
                    held = (batch.column("open_record")[lo].as_py(), False, [])
            values = batch.column("value").slice(lo, hi - lo)
            at = _inside_quotes(values, inside)
            starts = np.flatnonzero(at[:-1] == 0)
            first = int(starts[0]) if len(starts) else hi - lo
            if held:
                held[2].extend(values.slice(0, first).to_pylist())
                if len(starts) or at[-1] == 0:
                    yield one(held[1])
                    held = None
            if len(starts):
                end = int(starts[-1]) if at[-1] else hi - lo  # a record still open at the end is held back
                ready = starts[starts < end]
                if len(ready):
                    bounds = pa.array(np.append(ready, end) - first, pa.int32())
                    texts = pc.binary_join(pa.ListArray.from_arrays(bounds, values.slice(first, end - first)), "\n")
                    n = len(ready)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(line + ready + 1, pa.int64()), pa.array(np.full(n, block), pa.int64()), pa.array(np.ones(n, bool)), texts.cast(pa.string())],
                        names=names,
                    )
                if at[-1]:
                    held = (line + end + 1, True, values.slice(end).to_pylist())
            line, inside = line + hi - lo, int(at[-1])
    if held:
        yield one(False)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(line_number, text) of every record of the CSV file at `path`, the header included.

    A record ends at a line end outside quotes. Line 1 is the file's first, and
    every line feed ends a line. Blank lines between records are left out. A
    quote that is never closed makes all that follows part of its record.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), "value")
    if len(lines.inputFiles()) != 1:
        raise ValueError(f"{path} is not one file")
    # One row per block, so these windows stay small however long the file is.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = lines.mapInArrow(_block_totals, _TOTALS).select(
        "*",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("inside"),
    )
    last = F.when(F.col("inside") == 0, F.col("last_outside")).otherwise(F.col("last_inside"))
    begun = totals.withColumn("begun", F.when(last >= 0, F.col("lines_before") + last + 1))
    blocks = begun.select("block", "lines_before", "inside", F.coalesce(F.last("begun", ignorenulls=True).over(earlier), F.lit(1)).alias("open_record"))

    # A broadcast join keeps the lines of a task in order.
    out = run_folder(spark, "csv_records")
    lines.join(F.broadcast(blocks), "block").select("block", "value", "lines_before", "inside", "open_record").mapInArrow(_records, _RECORDS).write.parquet(out)
    records = spark.read.schema(_RECORDS).parquet(out)
    parts = F.sort_array(F.collect_list(F.struct("block", "text")))
    cut = records.where("not whole").groupBy("line_number").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("text"))
    text = F.when(F.col("text").endswith("\r"), F.col("text").substr(F.lit(1), F.length("text") - 1)).otherwise(F.col("text"))
    return records.where("whole").select("line_number", "text").union(cut).withColumn("text", text).where(F.trim("text") != "")


def load_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """The CSV file at `path` as a table: line_number, then the columns of `types`, bound by header name.

    Types are bigint, double or string. Empty fields and missing-value tokens
    are null, as are values of another type. An absent column stops the job and
    is named; columns without any value are warned of, and the missing
    percentage of the others is logged. Records with more fields than the header
    are set aside in a table of their own, which a warning names.
    """
    records = read_records(spark, path)
    first = records.where("line_number = 1").select(split_fields(F.regexp_replace("text", "^﻿", "")).alias("names")).first()
    header = first["names"] if first else []
    fail_on_absent(path, required_columns(spark.createDataFrame([], ", ".join(f"`{c.replace('`', '``')}` string" for c in dict.fromkeys(header))), dict.fromkeys(types, "column")))

    names = F.array(*map(F.lit, header))
    data = records.where("line_number > 1").withColumn("fields", split_fields(F.col("text")))
    values = [typed(null_token(field_value(names, F.col("fields"), c)), kind).alias(f"_{i}") for i, (c, kind) in enumerate(types.items())]
    too_many = F.size("fields") > len(header)
    out = run_folder(spark, "csv_table")
    data.select("line_number", too_many.alias("_aside"), F.when(too_many, F.col("text")).alias("_text"), *values).write.parquet(out)
    table = spark.read.parquet(out)
    set_aside = table.where("_aside").count()
    if set_aside:
        log.warning("%s: set aside %d record(s) with too many fields, see _text in %s", path, set_aside, out)
    loaded = table.where("not _aside").select("line_number", *[F.col(f"_{i}").alias(c) for i, c in enumerate(types)])
    warn_missing(path, *missing_counts(loaded))
    return loaded
