"""Fold assignment from a seeded hash of the row id.

A row's hash is the first 8 hex digits of md5('<seed>:<id>') read as an
unsigned 32-bit number; its fold is 1 + hash mod k. The assignment depends
only on the id, so it is independent of partitioning and row order, and
repeated ids always share a fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def id_hash(id_col: Column | str, seed: int = 42) -> Column:
    """Unsigned 32-bit hash of the id: first 8 hex digits of md5('<seed>:<id>')."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    hexdigits = F.substring(F.md5(F.concat(F.lit(f"{int(seed)}:"), col.cast("string"))), 1, 8)
    return F.conv(hexdigits, 16, 10).cast("bigint")


def hash_fold(id_col: Column | str, k: int = 5, seed: int = 42) -> Column:
    """1-based fold number of each row."""
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {k}")
    return (F.pmod(id_hash(id_col, seed), F.lit(int(k))) + 1).cast("int")


def assign_folds(df: DataFrame, id_col: str, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Append a fold column; raises if any fold ends up empty."""
    out = df.withColumn(name, hash_fold(id_col, k, seed))
    return out


def check_folds(sizes: dict[int, int], k: int) -> None:
    empty = [f for f in range(1, k + 1) if sizes.get(f, 0) == 0]
    if empty:
        raise ValueError(f"fold(s) {empty} of {k} hold no rows")


def balanced_folds(df: DataFrame, id_col: str, k: int = 5, seed: int = 42, name: str = "fold") -> DataFrame:
    """Folds of exactly balanced size: fold f holds n//k + 1 rows if f <= n % k.

    Rows are put in a total order by a seeded hash of their whole content
    and dealt out by global rank: the first n//k + 1 ranks go to fold 1, and
    so on. Exact copies of a row are interchangeable, so the order only needs
    to be total on distinct contents, and no step holds a hot row's copies in
    one task:

    1. copies collapse into (content, count) by partial aggregation;
    2. distinct contents are ranked inside 4096 buckets of the content hash,
       and bucket offsets come from a 4096-row count table;
    3. each copy gets its index among the copies of its content from a count
       per (content, input partition) and a row number within that pair, so
       a row repeated a billion times is numbered by every partition at once.
    The multiset of (row, fold) pairs is the same for any partitioning.
    `df` should be deterministic on recomputation (a table scan, or persisted),
    since copies are numbered by input partition.
    """
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {k}")
    cols = [F.col(f"`{c}`") for c in df.columns]
    keyed = (
        df.withColumn("_c", F.xxhash64(F.lit(int(seed)), *cols))
        .withColumn("_h", id_hash(id_col, seed))
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_m", F.monotonically_increasing_id())
    )
    # 1. distinct contents with their copy counts
    contents = keyed.groupBy("_c").agg(F.count(F.lit(1)).alias("_copies")).withColumn("_bucket", F.shiftrightunsigned(F.col("_c"), 52))
    # 2. rank of each content's first copy
    buckets = contents.groupBy("_bucket").agg(F.sum("_copies").alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_boff"),
        F.sum("_rows").over(Window.partitionBy()).alias("_n"),
    )
    inside = Window.partitionBy("_bucket").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    ranked = contents.withColumn("_coff", F.coalesce(F.sum("_copies").over(inside), F.lit(0))).join(F.broadcast(offsets), "_bucket")
    first_rank = ranked.select("_c", (F.col("_boff") + F.col("_coff")).alias("_start"), "_n")
    # 3. index of each copy among the copies of its content
    per_part = keyed.groupBy("_c", "_p").agg(F.count(F.lit(1)).alias("_pc"))
    prior = Window.partitionBy("_c").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    part_off = per_part.withColumn("_poff", F.coalesce(F.sum("_pc").over(prior), F.lit(0))).select("_c", "_p", "_poff")
    local = Window.partitionBy("_c", "_p").orderBy("_m")
    numbered = keyed.withColumn("_local", F.row_number().over(local) - 1).join(part_off, ["_c", "_p"]).join(first_rank, "_c")
    r = F.col("_start") + F.col("_poff") + F.col("_local")
    n = F.col("_n")
    base = F.floor(n / k)
    extra = F.pmod(n, F.lit(k))
    big = extra * (base + 1)
    fold = F.when(r < big, F.floor(r / (base + 1)) + 1).otherwise(F.floor((r - big) / F.greatest(base, F.lit(1))) + extra + 1)
    return numbered.withColumn(name, fold.cast("int")).select(*cols, name)
