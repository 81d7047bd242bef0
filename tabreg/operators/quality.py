"""Load-time checks and profiles as single Spark aggregates over a table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabreg.functions.missing import is_missing

log = logging.getLogger(__name__)


def required_columns(df: DataFrame, required: Mapping[str, str]) -> list[tuple[str, str, bool]]:
    """(column, role, present) for each required column; exact, case-sensitive names."""
    have = set(df.columns)
    return [(c, role, c in have) for c, role in required.items()]


def fail_on_absent(table: str, checks: Sequence[tuple[str, str, bool]]) -> None:
    absent = [c for c, _, ok in checks if not ok]
    if absent:
        raise ValueError(f"{table}: required column(s) {absent} are missing")


def type_report(df: DataFrame, expected: Mapping[str, str]) -> list[tuple[str, str | None, str | None, str]]:
    """(column, expected, actual, status) for every expected or present column."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for c, t in expected.items():
        a = actual.get(c)
        out.append((c, t, a, "missing" if a is None else ("ok" if a == t else "mismatch")))
    for c, a in actual.items():
        if c not in expected:
            out.append((c, None, a, "extra"))
    return out


def missing_counts(df: DataFrame) -> tuple[int, dict[str, int]]:
    """(rows, {column: missing}) in one aggregate; NaN counts in floating columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.when(is_missing(df, c), 1)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    r = df.agg(*aggs).collect()[0]
    return int(r["_rows"]), {c: int(r[f"_m{i}"]) for i, c in enumerate(df.columns)}


def missing_percent_expr(missing: Column, rows: Column) -> Column:
    """100 * missing / rows rounded half to even at 2 decimals; 0 for no rows."""
    return F.bround(F.when(rows > 0, F.lit(100.0) * missing / rows).otherwise(F.lit(0.0)), 2)


def missing_table(df: DataFrame, table: str | None = None) -> DataFrame:
    """(table, column, missing, rows) from one aggregate, unpivoted."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.when(is_missing(df, c), 1)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    items = [F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(df.columns)]
    out = df.agg(*aggs).select(F.col("_rows").alias("rows"), F.explode(F.array(*items)).alias("e")).select("e.column", "e.missing", "rows")
    if table is not None:
        out = out.select(F.lit(table).alias("table"), "*")
    return out


def warn_missing(table: str, rows: int, missing: dict[str, int]) -> None:
    for c, m in missing.items():
        if m == rows:
            log.warning("%s: column %r has no present value", table, c)
        elif m:
            log.info("%s: column %r is %.2f%% missing", table, c, 100.0 * m / max(rows, 1))


def logical_bytes(df: DataFrame, name: str) -> Column:
    """Logical size of a column: 8 per non-null long/double, UTF-8 bytes of strings."""
    col = F.col(f"`{name}`")
    dt = df.schema[name].dataType
    if isinstance(dt, T.StringType):
        return F.coalesce(F.sum(F.octet_length(col)), F.lit(0)).cast("bigint")
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return (F.count(col) * 8).cast("bigint")
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return (F.count(col) * 4).cast("bigint")
    if isinstance(dt, T.BooleanType):
        return F.count(col).cast("bigint")
    return F.coalesce(F.sum(F.octet_length(col.cast("string"))), F.lit(0)).cast("bigint")


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, type, missing count, logical bytes, table rows and columns."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count(F.when(is_missing(df, c), 1)).alias(f"_m{i}"), logical_bytes(df, c).alias(f"_b{i}")]
    items = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(i).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"_m{i}").cast("bigint").alias("missing"),
            F.col(f"_b{i}").alias("bytes"),
        )
        for i, c in enumerate(df.columns)
    ]
    return (
        df.agg(*aggs)
        .select(F.col("_rows").alias("rows"), F.explode(F.array(*items)).alias("e"))
        .select("e.*", F.col("rows").cast("bigint").alias("rows"), F.lit(len(df.columns)).alias("columns"))
    )


def missing_patterns(df: DataFrame) -> DataFrame:
    """Row counts per list of missing columns (stored order)."""
    names = [F.when(is_missing(df, c), F.lit(c)) for c in df.columns]
    pattern = F.filter(F.array(*names), lambda x: x.isNotNull())
    return df.select(pattern.alias("pattern")).groupBy("pattern").agg(F.count(F.lit(1)).alias("rows")).select(
        "pattern", F.size("pattern").alias("columns"), "rows"
    )
