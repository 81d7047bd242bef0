"""Missing values: a value is missing when it is null, or NaN in a floating column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreg.schema import is_floating


def is_missing(df: DataFrame, name: str) -> Column:
    """True where column `name` of `df` is null, or NaN for float/double columns."""
    col = F.col(f"`{name}`")
    if is_floating(df.schema[name].dataType):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def present_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into null, so aggregates skip it."""
    col = F.col(f"`{name}`")
    if is_floating(df.schema[name].dataType):
        return F.when(~F.isnan(col), col.cast("double"))
    return col.cast("double")


def labelled(df: DataFrame, target: str) -> DataFrame:
    """Rows whose target is neither null nor NaN."""
    return df.filter(~is_missing(df, target))
