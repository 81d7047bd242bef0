"""Feature and target selection, and detection of feature roles by type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def feature_columns(df: DataFrame, target: str | None, id_col: str | None, features: Sequence[str] | None = None) -> list[str]:
    """The listed features (checked), else every column but the target and the id."""
    if features is None:
        return [c for c in df.columns if c not in {target, id_col}]
    features = list(features)
    if target is not None and target in features:
        raise ValueError(f"the feature list names the target column {target!r}")
    absent = [c for c in features if c not in df.columns]
    if absent:
        raise ValueError(f"feature column(s) {absent} are not in the input")
    return features


def select_features(df: DataFrame, target: str | None, id_col: str | None, features: Sequence[str] | None = None) -> DataFrame:
    """id, the features in order, then the target; values untouched."""
    feats = feature_columns(df, target, id_col, features)
    lead = [id_col] if id_col and id_col in df.columns else []
    tail = [target] if target and target in df.columns else []
    return df.select(*[F.col(f"`{c}`") for c in lead + feats + tail])
