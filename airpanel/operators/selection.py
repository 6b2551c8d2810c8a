"""Choosing the target and feature columns of a model table, and dropping incomplete rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

IDENTIFIERS = ("row_id", "_gidx", "time_idx")


def pick_target(df: DataFrame, candidates=("pm2.5", "pm2_5")) -> str:
    """The first candidate target present in ``df``; raises when none is."""
    for c in candidates:
        if c in df.columns:
            return c
    raise ValueError(f"no target column among {list(candidates)}")


def select_features(df: DataFrame, target: str | None = None, exclude=IDENTIFIERS) -> list[str]:
    """Numeric and boolean columns other than the target and identifiers, in table order."""
    target = target or pick_target(df)
    numeric = (T.NumericType, T.BooleanType)
    feats = [f.name for f in df.schema.fields
             if isinstance(f.dataType, numeric) and f.name != target and f.name not in exclude]
    if not feats:
        raise ValueError("no numeric feature columns")
    return feats


def drop_missing(df: DataFrame, cols) -> DataFrame:
    """Rows where every listed column is set."""
    return df.na.drop(subset=list(cols))
