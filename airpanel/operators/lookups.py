"""Joins of a large table with a small one whose keys are unevenly used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_lookup(rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "left", spread: int = 32) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per ``key``, as a left, inner or left semi join.

    The rows of one key are spread over ``spread`` groups by the column ``by``, and the lookup is copied into each.
    So neither a station that reports far more than others nor the rows without a key gather in one task.
    """
    if how not in ("left", "inner", "left_semi"):
        raise ValueError(f"a lookup join is left, inner or left_semi, not {how}")
    groups = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    copies = lookup.select("*", groups.alias("_spread"))
    spreading = rows.withColumn("_spread", F.pmod(F.xxhash64(by), F.lit(spread)).cast("int"))
    return spreading.join(copies, [key, "_spread"], how).drop("_spread")
