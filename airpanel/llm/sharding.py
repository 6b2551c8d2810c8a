"""Dealing records to shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpanel.llm.shared import numbered


def rendezvous(key: Column, weights: list[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins the record.

    Every shard draws a number from the hash of the key and its own index, scaled by its weight, and the
    lowest wins. The draws of other shards do not change when one is added, so records move only to it.
    A shard gets records in proportion to its weight; null keys count as one key.
    """
    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[draw(i, w) for i, w in enumerate(weights)]))["shard"]


def shard_records(df: DataFrame, key: str, weights: list[float], grown_by: float | None = None) -> DataFrame:
    """Adds ``shard`` and ``slot``, the record's place in its shard (from 0, without gaps).

    ``grown_by`` also adds ``grown_shard``: where the record goes once one more shard of that weight
    exists. Rows with equal keys share a shard and get slots of their own. Columns of these names are replaced,
    all others kept as they are. An empty table gives no rows.
    """
    order = [c for c, kind in df.dtypes if kind.split("<")[0] not in ("map", "variant") and c not in ("shard", "slot", "grown_shard")]
    out = df.withColumn("shard", rendezvous(F.col(key), weights))
    if grown_by is not None:
        out = out.withColumn("grown_shard", rendezvous(F.col(key), [*weights, grown_by]))
    return numbered(out, "shard", [key, *[c for c in order if c != key]], "slot")
