"""Exact quantiles found by rank, with memory that does not grow with the number of different values.

Spark's exact percentile keeps every different value of a group in one buffer. Here the values are counted, put
in order over many tasks, and only the tasks whose rows hold a wanted rank add up counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.session import ensure_checkpoint_dir


def ranked_stats(df: DataFrame, cols, probabilities=(0.25, 0.5, 0.75), partitions: int | None = None) -> DataFrame:
    """Per column of ``cols``: count, mean, min, max, sample std and ``quantiles``, which interpolate linearly at
    (count − 1) × probability. Nulls do not count; a column without values has count 0 and nulls."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])))
    counted = values.where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
    parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    # stored, so that every later step sees the same ranges
    ordered = counted.repartitionByRange(parts, "column", "value").withColumn("part", F.spark_partition_id()).checkpoint()

    # one row per column and range: how many values lie before it, and the column's totals
    whole = Window.partitionBy("column")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ordered.groupBy("column", "part").agg(
        F.sum("n").alias("size"), F.sum(F.col("n") * F.col("value")).alias("total"), F.min("value").alias("low"), F.max("value").alias("high"))
    ranges = ranges.select(
        "column", "part", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(whole).alias("count"),
        (F.sum("total").over(whole) / F.sum("size").over(whole)).alias("mean"), F.min("low").over(whole).alias("min"), F.max("high").over(whole).alias("max"))
    placed = ordered.join(F.broadcast(ranges), ["column", "part"])
    squares = placed.groupBy("column").agg(
        *[F.first(c).alias(c) for c in ("count", "mean", "min", "max")], F.sum(F.col("n") * (F.col("value") - F.col("mean")) ** 2).alias("squares"))

    # only ranges that hold a wanted rank are searched for the value there
    places = [(F.col("count") - 1) * F.lit(float(p)) for p in probabilities]
    ranks = F.array(*[rank for place in places for rank in (F.floor(place), F.ceil(place))])
    sought = F.filter(ranks, lambda rank: (rank >= F.col("before")) & (rank < F.col("before") + F.col("size")))
    running = Window.partitionBy("column", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    near = placed.where(F.size(sought) > 0).withColumn("end", F.col("before") + F.sum("n").over(running))

    def value_at(rank):
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("n")), F.col("value")))

    found = near.groupBy("column").agg(*[
        value_at(bound(place)).alias(f"{name}{i}") for i, place in enumerate(places) for name, bound in (("low", F.floor), ("high", F.ceil))])
    share = [place - F.floor(place) for place in places]
    quantiles = F.array(*[F.when(s == 0, F.col(f"low{i}")).otherwise(F.col(f"low{i}") * (1 - s) + F.col(f"high{i}") * s) for i, s in enumerate(share)])
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column"))
    return names.join(squares.join(found, "column"), "column", "left").select(
        "column", F.coalesce("count", F.lit(0).cast("bigint")).alias("count"), "mean", "min", "max",
        F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1))).alias("std"),
        F.when(F.col("count") > 0, quantiles).alias("quantiles"))
