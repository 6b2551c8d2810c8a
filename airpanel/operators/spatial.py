"""The input of a spatio-temporal model: each station hour beside its neighbours and the weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.operators.splits import split_label
from airpanel.operators.standardize import WEATHER


def with_neighbour_values(hours: DataFrame, graph: DataFrame, k: int = 5, value: str = "pm2_5") -> DataFrame:
    """Adds ``neighbour_{value}``: the value of each neighbour in the same hour, in order of its rank.

    ``hours`` has one row per ``stationid`` and ``timestamp``. Each value is sent to the stations that have its own
    as a neighbour, so all values of a station hour meet in one aggregation. A neighbour without that hour is null,
    and the array is empty for stations outside the graph.
    """
    links = graph.select(F.col("stationid").alias("_to"), "neighbour", "rank")
    sent = hours.join(links, F.col("stationid") == F.col("neighbour")).groupBy(F.col("_to").alias("stationid"), "timestamp").agg(
        *[F.max(F.when(F.col("rank") == i, F.col(value))).alias(f"_n{i}") for i in range(1, k + 1)])
    degree = graph.groupBy("stationid").agg(F.max("rank").alias("_degree"))
    both = hours.join(sent, ["stationid", "timestamp"], "left").join(degree, "stationid", "left")
    values = F.slice(F.array(*[f"_n{i}" for i in range(1, k + 1)]), 1, F.coalesce("_degree", F.lit(0)))
    return both.withColumn(f"neighbour_{value}", values).drop("_degree", *[f"_n{i}" for i in range(1, k + 1)])


def spatial_input(corrected: DataFrame, graph: DataFrame, k: int = 5) -> DataFrame:
    """One row per station hour with a corrected value, from corrected readings that have the weather."""
    measured = F.col("pm2_5_corrected").isNotNull()
    hours = corrected.groupBy("stationid", "timestamp").agg(
        F.avg("pm2_5_corrected").alias("pm2_5"), F.count(F.when(measured, 1)).alias("_n"), *[F.avg(c).alias(c) for c in WEATHER]).where("_n > 0")
    return with_neighbour_values(hours, graph, k).select(
        "stationid", "timestamp", "pm2_5", "neighbour_pm2_5", *WEATHER, split_label("timestamp").alias("split"))
