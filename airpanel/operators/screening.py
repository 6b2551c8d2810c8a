"""Outlier screening: values outside the fences of their series are blanked and kept for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.schema import MEASURES

#: The index is derived from the pollutants, so it is not screened.
SCREENED = [c for c in MEASURES if c != "aqi"]


def series_fences(readings: DataFrame, values=SCREENED) -> DataFrame:
    """Lower and upper interquartile fence of each value per series, rounded to 6 decimals.

    A series is a station, or a city for readings without one; ``kind`` tells them apart.
    """
    q = _with_series(readings).where("series is not null").groupBy("kind", "series").agg(*[F.percentile(c, [0.25, 0.75]).alias(c) for c in values])
    fence = lambda c, side, q: F.round(F.col(c)[q] + side * 1.5 * (F.col(c)[1] - F.col(c)[0]), 6)
    return q.select("kind", "series", *[f for c in values for f in (fence(c, -1, 0).alias(f"low_{c}"), fence(c, 1, 1).alias(f"high_{c}"))])


def _with_series(readings: DataFrame) -> DataFrame:
    return readings.withColumns({"kind": F.when(F.col("stationid").isNotNull(), "station").otherwise("city"), "series": F.coalesce("stationid", "city")})


def judged_readings(readings: DataFrame, values=SCREENED) -> DataFrame:
    """Readings with their series and ``blanked``: each value outside its fences, with its name and the fences.

    Readings without a station and a city have no series, and nothing of them is blanked.
    """
    fences = series_fences(readings, values).withColumnsRenamed({"kind": "_kind", "series": "_series"})
    out = _with_series(readings).join(fences, (F.col("kind") == F.col("_kind")) & (F.col("series") == F.col("_series")), "left")
    outside = lambda c: (F.col(c) < F.col(f"low_{c}")) | (F.col(c) > F.col(f"high_{c}"))
    found = F.array_compact(F.array(*[F.when(outside(c), F.struct(
        F.lit(c).alias("pollutant"), F.col(c).alias("value"), F.col(f"low_{c}").alias("lower_fence"), F.col(f"high_{c}").alias("upper_fence"))) for c in values]))
    return out.withColumn("blanked", found).select(*readings.columns, "kind", "series", "blanked")


def screened(judged: DataFrame, values=SCREENED) -> DataFrame:
    """Readings without the blanked values, and ``outliers``, how many these were."""
    gone = lambda c: F.exists("blanked", lambda x: x["pollutant"] == c)
    return judged.withColumns({c: F.when(~gone(c), F.col(c)) for c in values}).withColumn("outliers", F.size("blanked")).drop("kind", "series", "blanked")


def quarantined(judged: DataFrame) -> DataFrame:
    """One row per blanked value."""
    return judged.select("kind", "series", "timestamp", "source", F.inline("blanked"))
