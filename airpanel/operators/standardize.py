"""One time zone and one unit per pollutant across feeds, and weather covariates.

Feed times are local wall-clock times without zone; ``to_utc`` reads them in the zone of their city and returns
UTC wall-clock times. Concentrations go to µg/m³: ``co`` arrives in mg/m³.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.operators.devices import hour_start

# Factor that turns each measure's feed unit into µg/m³ (co is reported in mg/m³).
TO_UG_M3 = {"co": 1000.0}
WEATHER = ["temperature", "humidity", "wind_speed", "pressure", "rain"]


def to_utc(df: DataFrame, zones: DataFrame, default_zone: str = "UTC", ts: str = "timestamp", city: str = "city") -> DataFrame:
    """Adds ``timezone`` and ``timestamp_utc``: the local wall-clock ``ts`` read in its city's zone, as UTC wall-clock.

    ``zones`` has one ``timezone`` per ``city``; rows without one are read in ``default_zone``. When clocks go back,
    a local time occurs twice and means the earlier instant. When they go forward, a skipped one moves by the gap.
    """
    named = zones.select(F.col("city").alias("_zone_city"), "timezone")
    out = df.drop("timezone").join(named, F.col(city) == F.col("_zone_city"), "left").drop("_zone_city")
    out = out.withColumn("timezone", F.coalesce("timezone", F.lit(default_zone)))
    return out.withColumn("timestamp_utc", F.convert_timezone(F.col("timezone"), F.lit("UTC"), F.col(ts)))


def station_city(readings: DataFrame) -> DataFrame:
    """The city that each station's readings name most often; of equally frequent ones the first by name."""
    named = readings.where("stationid is not null and city is not null").groupBy("stationid", "city").count()
    return named.groupBy("stationid").agg(F.min_by("city", F.struct(-F.col("count"), F.col("city"))).alias("station_city"))


def to_standard_units(df: DataFrame, factors: dict = TO_UG_M3) -> DataFrame:
    """Measures converted to µg/m³ by ``factors``; other columns unchanged."""
    return df.withColumns({c: F.col(c) * F.lit(f) for c, f in factors.items() if c in df.columns})


def hourly_weather(reports: DataFrame) -> DataFrame:
    """Mean of each weather value per city and clock ``hour``; repeated reports count once, NaN as missing."""
    values = [F.avg(F.nanvl(c, F.lit(None))).alias(c) for c in WEATHER]
    return reports.distinct().groupBy("city", hour_start("observed_at").alias("hour")).agg(*values)


def enrich_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Readings with the ``hour`` they fall in and the weather of their city then, null where none was reported."""
    own = weather.select(F.col("city").alias("_city"), F.col("hour").alias("_hour"), *WEATHER)
    r = readings.withColumn("hour", hour_start("timestamp"))
    return r.join(own, (F.col("city") == F.col("_city")) & (F.col("hour") == F.col("_hour")), "left").drop("_city", "_hour")
