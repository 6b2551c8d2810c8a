"""Queries about where and when readings were taken: time zones, weather, neighbouring stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators import neighbours, spatial, standardize
from airpanel.operators.calibrate import calibrate
from airpanel.session import job_dir
from airpanel.sources import sinks
from airpanel.sources.feeds import clean_readings, read_table


def standardize_zones_units(spark: SparkSession, root: str, default_zone: str = "UTC") -> DataFrame:
    """Readings with UTC times and every concentration in µg/m³.

    A reading's zone is that of its city or, if it names none with a zone, of the city that its station's readings
    name most often.
    """
    r, zones = clean_readings(spark, root), read_table(spark, root, "city_zones")
    known = zones.select(F.col("city").alias("_known"))
    placed = r.join(standardize.station_city(r), "stationid", "left").join(known, F.col("city") == F.col("_known"), "left")
    placed = placed.withColumn("_city", F.coalesce("_known", "station_city", "city")).drop("_known", "station_city")
    out = standardize.to_utc(standardize.to_standard_units(placed), zones, default_zone, city="_city")
    return out.select("timestamp", "timestamp_utc", "timezone", *[c for c in r.columns if c != "timestamp"])


def weather_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Readings with the weather service's reports for their city and clock hour."""
    weather = standardize.hourly_weather(read_table(spark, root, "weather_hour"))
    out = standardize.enrich_weather(clean_readings(spark, root), weather)
    return out.select("timestamp", "source", "stationid", "city", "pm2_5", "pm10", "hour", *standardize.WEATHER)


def station_distance_graph(spark: SparkSession, root: str) -> DataFrame:
    """Each station's five nearest other stations, with their distances."""
    return neighbours.nearest_stations(read_table(spark, root, "station_sites"))


def spatial_model_input(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each station hour's corrected PM2.5 with that of its nearest neighbours, the weather and the split; written to ``out``."""
    corrected, _ = calibrate(clean_readings(spark, root, columns=["timestamp", "source", "stationid", "city", "pm2_5"]))
    weather = standardize.hourly_weather(read_table(spark, root, "weather_hour"))
    hourly = standardize.enrich_weather(corrected.where("source = 'station_hour'"), weather)
    table = spatial.spatial_input(hourly, station_distance_graph(spark, root))
    return sinks.read_table(spark, sinks.write_table(table, out or f"{job_dir(spark, 'spatial_model_input')}/table"))
