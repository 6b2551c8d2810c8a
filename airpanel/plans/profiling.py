"""Exploratory profiles of the readings: statistics, coverage, calendars, correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.functions.calendar import calendar_columns
from airpanel.operators import profile
from airpanel.operators.splits import split_by_date as _split_by_date
from airpanel.sources.feeds import clean_readings


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last time and row count of each source."""
    return profile.source_coverage(clean_readings(spark, root))


def summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, extremes, exact quartiles and std of every measure."""
    return profile.summary_stats(clean_readings(spark, root))


def approx_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    """summary_stats with sketched quartiles, for fast profiling at scale."""
    return profile.summary_stats(clean_readings(spark, root), approximate=True)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Filled count, distinct values and most frequent value of the text columns."""
    return profile.profile_columns(clean_readings(spark, root))


def missing_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of readings missing each of six pollutants."""
    return profile.missing_ratio(clean_readings(spark, root))


def timeline(spark: SparkSession, root: str) -> DataFrame:
    """Sorted timestamps of all readings, repeats kept."""
    return profile.timeline(clean_readings(spark, root))


def station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per station, largest first."""
    return profile.key_counts(clean_readings(spark, root, columns=["timestamp", "stationid"]), "stationid")


def busiest_station_rows(spark: SparkSession, root: str) -> DataFrame:
    """All readings of the station with the most readings."""
    return profile.keep_busiest(clean_readings(spark, root), "stationid")


def daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Network-wide daily mean of every measure, empty days as null rows."""
    return profile.daily_means(clean_readings(spark, root))


def daily_means_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean PM2.5 and PM10 per station, missing days kept."""
    return profile.daily_means_by_station(clean_readings(spark, root))


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean PM2.5 by month of year and by hour of day."""
    return profile.seasonal_profile(clean_readings(spark, root))


def pollutant_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson matrix of nine pollutants over network daily means."""
    return profile.correlation_matrix(profile.daily_means(clean_readings(spark, root)))


def weekly_station_vs_network(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean PM2.5 of the busiest station beside the weekly network median."""
    r = clean_readings(spark, root)
    return profile.weekly_station_vs_network(r, profile.busiest(r, "stationid"))


BUSIEST_SOURCE_POLLUTANTS = ["pm2_5", "pm10", "no2", "o3", "so2", "co"]


def busiest_source_daily_means(spark: SparkSession, root: str) -> DataFrame:
    """Daily means of six pollutants for the source with the most readings."""
    r = profile.keep_busiest(clean_readings(spark, root), "source")
    return profile.daily_means(r, BUSIEST_SOURCE_POLLUTANTS, by=["source"])


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hours reported against hours spanned and the longest gap, per hourly station."""
    r = clean_readings(spark, root, names=["station_hour"])
    return profile.station_coverage(r)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with date, hour, weekday (Monday = 0), month and day of year."""
    r = clean_readings(spark, root)
    return r.select("timestamp", "source", "stationid", "city", "pm2_5", *calendar_columns("timestamp", with_date=True))


def split_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Each reading labelled train, valid or test by the calendar cut-offs."""
    r = clean_readings(spark, root).select("timestamp", "source", "stationid", "city", "pm2_5")
    return _split_by_date(r)


def exceedance_days(spark: SparkSession, root: str, limit: float = 60.0) -> DataFrame:
    """Measured days, days above the 24-hour limit and their longest run, per station and month."""
    return profile.exceedance_days(daily_means_by_station(spark, root), limit)
