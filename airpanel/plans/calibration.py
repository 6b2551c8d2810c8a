"""Calibration queries: city consensus, residuals and station offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators import calibrate as cal
from airpanel.sources.feeds import clean_readings


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return cal.fill_labels(clean_readings(spark, root))


def station_bias(spark: SparkSession, root: str) -> DataFrame:
    """Each station's mean PM2.5 deviation from its city's daily median."""
    return cal.station_bias(_labelled(spark, root))


def city_daily_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median PM2.5 and reading count per (city, date)."""
    r = cal.fill_labels(clean_readings(spark, root), ("city",))
    return cal.city_daily_median(r).select("city", "date", "city_median_pm25", "readings")


def approx_city_daily_median(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median PM2.5 per (city, date) for groups too large for an exact one."""
    r = cal.fill_labels(clean_readings(spark, root), ("city",))
    return cal.city_daily_median(r, approximate=True).select(
        "city", "date", F.col("city_median_pm25").alias("approx_median"), "readings"
    )


def city_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Every reading's PM2.5 minus the median of its city and day."""
    return cal.city_residuals(_labelled(spark, root)).select(
        "timestamp", "source", "stationid", "city", "date", "pm2_5", "city_median_pm25", "residual"
    )


def calibration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-station mean, spread and count of residuals, most negative first."""
    return cal.calibration_stats(clean_readings(spark, root))


def calibration_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures of the residuals of the five most negatively biased stations."""
    return cal.calibration_box_stats(clean_readings(spark, root))


def lowest_bias_stations(spark: SparkSession, root: str) -> DataFrame:
    """The five stations with the most negative offset."""
    return cal.lowest_bias_stations(station_bias(spark, root))


def outlier_fences(spark: SparkSession, root: str) -> DataFrame:
    """Per-station interquartile fences for PM2.5 and readings outside them."""
    return cal.outlier_fences(clean_readings(spark, root))


def calibrate_out_of_sample(spark: SparkSession, root: str, train_end: str = "2022-12-31") -> DataFrame:
    """Offsets fitted on the training period only, applied to every reading."""
    fit_on = F.col("timestamp") <= F.lit(train_end).cast("timestamp_ntz")
    corrected, _ = cal.calibrate(clean_readings(spark, root), fit_on=fit_on)
    return corrected.select(
        "timestamp", "source", "stationid", "city", "pm2_5", "date", "mean_bias_pm25", "pm2_5_corrected"
    )
