"""Series tables of the quantile forecaster, built from bias-corrected readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators import sequences as sq
from airpanel.operators.calibrate import calibrate
from airpanel.session import stored
from airpanel.sources.feeds import clean_readings

ENCODER, HORIZON, PERIODS = 168, 24, 30


def sequence_input(spark: SparkSession, root: str) -> DataFrame:
    """Corrected PM2.5 per station with an hour index and calendar inputs."""
    r = clean_readings(spark, root, columns=["timestamp", "stationid", "city", "pm2_5"])
    # a reading without a value changes no median, no offset and no series
    valued = stored(r.where(F.col("pm2_5").isNotNull()), "series_readings")
    corrected, _ = calibrate(valued)
    return sq.sequence_input(corrected, first_from=valued)


def keep_long_series(spark: SparkSession, root: str) -> DataFrame:
    """Series with more rows than history plus horizon."""
    return sq.keep_long_series(sequence_input(spark, root), ENCODER, HORIZON)


def holdout_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Training rows of the forecaster with the global cutoff."""
    return sq.holdout_cutoff(keep_long_series(spark, root), HORIZON, PERIODS)


def _filled(spark, root):
    kept = keep_long_series(spark, root)
    return sq.fill_timesteps(kept), sq.holdout_value(kept, HORIZON, PERIODS)


def fill_timesteps(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series without gaps, repeats averaged."""
    return sq.fill_timesteps(keep_long_series(spark, root))


def normalize_by_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-series scaling fitted on training rows."""
    filled, cutoff = _filled(spark, root)
    return sq.normalize_by_series(stored(filled, "filled_series"), cutoff)


def encode_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Series codes and z-scored known inputs."""
    filled, cutoff = _filled(spark, root)
    return sq.encode_covariates(stored(filled, "filled_series"), cutoff)


def sliding_samples(spark: SparkSession, root: str) -> DataFrame:
    """Training samples: up to 168 past and 24 future hours per origin."""
    filled, cutoff = _filled(spark, root)
    return sq.sliding_samples(filled, cutoff)


def last_window(spark: SparkSession, root: str) -> DataFrame:
    """One validation sample per series."""
    filled, _ = _filled(spark, root)
    return sq.last_window(stored(filled, "filled_series"), ENCODER, HORIZON)
