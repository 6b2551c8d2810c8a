"""The preparation and calibration jobs: read feeds, write tables and reports.

Each job takes the folder of input tables and an output folder (by default a
fresh folder below the session's checkpoint root) and returns the table it
wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.operators import aqi, profile, screening
from airpanel.operators.calibrate import calibrate
from airpanel.schema import READING_COLUMNS
from airpanel.session import job_dir
from airpanel.sources import sinks
from airpanel.sources.feeds import FEED_BY_NAME, clean_feeds, clean_readings, read_table

TIME_COLUMNS = ("datetime", "date", "timestamp")


def route_tables(frames: dict) -> tuple[dict, dict]:
    """Split tables into feeds (with a time column) and metadata (without)."""
    feeds = {n: df for n, df in frames.items() if any(c in df.columns for c in TIME_COLUMNS)}
    meta = {n: df for n, df in frames.items() if n not in feeds}
    if not feeds:
        raise ValueError("no input has a time column")
    return feeds, meta


def prepare_job(spark: SparkSession, frames: dict, out: str) -> dict:
    """Combined readings (one row per timestamp and source), summary, timeline, metadata.

    Returns the folders written. The deduplication key leaves out the
    station, as the combined table is defined: an hourly station feed keeps one
    station per hour.
    """
    feeds, meta = route_tables(frames)
    unknown = [n for n in feeds if n not in FEED_BY_NAME]
    if unknown:
        raise ValueError(f"no layout known for feed(s): {', '.join(unknown)}")
    combined = clean_feeds(feeds).dropDuplicates(["timestamp", "source"]).select(*READING_COLUMNS)
    # partitioned by source and year, so later reads of one feed or period prune whole folders
    combined = combined.withColumn("year", F.year("timestamp"))
    runs = {"combined": sinks.write_table(combined, f"{out}/combined", partition_by=["source", "year"])}
    written = sinks.read_table(spark, f"{out}/combined").select(*READING_COLUMNS)
    runs["summary"] = sinks.write_report(profile.summary_stats(written), f"{out}/summary_stats")
    runs["timeline"] = sinks.write_report(profile.timeline(written), f"{out}/timeline", single_file=False)
    for name, df in meta.items():
        runs[f"meta_{name}"] = sinks.write_table(df, f"{out}/metadata/{name}")
    return runs


def prepare_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the preparation job on the feeds and register below ``root``; return the combined table."""
    out = out or job_dir(spark, "prepare_readings")
    names = [*FEED_BY_NAME, "stations"]
    prepare_job(spark, {n: read_table(spark, root, n) for n in names}, out)
    return sinks.read_table(spark, f"{out}/combined").select(*READING_COLUMNS)


def calibrate_job(spark: SparkSession, readings: DataFrame, out: str, fit_from: DataFrame | None = None) -> dict:
    """Bias table report and corrected readings table; ``fit_from`` as in ``calibrate``."""
    corrected, bias = calibrate(readings, fit_from=fit_from)
    return {
        "bias": sinks.write_report(bias, f"{out}/station_bias"),
        "corrected": sinks.write_table(corrected.withColumn("year", F.year("timestamp")), f"{out}/corrected",
                                       partition_by=["source", "year"]),
    }


def calibrate_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the calibration job on the readings of ``root``; return the corrected table."""
    out = out or job_dir(spark, "calibrate_readings")
    values = clean_readings(spark, root, columns=["timestamp", "stationid", "city", "pm2_5"])
    calibrate_job(spark, clean_readings(spark, root), out, values)
    return sinks.read_table(spark, f"{out}/corrected").select(
        "timestamp", "source", "stationid", "city", "pm2_5", "date", "mean_bias_pm25", "pm2_5_corrected"
    )


def screen_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Blank every pollutant value outside its series' fences; write the screened readings and, for review, the
    blanked values below ``out``."""
    out = out or job_dir(spark, "screen_readings")
    judged = screening.judged_readings(clean_readings(spark, root)).persist()  # both tables come from one judgement
    try:
        sinks.write_table(screening.quarantined(judged), f"{out}/quarantine")
        sinks.write_table(screening.screened(judged), f"{out}/screened")
    finally:
        judged.unpersist()
    return sinks.read_table(spark, f"{out}/screened").select(*READING_COLUMNS[:-1], "outliers")


def aqi_consistency(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reported AQI and band of every reading against those recomputed from its pollutants; a report below ``out``
    counts the inconsistent rows of each source and station."""
    out = out or job_dir(spark, "aqi_consistency")
    checked = aqi.check_index(clean_readings(spark, root))
    sinks.write_report(aqi.inconsistent_per_station(checked), f"{out}/inconsistent_rows")
    return checked.select("timestamp", "source", "stationid", "city", "aqi", "aqi_bucket",
                          "expected_aqi", "expected_bucket", "aqi_ok", "bucket_ok")
