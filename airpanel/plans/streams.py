"""Streaming queries run to completion over the stored tables (available-now triggers).

Each run uses a folder below the checkpoint root that is stable for the same
input, so rerunning resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airpanel.plans.devices import colocated_device_bias
from airpanel.schema import READING_COLUMNS
from airpanel.session import job_dir, stable_dir
from airpanel.streaming import feeds as sfeeds
from airpanel.streaming import uploads as supl


def _await(*queries):
    for q in queries:
        if q is not None:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()


def incremental_feed_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream the hourly station feed into an append-only readings table without repeats."""
    base = out or stable_dir(spark, "incremental_feed_ingest", root)
    _await(*sfeeds.start_feed_ingest(spark, f"{root}/station_hour.parquet", "station_hour",
                                     f"{base}/readings", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/readings").select(*READING_COLUMNS)


def live_corrected_uploads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stream uploads: first arrival per entry, typed, device offset removed."""
    base = out or stable_dir(spark, "live_corrected_uploads", root)
    stored = job_dir(spark, "device_offsets")  # every micro-batch reads the offsets again, so they are worked out once
    colocated_device_bias(spark, root).write.parquet(stored)
    offsets = spark.read.parquet(stored)
    _await(supl.start_live_corrections(spark, f"{root}/sensor_uploads.parquet", offsets,
                                       f"{base}/live", f"{base}/_checkpoint"))
    return spark.read.parquet(f"{base}/live").select(*supl.LIVE_COLUMNS)


ALERT_COLUMNS = ["device_id", "hour_start", "readings", "mean_pm2_5", "alert"]


def upload_hourly_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly mean corrected PM2.5 per device with a lateness limit and an alert flag.

    The stream emits each hour once the watermark has passed it. When the
    stored input is exhausted, the hours still open are completed from the live
    table with the same lateness rule, so the result covers the whole stream;
    they are returned, not written, so a later restart still emits them once.
    """
    base = out or stable_dir(spark, "upload_hourly_alerts", root)
    live = stable_dir(spark, "live_corrected_uploads", root)
    live_corrected_uploads(spark, root, live)
    _await(*supl.start_hourly_alerts(spark, f"{live}/live", f"{base}/alerts", f"{base}/_checkpoint"))
    emitted = spark.read.parquet(f"{base}/alerts").select(*ALERT_COLUMNS)
    closing, _ = supl.hourly_batch(spark.read.parquet(f"{live}/live"))
    still_open = closing.join(emitted.select("device_id", "hour_start"), ["device_id", "hour_start"], "left_anti")
    return emitted.unionByName(still_open.select(*ALERT_COLUMNS))
