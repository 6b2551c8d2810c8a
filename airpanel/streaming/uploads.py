"""Live correction of low-cost sensor uploads and hourly alerts.

``start_live_corrections`` reads uploads as a stream in upload order, keeps
each entry's first arrival (its id stays in the state, so re-sent copies are ignored
whenever they come), types the values, and removes the device's co-location
offset with a stream-static join. ``start_hourly_alerts`` reads that output
table as its own stream: rows count for their measurement hour only when they
arrive within the lateness limit, and an hour's result is emitted once the
watermark passes it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from airpanel.operators.devices import hour_start
from airpanel.sources.uploads import coerce_uploads

LIVE_COLUMNS = ["entry_id", "device_id", "stationid", "measured_at", "uploaded_at", "pm2_5", "pm2_5_corrected"]


#: Entry ids are remembered in this many groups. Each costs some milliseconds in every micro-batch that has rows for it,
#: however few. A stream that resumes needs the number that it began with.
ENTRY_GROUPS = 1 << 11


def _first_arrivals(key, pdfs, state):
    """Emit the earliest copy of each entry of a group the first time it is seen."""
    seen = np.frombuffer(state.get[0], dtype=np.int64) if state.exists else np.empty(0, np.int64)
    batch = pd.concat(list(pdfs), ignore_index=True)
    new = batch[~batch["entry_id"].isin(seen)].sort_values("uploaded_at", kind="stable").drop_duplicates("entry_id")
    if len(new):
        state.update((np.concatenate((seen, new["entry_id"].to_numpy(np.int64))).tobytes(),))
        yield new[batch.columns.drop("_group")]


def first_arrivals(raw: DataFrame) -> DataFrame:
    """One row per entry id: its first arrival, across all micro-batches."""
    grouped = raw.withColumn("_group", F.pmod(F.xxhash64("entry_id"), F.lit(ENTRY_GROUPS)))
    return grouped.groupBy("_group").applyInPandasWithState(
        _first_arrivals, raw.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )


def corrected(typed: DataFrame, offsets: DataFrame) -> DataFrame:
    """Drop rows without a measurement time and subtract the device's mean difference."""
    off = offsets.select("device_id", F.col("mean_diff").alias("_off"))
    return (
        typed.where(F.col("measured_at").isNotNull())
        .join(off, "device_id", "left")
        .withColumn("pm2_5_corrected", F.col("pm2_5") - F.coalesce(F.col("_off"), F.lit(0.0)))
        .select(*LIVE_COLUMNS)
    )


def start_live_corrections(spark: SparkSession, src: str, offsets: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True):
    from airpanel.streaming import stream_source

    raw = stream_source(spark, src)
    rows = corrected(coerce_uploads(first_arrivals(raw)), offsets)
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (rows.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/live").trigger(**trig).start(out))


def _above(col: str, threshold: float):
    """Whether a mean is above the threshold. Readings are decimal fractions, so a mean that equals the threshold
    may come out a little above it, depending on the order of the sum; the ninth decimal is beyond that."""
    return F.round(F.col(col), 9) > F.lit(threshold)


def hourly(rows: DataFrame, lateness_hours: int = 2, threshold: float = 60.0) -> tuple[DataFrame, DataFrame]:
    """(hourly alert rows, rows dropped for lateness) from live corrected rows.

    A row of measurement hour H counts when uploaded_at ≤ H + 1 h + lateness.
    The watermark on H lags by the same 1 h + lateness, so no row that counts
    arrives after its hour was emitted.
    """
    h = rows.withColumn("hour_start", hour_start("measured_at"))
    deadline = F.col("hour_start") + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
    on_time = h.where(F.col("uploaded_at") <= deadline)
    late = h.where(F.col("uploaded_at") > deadline).select("device_id", "entry_id", "hour_start", "uploaded_at")
    # Watermarks need a zoned timestamp: read the wall-clock hour as UTC, without the session zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    event = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("hour_start")))
    agg = (
        on_time.where(F.col("pm2_5_corrected").isNotNull())
        .withColumn("_event", event)
        .withWatermark("_event", f"{1 + lateness_hours} hours")
        .groupBy("device_id", "_event", "hour_start")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("pm2_5_corrected").alias("mean_pm2_5"))
        .withColumn("alert", _above("mean_pm2_5", threshold))
        .drop("_event")
    )
    return agg, late


def hourly_batch(rows: DataFrame, lateness_hours: int = 2, threshold: float = 60.0) -> tuple[DataFrame, DataFrame]:
    """The rule of ``hourly`` applied to a bounded table: (hourly rows, rows dropped for lateness)."""
    h = rows.withColumn("hour_start", hour_start("measured_at"))
    deadline = F.col("hour_start") + F.expr(f"INTERVAL {1 + lateness_hours} HOURS")
    agg = (
        h.where((F.col("uploaded_at") <= deadline) & F.col("pm2_5_corrected").isNotNull())
        .groupBy("device_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("pm2_5_corrected").alias("mean_pm2_5"))
        .withColumn("alert", _above("mean_pm2_5", threshold))
    )
    return agg, h.where(F.col("uploaded_at") > deadline)


def start_hourly_alerts(spark: SparkSession, live_out: str, out: str, checkpoint: str, lateness_hours: int = 2,
                        threshold: float = 60.0, available_now: bool = True):
    from airpanel.streaming import stream_source

    rows = stream_source(spark, live_out)
    agg, late = hourly(rows, lateness_hours, threshold)
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q1 = (agg.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/alerts").trigger(**trig).start(out))
    q2 = (late.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/late").trigger(**trig).start(f"{out}_late"))
    return q1, q2


def late_per_device(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}_late").groupBy("device_id").agg(F.count(F.lit(1)).alias("late_rows"))
