"""Restartable, exactly-once ingestion of a feed read as a stream of lines.

Lines are typed as in the batch readings table. ``dropDuplicates`` over every
column of the line, without a watermark, keeps one state entry per distinct
line, so a repeat is dropped however late it arrives; lines with an invalid
time are filtered first and never enter the state. The sink is a Parquet table (append), whose
commit log and the query checkpoint together make a restart neither lose nor
repeat lines. Rejected lines are counted per source in a second stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.sources.feeds import FEED_BY_NAME, typed_columns


def typed_stream(lines: DataFrame, feed_name: str) -> DataFrame:
    """Streaming lines of one feed typed as readings; invalid times dropped; repeats once."""
    feed = FEED_BY_NAME[feed_name]
    ts = feed.parse_time(F.col(feed.time_column))
    distinct_lines = lines.where(ts.isNotNull()).dropDuplicates()
    return distinct_lines.select(*typed_columns(feed, feed.parse_time(F.col(feed.time_column))))


def rejected_lines(lines: DataFrame, feed_name: str) -> DataFrame:
    """Lines whose time text is not a valid time, tagged with their source."""
    feed = FEED_BY_NAME[feed_name]
    text = F.col(feed.time_column)
    return lines.where(feed.parse_time(text).isNull()).select(
        F.lit(feed.name).alias("source"), text.alias("raw_value"))


def start_feed_ingest(spark: SparkSession, src: str, feed_name: str, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append typed, distinct lines of the Parquet feed at ``src`` to the table ``out``.

    A micro-batch takes all new files, or ``max_files_per_trigger`` of them.

    Rejected lines go to ``out + "_rejected"``; their count per source is a
    group-by over that table. Both sinks are exactly-once file sinks with their
    own checkpoints. Returns the two streaming queries.
    """
    from airpanel.streaming import stream_source

    limit = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    lines = stream_source(spark, src, **limit)
    trig = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    q1 = (typed_stream(lines, feed_name).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/readings").trigger(**trig).start(out))
    q2 = (rejected_lines(lines, feed_name).writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/rejected").trigger(**trig).start(f"{out}_rejected"))
    return q1, q2


def dropped_per_source(spark: SparkSession, out: str) -> DataFrame:
    """Rejected line counts per source from the ingest's rejected table."""
    return spark.read.parquet(f"{out}_rejected").groupBy("source").agg(F.count(F.lit(1)).alias("dropped"))
