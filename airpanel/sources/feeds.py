"""The four measurement feeds and the typed readings table built from them.

A feed is one table of raw lines: hourly or daily, keyed by station or by
city. ``clean_readings`` turns the feeds into one typed table: the time text
is parsed strictly, NaN becomes null, lines repeated exactly within a feed
count once, and each row is tagged with its feed name in ``source``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.functions.parsing import nan_to_null, strict_date, strict_datetime
from airpanel.schema import MEASURES, READING_COLUMNS


@dataclass(frozen=True)
class Feed:
    name: str
    time_column: str      # "datetime" for hourly feeds, "date" for daily feeds
    has_station: bool
    has_city: bool

    def parse_time(self, text: Column) -> Column:
        return strict_datetime(text) if self.time_column == "datetime" else strict_date(text)


# The measurement feeds: table name, time column, and which labels it carries.
FEEDS = (
    Feed("station_hour", "datetime", True, True),
    Feed("city_hour", "datetime", False, True),
    Feed("station_day", "date", True, False),
    Feed("city_day", "date", False, True),
)
FEED_BY_NAME = {f.name: f for f in FEEDS}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``name`` below the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """The raw feed tables found below ``root``, by feed name."""
    names = names or [f.name for f in FEEDS]
    return {n: read_table(spark, root, n) for n in names}


def typed_columns(feed: Feed, timestamp: Column) -> list[Column]:
    """The readings columns of one feed's raw lines, given its parsed time."""
    return [
        timestamp.alias("timestamp"),
        F.lit(feed.name).alias("source"),
        (F.col("stationid") if feed.has_station else F.lit(None).cast("string")).alias("stationid"),
        (F.col("city") if feed.has_city else F.lit(None).cast("string")).alias("city"),
        *[nan_to_null(F.col(m)).alias(m) for m in MEASURES],
        F.col("aqi_bucket").cast("string").alias("aqi_bucket"),
    ]


def line_digest(raw: DataFrame) -> Column:
    """64 bits that tell different lines of the same time apart. Hashes pass over nulls, so which columns are null is hashed too."""
    line = [c for name in raw.columns for c in (F.col(name), F.col(name).isNull())]
    return F.xxhash64(*line).alias("_line")


def distinct_lines(lines: DataFrame, feed: Feed, month: Column) -> DataFrame:
    """``lines`` without repeats. Equal lines meet in the task of their station or city and ``month``.

    Most lines differ, so looking for repeats where they are read would only hold a whole file's lines in memory.
    What is later added up for a station or city and day already lies together. A task keeps its different lines in
    memory, so there are always as many tasks as ``spark.sql.shuffle.partitions`` says. Left to Spark, they would be
    merged by their compressed size, which says little about that memory.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels = [c for c, there in (("stationid", feed.has_station), ("city", feed.has_city)) if there and c in lines.columns]
    if not labels:
        return lines.repartition(tasks, "_line").dropDuplicates()
    return lines.withColumn("_month", month).repartition(tasks, *labels, "_month").dropDuplicates().drop("_month")


def type_feed(raw: DataFrame, feed: Feed, columns=None) -> DataFrame:
    """Raw lines of one feed as typed readings; lines with an invalid time are dropped.

    Exact repeats of a line count once; equality is judged on the line as written. With ``columns``, only these
    are typed, and a digest stands for the rest of the line when repeats are looked for, so much less is shuffled.
    """
    timestamp = feed.parse_time(F.col(feed.time_column))
    if columns is None:
        typed = distinct_lines(raw, feed, F.substring(feed.time_column, 1, 7)).select(*typed_columns(feed, timestamp))
    else:
        wanted = [c for c, name in zip(typed_columns(feed, timestamp), READING_COLUMNS) if name in {"timestamp", *columns}]
        lines = raw.select(*wanted, line_digest(raw)).where(F.col("timestamp").isNotNull())
        typed = distinct_lines(lines, feed, F.trunc("timestamp", "month")).drop("_line")
    typed = typed.withColumnRenamed("timestamp", "_ts").where(F.col("_ts").isNotNull())
    # Rows without a valid time are dropped; the kept column is then declared non-nullable (the
    # literal is never used), so joins on it or on its date infer no extra null filters and both
    # sides of a self-join keep identical plans that Spark can share.
    never = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return typed.select(F.coalesce(F.col("_ts"), never).alias("timestamp"), *[c for c in typed.columns if c != "_ts"])


def clean_feeds(frames: dict[str, DataFrame], columns=None) -> DataFrame:
    """Union of the typed feeds, columns in readings order, or ``columns`` only."""
    out = None
    for name, raw in frames.items():
        typed = type_feed(raw, FEED_BY_NAME[name], columns).select(*(columns or READING_COLUMNS))
        out = typed if out is None else out.unionByName(typed)
    if out is None:
        raise ValueError("no feed given")
    return out


def clean_readings(spark: SparkSession, root: str, names=None, columns=None) -> DataFrame:
    """The readings table from the feeds stored below ``root``, with all its rows; ``columns`` are those needed."""
    return clean_feeds(read_feeds(spark, root, names), columns)


def rejected_feed_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """Lines dropped because their time text is not a valid time, per source and text."""
    out = None
    for name, raw in frames.items():
        feed = FEED_BY_NAME[name]
        text = F.col(feed.time_column)
        bad = (
            raw.select(text.alias("raw_value"))
            .where(feed.parse_time(text).isNull())
            .groupBy("raw_value")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(name).alias("source"), "raw_value", "lines")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """A stored readings table with ``timestamp`` as ``timestamp_ntz``; raises when the path is missing."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        raise FileNotFoundError(path)
    df = spark.read.parquet(path)
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
