"""Folders of raw CSV feeds with differing headers → one typed readings table.

Files are grouped by their header line and each layout is scanned once, so
columns never bind by position across layouts. Values are read as text, the
usual missing-value tokens become null, names are normalised, the time is
taken from the layout's time columns, and every row is tagged with its feed:
the stem of its file, or the subfolder that holds its part files. Tables without a time column are kept apart as metadata.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.functions.parsing import (
    DATE_MINUTE_PATTERN, DATE_PATTERN, DATETIME_PATTERN, numeric_text, strict_date, strict_date_minute,
    strict_datetime,
)
from airpanel.schema import MEASURES

# Text that counts as missing when a CSV is read (the common spreadsheet and dataframe tokens).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Raw column names that mean the same reading column.
DEFAULT_ALIASES = {"station_id": "stationid", "pm2.5": "pm2_5"}


def normalize_name(name: str) -> str:
    """Trimmed, lower case, each space or dot replaced by ``_``."""
    return re.sub(r"[ .]", "_", name.strip().lower())


def normalize_columns(df: DataFrame, aliases: dict | None = None) -> DataFrame:
    """Rename columns by ``normalize_name`` and then ``aliases``; raise when two collide."""
    aliases = {normalize_name(k): v for k, v in {**DEFAULT_ALIASES, **(aliases or {})}.items()}
    names = [aliases.get(normalize_name(c), normalize_name(c)) for c in df.columns]
    dup = {n for n in names if names.count(n) > 1}
    if dup:
        raise ValueError(f"column names collide after normalising: {sorted(dup)}")
    return df.toDF(*names)


def _col(name: str) -> Column:
    """A column by its exact name, even when the name holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_tokens(df: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Text columns with missing-value tokens (after trimming) as null."""
    toks = F.array(*[F.lit(t) for t in tokens])
    return df.select(*[
        F.when(F.array_contains(toks, F.trim(_col(c))), F.lit(None)).otherwise(_col(c)).alias(c)
        if isinstance(df.schema[c].dataType, T.StringType) else _col(c)
        for c in df.columns
    ])


def read_raw_csv(spark: SparkSession, paths, schema=None) -> DataFrame:
    """CSV files of one layout as text columns, NA tokens as null, plus ``row_id``, ``_file`` and ``_path``.

    ``row_id`` increases with the position in each file's split, so it breaks
    ties in file order.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
    df = reader.csv(paths if isinstance(paths, list) else [paths])
    df = null_tokens(df)
    return df.withColumns({
        "_file": F.col("_metadata.file_name"),
        "_path": F.col("_metadata.file_path"),
        "row_id": F.monotonically_increasing_id(),
    })


def tag_source(df: DataFrame, name: str | Column | None = None) -> DataFrame:
    """``source`` = ``name``, a text or a column, or the file stem of each row when no name is given."""
    src = (name if isinstance(name, Column) else F.lit(name)) if name is not None else F.regexp_replace(F.col("_file"), r"\.[^.]*$", "")
    return df.withColumn("source", src)


def resolve_timestamp(df: DataFrame, parsers: dict | None = None) -> DataFrame:
    """Add ``timestamp`` from the layout's time columns; rows whose time does not parse are dropped.

    The columns are chosen by schema, not per row: ``date`` + ``time``, else
    ``datetime``, else ``date``, else ``timestamp``. Raises when there is none.
    """
    p = {"date_time": strict_date_minute, "datetime": strict_datetime, "date": strict_date,
         "timestamp": strict_datetime, **(parsers or {})}
    cols = set(df.columns)
    if {"date", "time"} <= cols:
        joined = F.concat(F.col("date"), F.lit(" "), F.col("time"))
        ts: Column = F.coalesce(p["date_time"](joined), p["datetime"](joined))
    elif "datetime" in cols:
        ts = p["datetime"](F.col("datetime"))
    elif "date" in cols:
        ts = p["date"](F.col("date"))
    elif "timestamp" in cols:
        ts = p["timestamp"](F.col("timestamp").cast("string"))
    else:
        raise ValueError("no time column (date + time, datetime, date or timestamp)")
    return df.withColumn("timestamp", ts).where(F.col("timestamp").isNotNull())


def coerce_numeric(df: DataFrame, cols=MEASURES) -> DataFrame:
    """The listed columns that exist, as doubles; text that is not a plain number is null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: numeric_text(F.col(c).cast("string")) for c in present})


def union_sources(frames) -> DataFrame:
    """Union by name, missing columns null; a column typed differently across frames becomes text."""
    frames = list(frames)
    types: dict[str, set] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, set()).add(fld.dataType.simpleString())
    mixed = {n for n, t in types.items() if len(t) > 1}
    out = None
    for f in frames:
        f = f.withColumns({c: F.col(c).cast("string") for c in mixed if c in f.columns}) if mixed else f
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    if out is None:
        raise ValueError("no frame given")
    return out


def _layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per header line found below ``folder``: its files, with the feed that each belongs to.

    The executors look for the headers, so many files need no loop over them. Files without any line are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value")
    first = lines.where("start = 0").groupBy("path").agg(F.min_by("value", "line").alias("header"))
    return first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header")


def _feed_of(spark: SparkSession, folder: str) -> Column:
    """The name of the file or subfolder directly below ``folder`` that holds the file ``_path``, without its suffix."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root)
    inside = re.escape(root.toUri().getRawPath().rstrip("/"))  # spelt as in _path, with escaped characters
    name = F.regexp_extract("_path", f"^(?:[^/]+:)?(?://[^/]*)?{inside}/+([^/]+)", 1)
    return F.regexp_replace(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), r"\.[^.]*$", "")


def ingest_directory(spark: SparkSession, folder: str, aliases: dict | None = None):
    """(typed readings, {feed: metadata table}) from the CSV files below ``folder``.

    A feed is one file ``<feed>.csv`` or a subfolder ``<feed>`` of part files, whose headers may differ. Files with
    the same header are one scan. Raises when no file has a time column.
    """
    readings, meta, feed = [], {}, _feed_of(spark, folder)
    for layout in _layouts(spark, folder).collect():  # as many rows as there are different headers
        paths = [unquote(p) for p in layout["paths"]]
        raw = tag_source(normalize_columns(read_raw_csv(spark, paths), aliases), feed).drop("_path")
        try:
            typed = resolve_timestamp(raw)
        except ValueError:
            for name in [r[0] for r in raw.select("source").distinct().collect()]:
                part = raw.where(F.col("source") == name).drop("_file", "row_id", "source")
                meta[name] = union_sources([meta[name], part]) if name in meta else part
            continue
        readings.append(coerce_numeric(typed).drop("_file"))
    if not readings:
        raise ValueError("no input file has a time column")
    return union_sources(readings), meta
