"""Profiles of the readings table: statistics, coverage, calendars and correlation.

Every profile is one or two aggregations with map-side partial aggregation;
none collects rows on the driver. Date and week spines come from
``sequence`` over the observed range, so empty periods appear as null rows
without a join against a calendar table.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.operators.lookups import spread_lookup
from airpanel.schema import MEASURES, TEXT_COLUMNS


def _unpivot_stats(one_row: DataFrame, cols, fields) -> DataFrame:
    """Turn a one-row aggregate with ``{col}__{field}`` columns into a row per column."""
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in cols
    ])
    return one_row.select(F.inline(rows))


def summary_stats(df: DataFrame, cols=None, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """count, mean, min, p25, p50, p75, max and sample std of each numeric column.

    Exact quartiles interpolate linearly at (count − 1) × q; the approximate form
    uses a quantile sketch whose rank error is at most count / ``accuracy``.
    """
    cols = list(cols or [c for c in MEASURES if c in df.columns])
    aggs = []
    for c in cols:
        v = F.col(c)
        q = (F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy) if approximate
             else F.percentile(v, [0.25, 0.5, 0.75]))
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.min(v).alias(f"{c}__min"),
            q.alias(f"{c}__q"),
            F.max(v).alias(f"{c}__max"),
            F.stddev_samp(v).alias(f"{c}__std"),
        ]
    one = df.agg(*aggs)
    one = one.select(*[
        e for c in cols for e in (
            F.col(f"{c}__count"), F.col(f"{c}__mean"), F.col(f"{c}__min"),
            F.col(f"{c}__q")[0].cast("double").alias(f"{c}__p25"),
            F.col(f"{c}__q")[1].cast("double").alias(f"{c}__p50"),
            F.col(f"{c}__q")[2].cast("double").alias(f"{c}__p75"),
            F.col(f"{c}__max"), F.col(f"{c}__std"),
        )
    ])
    return _unpivot_stats(one, cols, ["count", "mean", "min", "p25", "p50", "p75", "max", "std"])


def profile_columns(df: DataFrame, cols=TEXT_COLUMNS) -> DataFrame:
    """Filled count, distinct count, most frequent value (ties: smallest) and its count."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    freq = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = freq.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.struct(F.col("value"), F.col("n")), F.struct(-F.col("n"), F.col("value"))).alias("top"),
    )
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, ord int")
    return (
        names.join(prof, "column", "left")
        .select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
            F.col("top.value").alias("top"),
            F.col("top.n").alias("freq"),
        )
    )


def missing_ratio(df: DataFrame, cols=("pm2_5", "pm10", "no2", "o3", "so2", "co")) -> DataFrame:
    """Share of rows where each column is null."""
    one = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(f"{c}__missing_ratio") for c in cols])
    return _unpivot_stats(one, cols, ["missing_ratio"])


def source_coverage(df: DataFrame) -> DataFrame:
    """First and last timestamp and row count per source, largest first."""
    return (
        df.groupBy("source")
        .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
             F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("source"))
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-null ``key``, largest first, ties by key."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col(key))
    )


def busiest(df: DataFrame, key: str) -> DataFrame:
    """One row: the non-null ``key`` with the most rows (ties: smallest key).

    Null keys are ranked last instead of filtered out, so no filter is pushed into
    this branch and it shares the input's shuffle with the query that uses it.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col(key).isNull(), F.col("rows").desc(), F.col(key)).limit(1).select(key)


def keep_busiest(df: DataFrame, key: str) -> DataFrame:
    """All rows of the busiest ``key``: a semi join with the one-row key table (broadcast)."""
    return df.join(F.broadcast(busiest(df, key)), key, "left_semi").select(*df.columns)


def timeline(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """All timestamps in ascending order, repeats kept."""
    return df.select(ts).orderBy(ts)


def _day_spine(df: DataFrame, by=()) -> DataFrame:
    """Every date from the first to the last reading date, per ``by`` group."""
    rng = df.groupBy(*by).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return rng.select(*by, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))


def daily_means(df: DataFrame, cols=MEASURES, by=()) -> DataFrame:
    """Mean of each column per calendar date (and ``by``), empty days as null rows."""
    d = df.withColumn("date", F.to_date("timestamp"))
    means = d.groupBy(*by, "date").agg(*[F.avg(c).alias(c) for c in cols])
    return _day_spine(d, by).join(means, [*by, "date"], "left").select(*by, "date", *cols)


def daily_means_by_station(df: DataFrame) -> DataFrame:
    """Per station and date: mean PM2.5, mean PM10 and rows, missing days kept."""
    d = df.where(F.col("stationid").isNotNull()).withColumn("date", F.to_date("timestamp"))
    agg = d.groupBy("stationid", "date").agg(
        F.avg("pm2_5").alias("pm2_5_mean"), F.avg("pm10").alias("pm10_mean"),
        F.count(F.lit(1)).alias("rows"),
    )
    return (
        _day_spine(agg, ["stationid"]).join(agg, ["stationid", "date"], "left")
        .select("stationid", "date", "pm2_5_mean", "pm10_mean",
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    )


def seasonal_profile(df: DataFrame, value: str = "pm2_5") -> DataFrame:
    """Mean ``value`` by month of year and, separately, by hour of day (one pass)."""
    d = df.select(F.month("timestamp").alias("month"), F.hour("timestamp").alias("hour"), value)
    g = d.groupingSets([["month"], ["hour"]], "month", "hour").agg(
        F.avg(value).alias(f"mean_{value}"), F.count(F.lit(1)).alias("rows"),
        F.grouping("month").alias("_gm"),
    )
    return g.select(
        F.when(F.col("_gm") == 0, F.lit("month")).otherwise(F.lit("hour")).alias("grain"),
        F.when(F.col("_gm") == 0, F.col("month")).otherwise(F.col("hour")).cast("int").alias("bucket"),
        F.col(f"mean_{value}"), F.col("rows"),
    )


CORRELATION_POLLUTANTS = ["pm2_5", "pm10", "no", "no2", "nox", "nh3", "co", "so2", "o3"]


def pearson(x: Column, y: Column, prefix: str):
    """Aggregates giving Pearson r over pairwise-complete rows: (days, r)."""
    sxy, sxx, syy = F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)
    return [
        F.regr_count(y, x).alias(f"{prefix}__days"),
        F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)).alias(f"{prefix}__r"),
    ]


def correlation_matrix(daily: DataFrame, cols=CORRELATION_POLLUTANTS) -> DataFrame:
    """Pearson r and pair count for every ordered pair of ``cols`` (diagonal is 1 unless null)."""
    pairs = list(combinations_with_replacement(cols, 2))
    one = daily.agg(*[e for a, b in pairs for e in pearson(F.col(a), F.col(b), f"{a}__{b}")])
    rows = []
    for a, b in pairs:
        r = F.col(f"{a}__{b}__r")
        r = F.when(r.isNotNull(), F.lit(1.0)) if a == b else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        days = F.col(f"{a}__{b}__days").cast("bigint")
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r"), days.alias("days")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r"), days.alias("days")))
    return one.select(F.inline(F.array(*rows)))


def week_end(ts: Column) -> Column:
    """The Sunday that closes the Monday-to-Sunday week of ``ts``."""
    d = F.to_date(ts)
    return F.date_add(d, 6 - F.weekday(d))


def weekly_station_vs_network(df: DataFrame, station: DataFrame, value: str = "pm2_5") -> DataFrame:
    """Weekly mean of one station beside the weekly exact median of all readings.

    ``station`` is a one-row table holding the station id (for example the
    busiest). It is joined to the readings, so the readings feed both the
    station table and the weekly aggregate from one shared shuffle.
    """
    from pyspark.sql import Window

    sid = F.broadcast(station.select(F.col("stationid").alias("_sid")))
    d = df.select(week_end("timestamp").alias("week_end"), "stationid", value)
    d = d.join(sid, d["stationid"] == sid["_sid"], "left")
    v = F.col(value)
    wk = d.groupBy("week_end").agg(
        F.avg(F.when(F.col("_sid").isNotNull(), v)).alias("station_mean"),
        F.median(v).alias("network_median"),
        F.max("_sid").alias("_sid"),
    )
    rng = d.agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    spine = rng.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    # one row per week of the covered span: a window over this small table spreads the station id
    everywhere = Window.partitionBy()
    return spine.join(wk, "week_end", "left").select(
        "week_end", F.max("_sid").over(everywhere).alias("stationid"), "station_mean", "network_median"
    )


def station_coverage(df: DataFrame) -> DataFrame:
    """Hours reported against hours spanned and the longest gap, per station.

    Repeats collapse to distinct (station, hour) first, so a station's window
    holds at most one row per hour of the covered period.
    """
    from pyspark.sql import Window

    hours = df.where(F.col("stationid").isNotNull()).select("stationid", "timestamp").distinct()
    w = Window.partitionBy("stationid").orderBy("timestamp")
    gaps = hours.withColumn(
        "gap", F.timestamp_diff("HOUR", F.lag("timestamp").over(w), F.col("timestamp")) - 1
    )
    out = gaps.groupBy("stationid").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("hours_reported"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap_h"),
    )
    spanned = (F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1).cast("bigint")
    return out.select(
        "stationid", "first_ts", "last_ts", spanned.alias("hours_spanned"), "hours_reported",
        (F.col("hours_reported") / spanned).alias("coverage"), "longest_gap_h",
    )


def enrich_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Left join of register details on ``stationid``; the reading's city wins when set."""
    reg = stations.select(
        "stationid", "stationname", F.col("city").alias("_reg_city"), "state", "status"
    )
    return (
        spread_lookup(df, reg, "stationid", by="timestamp")
        .withColumn("city", F.coalesce(F.col("city"), F.col("_reg_city")))
        .drop("_reg_city")
    )


def matched_station_count(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Distinct register names reached by the readings' station ids.

    Distinct ids are taken before the join, so the join runs on one row per
    station instead of every reading.
    """
    ids = df.select("stationid").where(F.col("stationid").isNotNull()).distinct()
    return ids.join(stations.select("stationid", "stationname"), "stationid").agg(
        F.count_distinct("stationname").alias("matched_stations")
    )


def top_k(df: DataFrame, order, k: int = 5) -> DataFrame:
    """The first ``k`` rows under ``order`` (a per-task top-k, then one small merge)."""
    return df.orderBy(*order).limit(k)


def exceedance_days(daily: DataFrame, limit: float, value: str = "pm2_5_mean") -> DataFrame:
    """Per station and month: days with a mean, days whose mean is above ``limit``, and the longest run of
    consecutive such dates. Runs are cut at the month's end; a day without a mean ends one."""
    keys = ["stationid", "month"]
    days = daily.where(F.col(value).isNotNull()).select(
        "stationid", F.trunc("date", "month").alias("month"), F.to_date("date").alias("date"), (F.round(value, 6) > limit).alias("above"))
    # the date less its rank is the same for consecutive dates
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("date"))
    runs = days.where("above").withColumn("run", F.date_sub("date", rank)).groupBy(*keys, "run").agg(F.count("*").alias("days"))
    longest = runs.groupBy(F.col("stationid").alias("_station"), F.col("month").alias("_month")).agg(F.max("days").alias("longest_run"))
    counts = days.groupBy(*keys).agg(F.count("*").alias("measured_days"), F.count_if("above").alias("exceedance_days"))
    same = F.col("stationid").eqNullSafe(F.col("_station")) & (F.col("month") == F.col("_month"))
    return counts.join(longest, same, "left").select(
        *keys, "measured_days", "exceedance_days", F.coalesce("longest_run", F.lit(0).cast("long")).alias("longest_run"))
