"""Station calibration against the city's daily consensus.

Each reading is compared with the median of all readings of its city on that
day; a station's offset is its mean deviation over its whole history. The
offsets form a small bias table that can be fitted on one period and applied
to any other.

Scale notes. The exact median uses Spark's ``median`` aggregate, whose buffer
is a map from value to count with map-side partial aggregation, so memory per
(city, date) grows with the number of distinct values of the group, bounded by
the sensor's resolution and range, not with its row count. The station offset
is computed from per-(station, city, date) sums joined to the medians, so the
join runs on pre-aggregated rows instead of every reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.operators.lookups import spread_lookup
from airpanel.schema import UNKNOWN
from airpanel.session import stored

VALUE = "pm2_5"


def fill_labels(df: DataFrame, cols=("stationid", "city"), label: str = UNKNOWN) -> DataFrame:
    """Null labels become one shared ``label``; an absent label column is created."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(label)) if c in df.columns else F.lit(label) for c in cols}
    )


def with_date(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """``date`` of ``ts``, declared non-nullable (timestamps are never null in readings), so a join
    of readings with their own aggregates infers no one-sided null filter and Spark reuses the
    shared readings shuffle instead of computing it twice."""
    return df.withColumn("date", F.coalesce(F.to_date(F.col(ts)), F.lit("1970-01-01").cast("date")))


def city_daily_median(readings: DataFrame, value: str = VALUE, approximate: bool = False,
                      accuracy: int = 1000) -> DataFrame:
    """Median ``value`` and row count per (city, date); labels already filled.

    The approximate form keeps a quantile sketch per group whose rank error is at
    most n / ``accuracy`` and whose size does not grow with the group.
    """
    v = F.col(value)
    med = F.percentile_approx(v, 0.5, accuracy) if approximate else F.median(v)
    return (
        with_date(readings)
        .groupBy("city", "date")
        .agg(med.alias("city_median_pm25"), F.count(F.lit(1)).alias("readings"))
    )


def city_residuals(readings: DataFrame, value: str = VALUE) -> DataFrame:
    """Every reading with its city-day median and residual = value − median."""
    r = with_date(readings)
    med = city_daily_median(readings, value).drop("readings")
    return (
        r.join(med, ["city", "date"], "left")
        .withColumn("residual", F.col(value) - F.col("city_median_pm25"))
    )


def station_bias(readings: DataFrame, value: str = VALUE) -> DataFrame:
    """Mean residual per station against its city's daily median (the bias table).

    Labels must be filled first. Per-reading residuals are summed through
    per-(station, city, date) aggregates: sum(value − median) over a station's
    rows equals sum(value) − median × n within each of its city-days.
    """
    r = with_date(readings)
    v = F.col(value)
    med = city_daily_median(readings, value).drop("readings")
    parts = r.groupBy("stationid", "city", "date").agg(
        F.count(v).alias("n"), F.sum(v).alias("s")
    )
    return (
        parts.join(med, ["city", "date"], "left")
        .groupBy("stationid")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("s") - F.col("city_median_pm25") * F.col("n"))).alias("num"),
            F.sum("n").alias("den"),
        )
        .select("stationid", F.try_divide(F.col("num"), F.col("den")).alias("mean_bias_pm25"))
    )


def apply_bias(readings: DataFrame, bias: DataFrame, value: str = VALUE) -> DataFrame:
    """Subtract each station's offset; a missing or null offset is 0. Keeps every row.

    The bias table has one row per station; Spark's adaptive planner turns the
    join into a broadcast when the table's measured size allows it.
    """
    return (
        spread_lookup(readings, bias.select("stationid", "mean_bias_pm25"), "stationid", by="timestamp")
        .withColumn("mean_bias_pm25", F.coalesce(F.col("mean_bias_pm25"), F.lit(0.0)))
        .withColumn(f"{value}_corrected", F.col(value) - F.col("mean_bias_pm25"))
    )


def calibrate(readings: DataFrame, fit_on: Column | None = None, value: str = VALUE, fit_from: DataFrame | None = None):
    """(corrected readings, bias table). ``fit_on`` limits the rows used to fit offsets.

    ``fit_from``, when given, has the same rows with fewer columns, so fitting the offsets moves less.
    """
    filled = fill_labels(readings)
    fit = filled if fit_from is None else fill_labels(fit_from)
    bias = stored(station_bias(fit if fit_on is None else fit.where(fit_on), value), "station_bias")
    corrected = with_date(apply_bias(filled, bias, value))
    return corrected, bias


def calibration_stats(readings: DataFrame, value: str = VALUE) -> DataFrame:
    """Per-station mean, sample std and count of residuals, most negative first.

    Only a null city is filled (with ``Unknown``); rows without a station are left out.
    """
    r = fill_labels(readings, ("city",), "Unknown")
    res = city_residuals(r, value).where(F.col("stationid").isNotNull())
    return (
        res.groupBy("stationid")
        .agg(
            F.avg("residual").alias("mean"),
            F.stddev_samp("residual").alias("std"),
            F.count("residual").alias("count"),
        )
        .orderBy(F.col("mean").asc_nulls_last(), F.col("stationid"))
    )


def _box_stats(values: DataFrame, key: str, v: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count of ``v`` per ``key``."""
    q = values.groupBy(key).agg(
        F.percentile(F.col(v), [0.25, 0.5, 0.75]).alias("q"), F.count(v).alias("n")
    ).select(
        key, "n",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    inside = (F.col(v) >= lo) & (F.col(v) <= hi)
    return (
        values.join(q, key)
        .groupBy(key, "q1", "median", "q3", "iqr")
        .agg(
            F.min(F.when(inside, F.col(v))).alias("whisker_low"),
            F.max(F.when(inside, F.col(v))).alias("whisker_high"),
            F.count(F.when(~inside, 1)).alias("outliers"),
            F.min(lo).alias("lower_fence"),
            F.min(hi).alias("upper_fence"),
            F.count(F.lit(1)).alias("values"),
        )
    )


def calibration_box_stats(readings: DataFrame, k: int = 5, value: str = VALUE) -> DataFrame:
    """Box-plot figures of the residuals of the ``k`` stations with the lowest mean residual."""
    stats = calibration_stats(readings, value).where(F.col("mean").isNotNull())
    top = stats.orderBy(F.col("mean"), F.col("stationid")).limit(k).select("stationid")
    r = fill_labels(readings, ("city",), "Unknown")
    res = (
        city_residuals(r, value)
        .join(top, "stationid", "left_semi")
        .where(F.col("residual").isNotNull())
    )
    return _box_stats(res, "stationid", "residual").select(
        "stationid", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def outlier_fences(readings: DataFrame, value: str = VALUE) -> DataFrame:
    """Per-station interquartile fences of ``value`` and the readings outside them."""
    vals = readings.where(F.col("stationid").isNotNull() & F.col(value).isNotNull())
    q = vals.groupBy("stationid").agg(
        F.count(F.lit(1)).alias("values"),
        F.percentile(F.col(value), [0.25, 0.75]).alias("q"),
    ).select("stationid", "values", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    q = q.withColumns({
        "lower_fence": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "upper_fence": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    v = F.col(value)
    outside = vals.join(q, "stationid").groupBy("stationid").agg(
        F.count(F.when((v < F.col("lower_fence")) | (v > F.col("upper_fence")), 1)).alias("outliers")
    )
    return q.join(outside, "stationid").select(
        "stationid", "values", "q1", "q3", "lower_fence", "upper_fence", "outliers"
    )


def lowest_bias_stations(bias: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` stations with the most negative offset, ranked 1..k (ties by id)."""
    w = Window.orderBy(F.col("mean_bias_pm25"), F.col("stationid"))
    top = bias.where(F.col("mean_bias_pm25").isNotNull()).orderBy(
        F.col("mean_bias_pm25"), F.col("stationid")
    ).limit(k)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "stationid", "mean_bias_pm25"
    )
