"""Series preparation for the quantile forecaster.

Every per-series window here runs after the series is reduced to one row per
(group_id, time_idx), so a window partition holds at most one row per hour of
the covered period: its size is fixed by the time span, not by the data
volume. Global quantities (first timestamp, last hour index, scaler moments)
enter the plan as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.operators.lookups import spread_lookup
from airpanel.operators.ranks import ranked_stats
from airpanel.session import stored

#: Hours of a series that are put in order together.
PART_HOURS = 2688
SERIES = ["group_id", "timestamp", "time_idx", "day_of_week", "hour", "pm2_5"]


def sequence_input(corrected: DataFrame, target: str = "pm2_5_corrected", key: str = "stationid",
                   first_from: DataFrame | None = None) -> DataFrame:
    """Series rows: corrected target, hour index from the first timestamp, calendar inputs.

    ``first_from``, when given, is a cheaper table with the same timestamps of
    non-null targets (for example the raw readings with a value), used only to
    find the first timestamp.
    """
    rows = corrected.where(F.col(target).isNotNull()).select(
        F.col(key).cast("string").alias("group_id"), "timestamp", F.col(target).alias("pm2_5")
    )
    # One value: read it now, so later steps can nest their own scalar subqueries over this table.
    first = (rows if first_from is None else first_from).agg(F.min("timestamp").cast("string")).first()[0]
    t0 = F.lit(first).cast("timestamp_ntz")
    return rows.select(
        "group_id", "timestamp",
        F.timestamp_diff("HOUR", t0, F.col("timestamp")).cast("bigint").alias("time_idx"),
        F.weekday("timestamp").cast("int").alias("day_of_week"),
        F.hour("timestamp").cast("int").alias("hour"),
        "pm2_5",
    )


def keep_long_series(df: DataFrame, encoder: int = 168, horizon: int = 24) -> DataFrame:
    """Rows of series with strictly more than ``encoder + horizon`` rows."""
    long_ids = stored(df.groupBy("group_id").count().where(F.col("count") > encoder + horizon).select("group_id"), "long_series")
    return spread_lookup(df, long_ids, "group_id", by="timestamp", how="left_semi")


def holdout_value(df: DataFrame, horizon: int = 24, periods: int = 30):
    """Scalar column: the last hour index of all rows minus ``horizon × periods``."""
    return df.agg((F.max("time_idx") - F.lit(horizon * periods)).cast("bigint")).scalar()


def holdout_cutoff(df: DataFrame, horizon: int = 24, periods: int = 30) -> DataFrame:
    """Training rows: time_idx at or before the global cutoff, with the cutoff as a column."""
    cutoff = holdout_value(df, horizon, periods)
    return df.withColumn("cutoff", cutoff).where(F.col("time_idx") <= F.col("cutoff"))


def fill_timesteps(df: DataFrame) -> DataFrame:
    """One row per (group_id, time_idx) from first to last: repeats averaged, gaps filled
    by repeating the previous present row (``imputed`` = true).

    The rows are moved once, to the task of their series and part of the period, where repeats are averaged and
    gaps are found. Where the next part of a series begins comes from a table with one row per part.
    """
    part = ["group_id", "_part"]
    rows = df.select("group_id", F.floor(F.col("time_idx") / PART_HOURS).alias("_part"), "time_idx", "timestamp",
                     (F.col("day_of_week") * 24 + F.col("hour")).alias("cal"), "pm2_5")
    starts = rows.groupBy(part).agg(F.min("time_idx").alias("_start"))
    later = stored(starts.select(*part, F.lead("_start").over(Window.partitionBy("group_id").orderBy("_part")).alias("_later")), "series_parts")
    present = rows.repartition(*part).groupBy(*part, "time_idx").agg(
        F.avg("pm2_5").alias("pm2_5"), F.min_by("cal", "timestamp").alias("cal"))
    spans = present.withColumn("_next", F.lead("time_idx").over(Window.partitionBy(part).orderBy("time_idx"))).join(later, part)
    until = F.coalesce("_next", "_later", F.col("time_idx") + 1) - 1
    out = spans.select("group_id", F.explode(F.sequence("time_idx", until)).alias("t"), "time_idx", "cal", "pm2_5")
    return out.select(
        "group_id", F.col("t").alias("time_idx"),
        F.floor(F.col("cal") / 24).cast("int").alias("day_of_week"), (F.col("cal") % 24).cast("int").alias("hour"),
        "pm2_5", (F.col("t") > F.col("time_idx")).alias("imputed"),
    )


def normalize_by_series(filled: DataFrame, cutoff, eps: float = 1e-6) -> DataFrame:
    """(y − centre) / scale per series, fitted on rows with time_idx ≤ ``cutoff``.

    centre is the mean and scale the sample std (+ ``eps``) of the series'
    training values; a series without them takes the median centre and scale of
    the fitted series.
    """
    train = filled.where(F.col("time_idx") <= cutoff)
    fit = train.groupBy("group_id").agg(
        F.avg("pm2_5").alias("_c"), (F.stddev_samp("pm2_5") + F.lit(eps)).alias("_s")
    )
    fit = stored(fit, "series_scales")  # read for the medians and again for the scaling
    medians = {r["column"]: r["quantiles"] for r in ranked_stats(fit, ["_c", "_s"], [0.5]).collect()}
    mc, ms = (F.lit(medians[c][0] if medians[c] else None).cast("double") for c in ("_c", "_s"))
    out = spread_lookup(filled, fit, "group_id", by="time_idx")
    return out.select(
        "group_id", "time_idx", "pm2_5",
        F.coalesce(F.col("_c"), mc).alias("centre"),
        F.coalesce(F.col("_s"), ms).alias("scale"),
    ).withColumn("target_norm", (F.col("pm2_5") - F.col("centre")) / F.col("scale"))


def encode_covariates(filled: DataFrame, cutoff) -> DataFrame:
    """Series code by sorted training ids; z-scores of time_idx, weekday and hour on training rows."""
    train = filled.where(F.col("time_idx") <= cutoff)
    ids = train.select("group_id").distinct()
    # one row per series: numbering them in one partition is bounded by the series count
    codes = stored(ids.select("group_id", (F.row_number().over(Window.orderBy("group_id")) - 1).cast("int").alias("group_code")), "series_codes")
    mom = train.agg(*[e for c in ("time_idx", "day_of_week", "hour")
                      for e in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))])
    out = filled.join(codes, "group_id", "left")
    cols = []
    for c in ("time_idx", "day_of_week", "hour"):
        m, s = mom.select(f"m_{c}").scalar(), mom.select(f"s_{c}").scalar()
        cols.append(F.try_divide(F.col(c) - m, s).alias(f"{c}_z"))
    return out.select("group_id", "time_idx", "group_code", *cols)


def sliding_samples(filled: DataFrame, cutoff, encoder=(24, 168), horizon=(1, 24), stride: int = 1,
                    with_mask: bool = False) -> DataFrame:
    """Every origin with ≥ encoder[0] rows ending at it and ≥ horizon[0] rows after it, in training rows.

    ``with_mask`` adds ``encoder_mask``: 1.0 where an encoder step was gap-filled.
    """
    lo_e, hi_e = encoder
    lo_h, hi_h = horizon
    train = filled.where(F.col("time_idx") <= cutoff)
    w = Window.partitionBy("group_id").orderBy("time_idx")
    enc = F.collect_list("pm2_5").over(w.rowsBetween(-(hi_e - 1), 0))
    tgt = F.collect_list("pm2_5").over(w.rowsBetween(1, hi_h))
    extra = [F.collect_list(F.col("imputed").cast("double")).over(w.rowsBetween(-(hi_e - 1), 0)).alias("encoder_mask")] \
        if with_mask else []
    s = train.select("group_id", F.col("time_idx").alias("origin_idx"), enc.alias("encoder"), tgt.alias("target"),
                     F.row_number().over(w).alias("_rn"), *extra)
    s = s.withColumns({"encoder_length": F.size("encoder").cast("int"), "prediction_length": F.size("target").cast("int")})
    s = s.where((F.col("encoder_length") >= lo_e) & (F.col("prediction_length") >= lo_h))
    if stride > 1:
        s = s.where((F.col("_rn") - lo_e) % stride == 0)
    return s.select("group_id", "origin_idx", "encoder_length", "prediction_length", "encoder", "target",
                    *(["encoder_mask"] if with_mask else []))


def last_window(filled: DataFrame, encoder: int = 168, horizon: int = 24, with_mask: bool = False) -> DataFrame:
    """Per series: its last ``horizon`` values as target and up to ``encoder`` values before them.

    ``with_mask`` adds ``encoder_mask``: 1.0 where an encoder step was gap-filled.
    """
    last = stored(filled.groupBy("group_id").agg(F.max("time_idx").alias("_m")), "series_ends")
    tail = filled.join(last, "group_id").where(F.col("time_idx") > F.col("_m") - (encoder + horizon))
    agg = tail.groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("time_idx", "pm2_5", F.col("imputed").cast("double").alias("imp")))).alias("_pts"),
        F.max("_m").alias("_m")
    )
    pts_enc = F.filter("_pts", lambda p: p["time_idx"] <= F.col("_m") - horizon)
    pts_tgt = F.filter("_pts", lambda p: p["time_idx"] > F.col("_m") - horizon)
    return agg.select(
        "group_id",
        (F.col("_m") - horizon).cast("bigint").alias("origin_idx"),
        F.size(pts_enc).cast("int").alias("encoder_length"),
        F.transform(pts_enc, lambda p: p["pm2_5"]).alias("encoder"),
        F.transform(pts_tgt, lambda p: p["pm2_5"]).alias("target"),
        *([F.transform(pts_enc, lambda p: p["imp"]).alias("encoder_mask")] if with_mask else []),
    )
