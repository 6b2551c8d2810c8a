"""Feature tables of the tabular models and the exploratory feature queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.functions.calendar import calendar_columns
from airpanel.operators import features as ft
from airpanel.operators import ordering as od
from airpanel.operators import splits as sp
from airpanel.operators.calibrate import fill_labels
from airpanel.operators.ranks import ranked_stats
from airpanel.schema import MEASURES
from airpanel.sources.feeds import clean_readings

KEYS = ["timestamp", "source", "stationid", "city"]
CALENDAR = ["hour", "dayofweek", "month", "dayofyear"]
BOOSTING_LAG_COLS = [f"pm2_5_lag_{k}" for k in ft.BOOSTING_LAGS]
SWEEP_LAG_COLS = [f"pm2_5_lag_{k}" for k in ft.SWEEP_LAGS]
ROLL_COLS = ["pm2_5_roll_mean_12", "pm2_5_roll_std_12"]
BOOSTING_COLUMNS = [*KEYS, *MEASURES, *CALENDAR, *BOOSTING_LAG_COLS]
SWEEP_COLUMNS = [*KEYS, *MEASURES, *CALENDAR, *SWEEP_LAG_COLS, *ROLL_COLS]
BOOSTING_FEATURES = [c for c in BOOSTING_COLUMNS[4:] if c != "pm2_5"]
SWEEP_FEATURES = [c for c in SWEEP_COLUMNS[4:] if c != "pm2_5"]


def _targets(spark, root, fill_station=False):
    r = clean_readings(spark, root)
    if fill_station:
        r = fill_labels(r, ("stationid",))
    return r.where(F.col("pm2_5").isNotNull())


def global_lags(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """PM2.5 1, 3, 6, 12 and 24 rows earlier in the whole time-ordered table."""
    out = ft.global_lags(_targets(spark, root), block_rows=block_rows)
    return out.select(*KEYS, "pm2_5", *BOOSTING_LAG_COLS)


def station_lags(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """PM2.5 1, 3, 6 and 12 rows earlier within each station."""
    out = ft.station_lags(_targets(spark, root, True), block_rows=block_rows)
    return out.select(*KEYS, "pm2_5", *SWEEP_LAG_COLS)


def rolling_rows(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean and std of each station's last twelve PM2.5 readings, current included."""
    out = ft.rolling_rows(_targets(spark, root, True), block_rows=block_rows)
    return out.select(*KEYS, "pm2_5", *ROLL_COLS)


def rolling_24h(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean and std of PM2.5 over the preceding 24 hours of the whole table."""
    out = ft.rolling_24h(clean_readings(spark, root), block_rows=block_rows)
    return out.select(*KEYS, "pm2_5", "pm2_5_rolling_mean_24", "pm2_5_rolling_std_24")


def feature_summary(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Statistics of the exploratory lag and 24-hour rolling features."""
    idx = od.global_index(clean_readings(spark, root), ft.GLOBAL_ORDER)
    lagged = ft.add_lags(idx, "pm2_5", ft.BOOSTING_LAGS, None, block_rows)
    rolled = ft.add_rolling_time(lagged, "pm2_5", "timestamp", block_rows)
    cols = [*BOOSTING_LAG_COLS, "pm2_5_rolling_mean_24", "pm2_5_rolling_std_24"]
    q = F.col("quantiles")
    return ranked_stats(rolled, cols).select(
        "column", "count", "mean", "min", q[0].alias("p25"), q[1].alias("p50"), q[2].alias("p75"), "max", "std")


def boosting_table(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS):
    """(feature rows with ``_gidx`` and ``split``, fallback flag, split sizes)."""
    ordered = od.global_index(_targets(spark, root), ft.GLOBAL_ORDER)
    lagged = ft.add_lags(ordered, "pm2_5", ft.BOOSTING_LAGS, block_rows=block_rows)
    lagged = lagged.select(*KEYS, *MEASURES, *calendar_columns("timestamp"), *BOOSTING_LAG_COLS, od.POS, od.BLOCK)
    return sp.split_with_fallback(lagged, "baseline", count_rows=ordered.select("timestamp"))


def boosting_features(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Calendar parts, whole-table lags and measures with baseline split labels, unfilled."""
    rows, _, _ = boosting_table(spark, root, block_rows)
    return rows.select(*BOOSTING_COLUMNS, "split")


def sweep_table(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS):
    """(sweep feature rows with ``_gidx`` and ``split``, fallback flag, split sizes)."""
    r = _targets(spark, root, True)
    idx = od.global_index(r, ft.STATION_ORDER)
    size = 12
    blk = od.halo_blocks(idx, size, block_rows)
    frame = od.block_window().rowsBetween(-(size - 1), 0)
    pairs = F.collect_list(F.struct(F.col("stationid").alias("k"), F.col("pm2_5").alias("v"))).over(frame)
    x = blk.withColumns({f"pm2_5_lag_{k}": od.lagged("pm2_5", k, "stationid") for k in ft.SWEEP_LAGS})
    x = x.withColumn("_vals", F.transform(F.filter(pairs, lambda p: p["k"] == F.col("stationid")), lambda p: p["v"]))
    n = F.size("_vals")
    mean = F.aggregate("_vals", F.lit(0.0), lambda acc, v: acc + v) / n
    x = x.withColumn("pm2_5_roll_mean_12", mean)
    m = F.col("pm2_5_roll_mean_12")
    ss = F.aggregate("_vals", F.lit(0.0), lambda acc, v: acc + (v - m) * (v - m))
    x = x.withColumn("pm2_5_roll_std_12", F.when(n > 1, F.sqrt(ss / (n - 1))).otherwise(F.lit(0.0)))
    x = x.where(~F.col(od.HALO))
    x = x.na.drop(subset=SWEEP_LAG_COLS)
    x = x.select(*KEYS, *MEASURES, *calendar_columns("timestamp"), *SWEEP_LAG_COLS, *ROLL_COLS, od.POS, od.BLOCK)
    return sp.split_with_fallback(x, "sweep", order=ft.STATION_ORDER)


def sweep_features(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per-station lags and rolling statistics, first twelve rows per station removed, with splits."""
    rows, _, _ = sweep_table(spark, root, block_rows)
    return rows.select(*SWEEP_COLUMNS, "split")


def split_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Split sizes of the baseline policy (boosting rows) and the sweep policy (sweep rows)."""
    rows = []
    for policy, table in (("baseline", boosting_table), ("sweep", sweep_table)):
        _, fallback, sizes = table(spark, root)
        rows += [(policy, s, int(sizes.get(s, 0)), bool(fallback)) for s in ("train", "valid", "test")]
    return spark.createDataFrame(rows, "policy string, split string, rows bigint, fallback boolean")


def impute_table(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    rows, _, _ = boosting_table(spark, root, block_rows)
    return od.forward_fill(rows, BOOSTING_FEATURES, "split", block_rows)


def impute_features(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Boosting features filled forward, then backward, then with 0, within each split."""
    return impute_table(spark, root, block_rows).select(*BOOSTING_COLUMNS, "split")


def assemble(filled: DataFrame, features=BOOSTING_FEATURES, label: str = "pm2_5") -> DataFrame:
    """Ordered dense feature array and label."""
    return filled.select(
        "split", *KEYS, F.col(label).alias("label"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"),
    )


def assemble_features(spark: SparkSession, root: str, block_rows: int = od.DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Dense feature vectors and labels for the boosting baseline."""
    return assemble(impute_table(spark, root, block_rows))
