"""The probabilistic forecaster: 24 horizons × 7 quantiles per series.

Training examples are the windows of ``sliding_samples``, scaled by each series' own centre and scale, together
with what is known ahead: hour index, weekday, hour of day, and learned values for the series. They are not
stored: the series are kept in stretches, and each training task cuts the windows out of its own. The network
predicts every (horizon, quantile) as an offset from the last scaled value, under the mean pinball loss. Each
kept series is then forecast once from its last window; quantiles are sorted per horizon so they never cross,
and mapped back to original units.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.models import parallel as par
from airpanel.operators import sequences as sq
from airpanel.operators.metrics import pinball, regression_columns
from airpanel.plans.sequences import ENCODER, HORIZON, PERIODS, sequence_input
from airpanel.session import input_version, stable_dir, stored
from airpanel.sources import sinks

QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
#: Forecasts this close to the last value, in units of the series' scale, are that value.
STILL = 0.2
FORECAST_SCHEMA = "group_id string, origin_idx bigint, horizon int, quantile double, value double"


#: Origins in a stretch of a series; each stretch also has the history before it and the horizon after it.
STRETCH = 672
#: Hours of a week, in which weekday and hour of day repeat.
WEEK = 168
#: Series share learned values by a hash once there are more than this, so the model's size is bounded.
SERIES = 4096


@dataclass(frozen=True)
class Windows:
    """How network inputs are made of a stretch of hourly values.

    ``clock`` is the hour of the week at hour index 0, and ``span`` the hour index at which training ends.
    """

    encoder: int
    horizon: int
    clock: int
    span: int

    @property
    def names(self) -> list[str]:
        """Names of the inputs, in order; the last is the series' number."""
        back = range(self.encoder - 1, -1, -1)
        return [*[f"value_{i}" for i in back], *[f"filled_{i}" for i in back], "time_idx",
                *[f"weekday_{i}" for i in range(7)], *[f"hour_{i}" for i in range(24)], "series"]

    def inputs(self, values: np.ndarray, filled: np.ndarray, origin: np.ndarray, series) -> np.ndarray:
        """One row per origin, of its scaled history, which hours of it were filled, and what is known ahead."""
        hour = (origin + 1 + self.clock) % WEEK  # of the first hour to forecast
        ahead = np.zeros((len(origin), 33))
        ahead[:, 0] = origin / max(self.span, 1) - 0.5
        ahead[np.arange(len(origin)), 1 + hour // 24] = 1
        ahead[np.arange(len(origin)), 8 + hour % 24] = 1
        ahead[:, 32] = series
        return np.concatenate((values, filled, ahead), axis=1)

    def examples(self, stretches: pd.DataFrame):
        """All windows whose origins belong to the stretches, those of some stretches at a time."""
        waiting, count = [], 0
        for row in stretches.itertuples():
            found = self._cut(row)
            waiting.append(found)
            count += len(found[0])
            if count >= par.SHUFFLED_ROWS:
                yield tuple(map(np.concatenate, zip(*waiting)))
                waiting, count = [], 0
        if count:
            yield tuple(map(np.concatenate, zip(*waiting)))

    def _cut(self, row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs, targets, and which targets there are. An origin has at least 24 values up to it and one after it."""
        value, filled, time = (np.asarray(row.value) - row.centre) / row.scale, np.asarray(row.filled, float), row.start + np.arange(len(row.value))
        own = np.flatnonzero((time // STRETCH == row.stretch) & (np.arange(len(time)) >= 23) & (np.arange(len(time)) < len(time) - 1))
        before = np.concatenate((np.full(self.encoder - 1, value[0]), value))  # an early origin repeats the first value
        history = np.lib.stride_tricks.sliding_window_view(before, self.encoder)[own]
        gaps = np.lib.stride_tricks.sliding_window_view(np.concatenate((np.ones(self.encoder - 1), filled)), self.encoder)[own]
        after = np.concatenate((value, np.full(self.horizon, np.nan)))
        target = np.lib.stride_tricks.sliding_window_view(after, self.horizon)[own + 1]
        known = ~np.isnan(target)
        return self.inputs(history, gaps, time[own], row.series), np.where(known, target, 0.0), known.astype(float)


def series_stretches(filled: DataFrame, cutoff, scalers: DataFrame, encoder: int, horizon: int) -> DataFrame:
    """Training hours of each series in stretches of ``STRETCH`` origins, one row each with its values in order."""
    t = F.col("time_idx")
    reach = F.array_distinct(F.array(*[F.floor((t + shift) / STRETCH) for shift in (0, encoder - 1, -horizon)]))
    rows = filled.where(t <= cutoff).select("group_id", "time_idx", "pm2_5", "imputed", F.explode(reach).alias("stretch")).where("stretch >= 0")
    points = rows.groupBy("group_id", "stretch").agg(F.array_sort(F.collect_list(F.struct("time_idx", "pm2_5", "imputed"))).alias("p"))
    return points.join(scalers, "group_id").select(
        "stretch", F.col("p")[0]["time_idx"].alias("start"), F.col("p.pm2_5").alias("value"), F.col("p.imputed").alias("filled"),
        "centre", "scale", series_number().alias("series"), F.xxhash64("group_id", "stretch").alias("draw"))


def series_number():
    return F.pmod(F.xxhash64("group_id"), F.lit(SERIES))


def _predict_fn(bc, spec, windows: Windows, quantiles):
    horizon = windows.horizon

    def run(frames):
        params, nq = pickle.loads(bc.value), len(quantiles)
        for pdf in frames:
            if len(pdf) == 0:
                continue
            centre, scale = (pdf[c].to_numpy()[:, None] for c in ("centre", "scale"))
            pad = lambda rows, fill: np.stack([np.concatenate((np.full(windows.encoder - len(r), fill(r)), r)) for r in rows])
            values = (pad(pdf["encoder"], lambda r: r[0]) - centre) / scale
            x = windows.inputs(values, pad(pdf["encoder_mask"], lambda r: 1.0), pdf["origin_idx"].to_numpy(), pdf["series"].to_numpy())
            pred = np.sort(par.predict_array(params, x, spec).reshape(len(x), horizon, nq), axis=2)
            # an output that stays at the last value is that value, whatever scaling there and back would make of it
            last = np.array([r[-1] for r in pdf["encoder"]])[:, None, None]
            vals = np.where(pred == values[:, -1][:, None, None], last, pred * scale[:, :, None] + centre[:, :, None])
            n = len(pdf)
            yield pd.DataFrame({
                "group_id": np.repeat(pdf["group_id"].to_numpy(), horizon * nq),
                "origin_idx": np.repeat(pdf["origin_idx"].to_numpy(), horizon * nq),
                "horizon": np.tile(np.repeat(np.arange(1, horizon + 1), nq), n).astype("int32"),
                "quantile": np.tile(np.asarray(quantiles), horizon * n),
                "value": np.sort(vals, axis=2).reshape(-1),
            })

    return run


def forecast_job(spark: SparkSession, root: str, out: str, encoder: int = ENCODER, horizon: int = HORIZON,
                 periods: int = PERIODS, epochs: int = 5, hidden: int = 32, dropout: float = 0.1,
                 lr: float = 1e-3, batch_size: int = 128, seed: int = 11, train_partitions: int | None = None) -> dict:
    """Train the forecaster and write forecasts, targets, model, scalers and metrics below ``out``.

    ``train_partitions`` sets how many shards train in parallel each epoch (default: one per core);
    fewer shards give more optimiser steps per epoch under model averaging but less parallelism.
    """
    kept = sq.keep_long_series(sequence_input(spark, root), encoder, horizon)
    if kept.select("group_id").distinct().count() == 0:
        raise ValueError("no series is long enough for the forecaster")
    filled = stored(sq.fill_timesteps(kept), "filled_series")
    cutoff = kept.agg(F.max("time_idx")).first()[0] - horizon * periods
    clock = filled.where(~F.col("imputed")).select(F.pmod(F.col("day_of_week") * 24 + F.col("hour") - F.col("time_idx"), F.lit(WEEK))).first()[0]
    windows = Windows(encoder, horizon, clock, cutoff)
    scalers = stored(sq.normalize_by_series(filled, F.lit(cutoff)).select("group_id", "centre", "scale").distinct(), "series_scales")

    train = series_stretches(filled, F.lit(cutoff), scalers, encoder, horizon).repartition(
        train_partitions or max(spark.sparkContext.defaultParallelism, 1), "draw").sortWithinPartitions("draw").persist()
    spec = par.NetSpec(d=len(windows.names) - 1, hidden=hidden, k=horizon * len(QUANTILES), dropout=dropout, lr=lr,
                       batch_size=batch_size, loss="pinball", quantiles=QUANTILES, residual_input=encoder - 1,
                       seed=seed, zero_output=True, gated=True, still=STILL, series=SERIES, averaged=True)
    try:
        params = par.fit_epochs(train, spec, epochs, examples=windows.examples)
    finally:
        train.unpersist()

    last = sq.last_window(filled, encoder, horizon, with_mask=True).join(scalers, "group_id").withColumn("series", series_number())
    bc = spark.sparkContext.broadcast(pickle.dumps(params))
    fc = last.select("group_id", "origin_idx", "encoder", "encoder_mask", "centre", "scale", "series").mapInPandas(
        _predict_fn(bc, spec, windows, QUANTILES), FORECAST_SCHEMA)
    runs = {"forecasts": sinks.write_table(fc, f"{out}/forecasts")}
    targets = last.select("group_id", F.posexplode("target").alias("pos", "y"))
    runs["targets"] = sinks.write_table(targets.select("group_id", (F.col("pos") + 1).cast("int").alias("horizon"), "y"), f"{out}/targets")
    par.save_params(spark, params, spec, windows.names, f"{out}/model")
    runs["scalers"] = sinks.write_table(scalers, f"{out}/scalers")
    pairs = _median_pairs(spark, out)
    runs["metrics"] = sinks.write_report(pairs.agg(*regression_columns("y", "value")), f"{out}/metrics")
    return runs


def _out(spark, root, out):
    out = out or stable_dir(spark, "quantile_forecast", input_version(spark, root))
    try:
        sinks.require_output(spark, f"{out}/forecasts")
        sinks.require_output(spark, f"{out}/targets")
    except FileNotFoundError:
        forecast_job(spark, root, out)
    return out


def _scored(spark, out) -> DataFrame:
    fc = sinks.read_table(spark, f"{out}/forecasts")
    tg = sinks.read_table(spark, f"{out}/targets")
    return fc.join(tg, ["group_id", "horizon"])


def _median_pairs(spark, out) -> DataFrame:
    return _scored(spark, out).where(F.col("quantile") == 0.5)


def quantile_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """24-hour-ahead 7-quantile forecasts per kept series (trains the model first if absent)."""
    out = _out(spark, root, out)
    return sinks.read_table(spark, f"{out}/forecasts").select(
        "group_id", "origin_idx", "horizon", "quantile", "value")


def forecast_point_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validation error of the median forecast pooled over series and horizons."""
    out = _out(spark, root, out)
    return _median_pairs(spark, out).agg(*regression_columns("y", "value")).select(
        F.col("samples").cast("bigint"), "mae", "rmse", "mape")


def forecast_pinball_loss(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mean pinball loss per quantile level over all (series, horizon)."""
    out = _out(spark, root, out)
    s = _scored(spark, out).withColumn("_l", pinball("y", "value", "quantile"))
    return s.groupBy("quantile").agg(F.avg("_l").alias("loss"), F.count(F.lit(1)).alias("pairs"))


def forecast_interval_coverage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Share of targets inside the 80 % and 96 % bands, and CRPS ≈ 2 × mean pinball loss."""
    out = _out(spark, root, out)
    s = _scored(spark, out)
    wide = s.groupBy("group_id", "horizon").agg(
        F.first("y").alias("y"),
        *[F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(f"q{i}") for i, q in enumerate(QUANTILES)],
        F.avg(pinball("y", "value", "quantile")).alias("_pl"),
    )
    y = F.col("y")
    return wide.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(((y >= F.col("q1")) & (y <= F.col("q5"))).cast("double")).alias("coverage_80"),
        F.avg(((y >= F.col("q0")) & (y <= F.col("q6"))).cast("double")).alias("coverage_96"),
        (2 * F.avg("_pl")).alias("crps"),
    )
