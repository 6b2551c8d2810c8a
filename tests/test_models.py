"""Model jobs on the smallest tables, with short training so the suite stays fast."""

import math

from pyspark.sql import functions as F
from airpanel.session import job_dir


def test_quantile_forecaster_laws(spark, small_dir):
    from airpanel.plans import forecast

    out = job_dir(spark, "test_forecast")
    forecast.forecast_job(spark, small_dir, out, epochs=1)
    fc = forecast.quantile_forecast(spark, small_dir, out).toPandas()
    assert len(fc) > 0 and set(fc["quantile"]) == set(forecast.QUANTILES)
    for _, g in fc.groupby(["group_id", "horizon"]):
        v = g.sort_values("quantile")["value"].to_numpy()
        assert (v[1:] >= v[:-1]).all()
    cov = forecast.forecast_interval_coverage(spark, small_dir, out).first()
    assert 0 <= cov["coverage_80"] <= cov["coverage_96"] <= 1 and cov["crps"] >= 0
    pts = forecast.forecast_point_metrics(spark, small_dir, out).first()
    assert pts["samples"] == fc["group_id"].nunique() * 24 and pts["rmse"] >= pts["mae"]
    losses = forecast.forecast_pinball_loss(spark, small_dir, out).collect()
    assert len(losses) == 7 and all(r["loss"] >= 0 for r in losses)


def test_median_forecast_beats_repeating_the_last_value(spark, sf_dir):
    from airpanel.plans import forecast, sequences

    out = job_dir(spark, "test_forecast_error")
    forecast.forecast_job(spark, sf_dir, out)
    windows = sequences.last_window(spark, sf_dir).select(F.element_at("encoder", -1).alias("last"), F.explode("target").alias("y"))
    repeated = windows.agg(F.avg(F.abs(F.col("y") - F.col("last")))).first()[0]
    assert forecast.forecast_point_metrics(spark, sf_dir, out).first()["mae"] < repeated


def test_forecaster_trains_on_all_sliding_samples(spark):
    """Hours made up for the test: one series with a gap, one that is longer than a stretch, and one that is too short."""
    import numpy as np

    from airpanel.operators import sequences as sq
    from airpanel.plans import forecast

    hours = [("a", t) for t in range(40, 1500) if t % 31] + [("b", t) for t in range(0, 60)] + [("c", t) for t in range(7, 20)]
    rows = spark.createDataFrame([(g, t, (t // 24 + 4) % 7, t % 24, float(t * 7 % 50)) for g, t in hours],
                                 "group_id string, time_idx long, day_of_week int, hour int, pm2_5 double")
    filled = sq.fill_timesteps(rows.withColumn("timestamp", F.col("time_idx")))
    scalers = filled.select("group_id", F.lit(10.0).alias("centre"), F.lit(2.0).alias("scale")).distinct()
    cut = forecast.Windows(168, 24, clock=96, span=1400)
    stretches = forecast.series_stretches(filled, F.lit(1400), scalers, 168, 24).toPandas()
    got = [np.concatenate(parts) for parts in zip(*cut.examples(stretches))]
    want = sq.sliding_samples(filled, F.lit(1400), (24, 168), (1, 24)).collect()
    key = lambda r: (r[0], tuple(r[1]), tuple(r[2]))
    found = sorted(key((round((x[336] + 0.5) * 1400), x[:168], y[m > 0])) for x, y, m in zip(*got))
    scaled = lambda v: (np.array(v) - 10) / 2
    assert found == sorted(key((r.origin_idx, np.concatenate((np.full(168 - len(r.encoder), scaled(r.encoder)[0]), scaled(r.encoder))), scaled(r.target))) for r in want)
    hour = np.argmax(got[0][:, 344:368], axis=1)
    assert (hour == (np.round((got[0][:, 336] + 0.5) * 1400) + 1) % 24).all()


def test_gaps_over_parts_of_a_series_are_filled(spark):
    from airpanel.operators import sequences as sq

    far = 2 * sq.PART_HOURS + 5
    rows = spark.createDataFrame([("a", t, t, 0, t % 24, v) for t, v in [(1, 1.0), (3, 2.0), (3, 4.0), (far, 5.0)]],
                                 "group_id string, time_idx long, timestamp long, day_of_week int, hour int, pm2_5 double")
    filled = {r.time_idx: (r.pm2_5, r.imputed) for r in sq.fill_timesteps(rows).collect()}
    assert filled == {1: (1.0, False), 2: (1.0, True), 3: (3.0, False), **{t: (3.0, True) for t in range(4, far)}, far: (5.0, False)}
