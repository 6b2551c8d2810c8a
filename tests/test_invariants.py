"""Laws: partition-count independence, calibration identities, idempotent deduplication,
and a brute-force comparison of the whole-table lags on random made-up series."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from conftest import data_root
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airpanel.operators import calibrate as cal
from airpanel.plans import calibration
from airpanel.sources.feeds import clean_readings


def test_results_do_not_depend_on_partition_count(spark, small_dir):
    runs = []
    for parts in ("1", "3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            runs.append(sorted(calibration.station_bias(spark, small_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    for other in runs[1:]:
        assert [r["stationid"] for r in other] == [r["stationid"] for r in runs[0]]
        a = np.array([r["mean_bias_pm25"] or np.nan for r in runs[0]])
        b = np.array([r["mean_bias_pm25"] or np.nan for r in other])
        assert np.allclose(a, b, equal_nan=True)


def test_corrected_residuals_average_to_zero_per_station(spark, small_dir):
    r = cal.fill_labels(clean_readings(spark, small_dir))
    corrected, _ = cal.calibrate(r)
    med = cal.city_daily_median(r).drop("readings")
    res = corrected.join(med, ["city", "date"]).withColumn(
        "res", F.col("pm2_5_corrected") - F.col("city_median_pm25"))
    worst = res.groupBy("stationid").agg(F.avg("res").alias("m")).agg(F.max(F.abs("m"))).first()[0]
    assert worst < 1e-9


def test_calibration_keeps_row_count(spark):
    root = os.path.join(data_root(), "odd")
    assert calibration.calibrate_out_of_sample(spark, root).count() == clean_readings(spark, root).count()


rows = st.lists(
    st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", "c"]),
              st.one_of(st.none(), st.floats(-5, 500, allow_nan=False).map(lambda x: round(x, 2)))),
    min_size=1, max_size=60,
)


def test_correlation_graph_is_symmetric(spark):
    from airpanel.operators import graph, profile

    root = os.path.join(data_root(), "sf0.01")
    daily = profile.daily_means_by_station(clean_readings(spark, root))
    for block in (2, 256):
        pairs = graph.correlation_pairs(daily, block_size=block).toPandas()
        m = pairs.merge(pairs, left_on=["stationid", "neighbour"], right_on=["neighbour", "stationid"])
        assert len(m) == len(pairs) and (m["r_x"] == m["r_y"]).all() and (m["days_x"] == m["days_y"]).all()
        assert pairs["days"].min() >= 30


def test_nearly_flat_shared_days_are_correlated(spark):
    """Made-up series: a and b share 40 nearly flat days far from their own means; c is constant."""
    from airpanel.operators import graph

    flat = np.random.default_rng(2).normal(size=(40, 2)) * 1e-4 + 500
    rows = [(s, d, float(flat[d, k])) for k, s in enumerate("ab") for d in range(40)]
    rows += [("a", d, float(d % 7)) for d in range(100, 400)] + [("b", d, float(d % 5)) for d in range(500, 800)] + [("c", d, 3.0) for d in range(40)]
    daily = spark.createDataFrame(rows, "stationid string, date int, pm2_5_mean double")
    want = np.corrcoef(flat.T)[0, 1]
    for block in (1, 256):
        got = {(r.stationid, r.neighbour): r.r for r in graph.correlation_pairs(daily, block_size=block).collect()}
        assert got.keys() == {("a", "b"), ("b", "a")} and np.allclose(list(got.values()), want, atol=1e-6)
