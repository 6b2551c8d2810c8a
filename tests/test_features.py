"""Hand-computed cases of the row-order and time-frame features, on small made-up series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from airpanel.operators import ordering as od


def _series(spark, values, hours=None, station="S"):
    base = dt.datetime(2024, 1, 1)
    hours = hours or list(range(len(values)))
    rows = [(base + dt.timedelta(hours=h), "station_hour", station, "X", v) for h, v in zip(hours, values)]
    return spark.createDataFrame(rows, "timestamp timestamp_ntz, source string, stationid string, city string, pm2_5 double")


@pytest.mark.parametrize("block_rows", [2, 3, 1 << 20])
def test_forward_fill_example(spark, block_rows):
    rows = [(i, "train", v, None) for i, v in enumerate([None, 2.0, None, 5.0, None])]
    df = spark.createDataFrame(rows, "_gidx long, split string, x double, y double")
    out = od.forward_fill(df, ["x", "y"], "split", block_rows).orderBy("_gidx").collect()
    assert [r["x"] for r in out] == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert [r["y"] for r in out] == [0.0] * 5


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_index_is_dense(spark, parts):
    df = spark.range(100).select((F.col("id") * 7 % 100).alias("k"))
    got = sorted(r["_gidx"] for r in od.global_index(df, ["k"], parts).collect())
    assert got == list(range(100))
    pos = {r["k"]: r["_gidx"] for r in od.global_index(df, ["k"], parts).collect()}
    assert all(pos[k] == k for k in range(100))
