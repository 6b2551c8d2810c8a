import pytest

from airpanel.operators.profile import top_k
from airpanel.operators.selection import drop_missing, select_features


def test_select_features_keeps_table_order(spark):
    df = spark.createDataFrame([(1, "s", 2.0, 3.0, True, 7)], "row_id long, city string, pm2_5 double, pm10 double, flag boolean, hour int")
    assert select_features(df) == ["pm10", "flag", "hour"]


def test_select_features_needs_a_target(spark):
    with pytest.raises(ValueError):
        select_features(spark.createDataFrame([(1.0,)], "x double"))


def test_top_k_and_drop_missing(spark):
    df = spark.createDataFrame([(i, None if i % 2 else float(i)) for i in range(10)], "k int, v double")
    assert [r["k"] for r in top_k(df, ["k"], 3).collect()] == [0, 1, 2]
    assert drop_missing(df, ["v"]).count() == 5
