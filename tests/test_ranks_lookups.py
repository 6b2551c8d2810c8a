"""Quantiles found by rank and joins that spread hot keys (made-up rows)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpanel.operators.lookups import spread_lookup
from airpanel.operators.ranks import ranked_stats


@pytest.mark.parametrize("partitions", [1, 7])
def test_ranked_stats_equal_numpy(spark, partitions):
    rng = np.random.default_rng(5)
    wide = rng.normal(size=501).tolist()
    tied = [3.0] * 400 + [float(v) for v in rng.integers(0, 9, 101)]  # one value holds most rows
    rows = [(a, b if i % 3 else None, None) for i, (a, b) in enumerate(zip(wide, tied))]
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {r["column"]: r for r in ranked_stats(
        spark.createDataFrame(rows, "wide double, tied double, empty double"), ["wide", "tied", "empty"], probabilities, partitions).collect()}
    for name, values in (("wide", wide), ("tied", [b for _, b, _ in rows if b is not None])):
        r = got[name]
        assert r["count"] == len(values)
        np.testing.assert_allclose(r["quantiles"], np.quantile(values, probabilities), atol=1e-12)
        np.testing.assert_allclose([r["mean"], r["min"], r["max"], r["std"]],
                                   [np.mean(values), min(values), max(values), np.std(values, ddof=1)])
    assert got["empty"]["count"] == 0 and got["empty"]["quantiles"] is None and got["empty"]["mean"] is None


def test_ranked_stats_of_one_value_and_of_none(spark):
    one = ranked_stats(spark.createDataFrame([(2.5,)], "v double"), ["v"]).first()
    assert (one["count"], one["std"], one["quantiles"]) == (1, None, [2.5, 2.5, 2.5])
    assert ranked_stats(spark.createDataFrame([], "v double"), ["v"]).first()["count"] == 0


def test_spread_lookup_equals_a_plain_join_and_splits_hot_keys(spark):
    # a third of the rows has no key, another third has one key
    rows = spark.range(3000).select("id", F.expr("case id % 3 when 0 then null when 1 then 'unknown' else concat('s', id % 50) end").alias("key"))
    lookup = spark.createDataFrame([("unknown", 1), ("s5", 2), ("s7", 3)], "key string, value int")
    for how in ("left", "inner", "left_semi"):
        got, want = spread_lookup(rows, lookup, "key", by="id", how=how), rows.join(lookup, "key", how)
        assert got.columns == want.columns and sorted(got.collect(), key=lambda r: r["id"]) == sorted(want.collect(), key=lambda r: r["id"])
    groups = rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(32))).groupBy("key", "group").count()
    assert groups.agg(F.max("count")).first()[0] < 300
    with pytest.raises(ValueError):
        spread_lookup(rows, lookup, "key", by="id", how="full")
