"""Whole-table positions and strict parsing on rows made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airpanel.functions.parsing import NUMBER_PATTERN, strict_datetime
from airpanel.operators.ordering import POS, global_index


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_have_no_gaps_with_columns_outside_the_order(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = 2_000_000
        df = spark.range(0, rows, 1, 8).select(F.xxhash64("id").alias("k"), F.col("id").alias("other"))
        low, high, distinct = global_index(df, ["k"]).agg(F.min(POS), F.max(POS), F.count_distinct(POS)).first()
        assert (low, high, distinct) == (0, rows - 1, rows)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_text_must_match_as_a_whole(spark):
    texts = [("2023-01-01 10:00:00", "1.5"), ("2023-01-01 10:00:00\n", "1.5\n"), (" 2023-01-01 10:00:00", ".5")]
    df = spark.createDataFrame(texts, "time string, number string")
    got = df.select(strict_datetime(F.col("time")).isNotNull(), F.col("number").rlike(NUMBER_PATTERN)).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False), (False, False)]
