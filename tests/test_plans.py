"""Plan shape: whole-table features never run in one partition, and no row-at-a-time Python UDFs."""

import pytest

from airpanel.plans import calibration, features, profiling, sequences


@pytest.mark.parametrize("query", [
    features.global_lags, features.station_lags, features.rolling_rows, features.rolling_24h,
    features.impute_features, features.boosting_features,
])
def test_row_order_features_avoid_single_partition_exchange(spark, small_dir, query):
    df = query(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan()
    assert "BatchEvalPython" not in plan.toString()
    # the only steps in one partition are over small derived tables: the per-partition offsets
    # and the per-timestamp or per-block tables, which are aggregates of the fact rows
    single = [line for line in plan.toString().splitlines() if "Exchange SinglePartition" in line]
    lines = plan.toString().splitlines()
    for line in single:
        below = lines[lines.index(line) + 1 : lines.index(line) + 4]
        assert any("HashAggregate" in x for x in below), below


@pytest.mark.parametrize("query", [
    calibration.station_bias, profiling.summary_stats, profiling.daily_means_by_station,
    sequences.fill_timesteps, features.global_lags,
])
def test_no_python_in_relational_queries(spark, small_dir, query):
    df = query(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert op not in plan


@pytest.mark.parametrize("query", [calibration.station_bias, calibration.city_residuals,
                                   profiling.weekly_station_vs_network])
def test_readings_shuffle_is_shared_between_branches(spark, small_dir, query):
    df = query(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert plan.count("ReusedExchange") >= 4


@pytest.mark.parametrize("query", [
    sequences.fill_timesteps, sequences.normalize_by_series, sequences.encode_covariates, sequences.last_window,
    features.impute_features, features.rolling_24h,
])
def test_rows_are_not_moved_to_join_small_tables(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_lines_are_not_held_where_they_are_read(spark, small_dir):
    from airpanel.sources.feeds import clean_readings

    for columns in (None, ["timestamp", "stationid", "pm2_5"]):
        plan = clean_readings(spark, small_dir, columns=columns)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 4
        assert all("HashAggregate" not in part.split("Scan parquet")[0] for part in plan.split("Exchange ")[1:])


def test_series_rows_are_moved_once_to_be_filled(spark, small_dir):
    plan = sequences.fill_timesteps(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_repeats_are_looked_for_by_as_many_tasks_as_set(spark, small_dir):
    from airpanel.sources import feeds

    raw = feeds.read_table(spark, small_dir, "station_hour")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for columns in (None, ["timestamp", "pm2_5"]):
        assert feeds.type_feed(raw, feeds.FEED_BY_NAME["station_hour"], columns).rdd.getNumPartitions() == tasks
