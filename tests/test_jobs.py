"""Preparation and calibration jobs: outputs, reruns and laws."""

import pytest

from airpanel.plans import jobs
from airpanel.session import job_dir
from airpanel.sources.feeds import read_table


def test_prepare_fails_without_time_column(spark, sf_dir):
    with pytest.raises(ValueError):
        jobs.prepare_job(spark, {"stations": read_table(spark, sf_dir, "stations")}, job_dir(spark, "t"))


def test_readings_with_some_columns_keep_every_row(spark):
    """Lines made up for the test: two are equal, others differ in columns that are not asked for."""
    from collections import Counter

    from airpanel.schema import MEASURES
    from airpanel.sources.feeds import clean_feeds

    def line(**values):
        return ("s1", "c1", values.pop("time", "2020-01-01 00:00:00"), *[values.get(m) for m in MEASURES], None)

    lines = [line(pm2_5=1.0), line(pm2_5=1.0), line(pm2_5=1.0, no=3.0), line(pm2_5=1.0, no2=3.0), line(pm2_5=1.0, time="2020-13-01 00:00:00"), line()]
    schema = f"stationid string, city string, datetime string, {', '.join(f'{m} double' for m in MEASURES)}, aqi_bucket string"
    feeds = {"station_hour": spark.createDataFrame(lines, schema)}
    columns = ["timestamp", "stationid", "pm2_5"]
    got = Counter(map(tuple, clean_feeds(feeds, columns).collect()))
    assert got == Counter(map(tuple, clean_feeds(feeds).select(*columns).collect())) and sum(got.values()) == 4
