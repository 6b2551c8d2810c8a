"""Time zones, units, station neighbours and screening (rows made up for the tests)."""

import datetime as dt
import math
import os
import random
from zoneinfo import ZoneInfo

from conftest import data_root
from pyspark.sql import functions as F

from airpanel.operators.neighbours import nearest_stations
from airpanel.operators.standardize import to_standard_units, to_utc
from airpanel.plans import jobs, places
from airpanel.session import job_dir


def utc(local: dt.datetime, zone: str) -> dt.datetime:
    """The earlier instant of a repeated time; a skipped time moves by the gap."""
    return local.replace(tzinfo=ZoneInfo(zone), fold=0).astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_skipped_and_repeated_local_times(spark):
    zone = "Europe/Berlin"
    cases = {dt.datetime(2024, 3, 31, 2, 30): dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 10, 27, 2, 30): dt.datetime(2024, 10, 27, 0, 30),
             dt.datetime(2024, 1, 15, 12, 0): dt.datetime(2024, 1, 15, 11, 0), dt.datetime(2024, 7, 15, 12, 0): dt.datetime(2024, 7, 15, 10, 0)}
    df = spark.createDataFrame([(t, "A", "mine") for t in cases], "timestamp timestamp_ntz, city string, _note string")
    zones = spark.createDataFrame([("A", zone), ("B", "Asia/Kolkata")], "city string, timezone string")
    got = to_utc(df, zones).collect()
    assert {r.timestamp: r.timestamp_utc for r in got} == cases == {t: utc(t, zone) for t in cases}
    other = df.withColumn("city", F.lit(None).cast("string"))
    assert all(r.timestamp_utc == r.timestamp and r.timezone == "UTC" and r._note == "mine" for r in to_utc(other, zones).collect())


def test_every_reading_has_its_utc_time(spark, small_dir):
    got = places.standardize_zones_units(spark, small_dir).select("timestamp", "timestamp_utc", "timezone").distinct().collect()
    assert len({r.timezone for r in got}) > 2
    assert all(r.timestamp_utc == utc(r.timestamp, r.timezone) for r in got)


def test_co_to_micrograms(spark):
    df = spark.createDataFrame([(1.5, 40.0)], "co double, pm2_5 double")
    r = to_standard_units(df).first()
    assert r["co"] == 1500.0 and r["pm2_5"] == 40.0


def km(a, b) -> float:
    (la, lo), (mb, mo) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((mb - la) / 2) ** 2 + math.cos(la) * math.cos(mb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_stations_anywhere_on_the_globe(spark):
    draw = random.Random(2)
    sites = {f"s{i:03}": (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(60)}
    sites |= {f"d{i}": (10 + i / 100, 179.99 if i % 2 else -179.99) for i in range(6)}  # both sides of the date line
    sites |= {f"p{i}": (89.99, 60.0 * i - 150) for i in range(6)} | {f"same{i}": (48.0, 11.0) for i in range(7)}
    rows = [(k, *v) for k, v in sites.items()] + [("none", None, 3.0), ("off", 91.0, 3.0), ("nan", float("nan"), 3.0)]
    got = nearest_stations(spark.createDataFrame(rows, "stationid string, latitude double, longitude double")).collect()
    found = {(r.stationid, r["rank"]): r for r in got}
    assert len(got) == 5 * len(sites) == len(found)
    for a in sites:
        want = sorted((km(sites[a], sites[b]), b) for b in sites if b != a)[:5]
        assert all(abs(found[a, i].distance_km - d) < 1e-5 for i, (d, _) in enumerate(want, 1))
    assert [found["same3", i].neighbour for i in range(1, 6)] == ["same0", "same1", "same2", "same4", "same5"]


def test_few_stations_have_fewer_neighbours(spark):
    table = spark.createDataFrame([("a", 0.0, 0.0), ("b", 0.0, 180.0)], "stationid string, latitude double, longitude double")
    assert sorted((r.stationid, r.neighbour) for r in nearest_stations(table).collect()) == [("a", "b"), ("b", "a")]
    assert nearest_stations(table.limit(0)).count() == 0


def test_screened_values_are_kept_for_review(spark):
    root, out = os.path.join(data_root(), "odd"), job_dir(spark, "test_screen")
    got = jobs.screen_readings(spark, root, out)
    blanked = spark.read.parquet(f"{out}/quarantine")
    assert blanked.count() == got.agg(F.sum("outliers")).first()[0] > 0
    assert blanked.where("value between lower_fence and upper_fence").count() == 0
