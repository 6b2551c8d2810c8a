"""Column normalising, time resolution and numeric coercion of raw CSV layouts (made-up rows)."""

import pytest

from airpanel.sources.csv_files import coerce_numeric, ingest_directory, normalize_columns, resolve_timestamp, union_sources


def test_normalize_columns(spark):
    df = spark.createDataFrame([(1, 2)], "` PM2.5 ` int, `AQI Bucket` int")
    assert normalize_columns(df).columns == ["pm2_5", "aqi_bucket"]


def test_normalize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`PM2.5` int, `pm2_5` int")
    with pytest.raises(ValueError):
        normalize_columns(df)


def test_date_wins_over_timestamp(spark):
    df = spark.createDataFrame([("2024-01-02", "2024-01-05 10:00:00")], "date string, timestamp string")
    assert str(resolve_timestamp(df).first()["timestamp"]) == "2024-01-02 00:00:00"


def test_date_with_null_time_is_dropped(spark):
    df = spark.createDataFrame([("2024-01-02", None), ("2024-01-02", "10:30")], "date string, time string")
    rows = resolve_timestamp(df).collect()
    assert len(rows) == 1 and str(rows[0]["timestamp"]) == "2024-01-02 10:30:00"


def test_no_time_column_raises(spark):
    with pytest.raises(ValueError):
        resolve_timestamp(spark.createDataFrame([("x",)], "stationid string"))


def test_numeric_coercion(spark):
    vals = [" 1.5 ", "1e3", "x", "", "NaN", "1d", "1,000"]
    df = spark.createDataFrame([(v,) for v in vals], "pm2_5 string")
    got = [r["pm2_5"] for r in coerce_numeric(df).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, None]


def test_union_aligns_mixed_types(spark):
    a = spark.createDataFrame([(1.0,)], "x double")
    b = spark.createDataFrame([("n/a", "s")], "x string, y string")
    out = union_sources([a, b])
    assert dict(out.dtypes) == {"x": "string", "y": "string"} and out.count() == 2


def test_folder_of_files_and_of_part_files_with_own_headers(spark, tmp_path):
    folder = tmp_path / "raw feeds+1"
    (folder / "hourly").mkdir(parents=True)
    (folder / "hourly" / "part-0.csv").write_text("StationId,Datetime,PM2.5\nA,2024-01-01 05:00:00,1.5\n")
    (folder / "hourly" / "part-1.csv").write_text("PM2.5,StationId,Datetime\n2.5,B,2024-01-01 06:00:00\nNA,B,2024-01-01 07:00:00\n")
    (folder / "daily.csv").write_text("StationId,Date,PM2.5\nC,2024-01-02,7\n")
    (folder / "register.csv").write_text("StationId,State\nA,North\nB,South\n")
    (folder / "empty.csv").write_text("")
    readings, meta = ingest_directory(spark, str(folder))
    got = {(r["source"], r["stationid"], str(r["timestamp"]), r["pm2_5"]) for r in readings.collect()}
    assert got == {("hourly", "A", "2024-01-01 05:00:00", 1.5), ("hourly", "B", "2024-01-01 06:00:00", 2.5),
                   ("hourly", "B", "2024-01-01 07:00:00", None), ("daily", "C", "2024-01-02 00:00:00", 7.0)}
    assert list(meta) == ["register"] and {tuple(r) for r in meta["register"].collect()} == {("A", "North"), ("B", "South")}


def test_folder_without_a_time_column_raises(spark, tmp_path):
    (tmp_path / "register.csv").write_text("StationId,State\nA,North\n")
    with pytest.raises(ValueError):
        ingest_directory(spark, str(tmp_path))
