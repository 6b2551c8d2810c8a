"""Streaming jobs end in the same rows as their batch definitions, and restarts repeat nothing."""
from airpanel.session import job_dir
from airpanel.streaming import uploads as supl


def test_entries_are_remembered_together(spark, monkeypatch):
    """Uploads made up for the test: entries come again within a batch and in a later one."""
    monkeypatch.setattr(supl, "ENTRY_GROUPS", 4)
    base = job_dir(spark, "test_first_arrivals")

    def run(rows):
        spark.createDataFrame(rows, "entry_id long, uploaded_at long").write.mode("append").parquet(f"{base}/in")
        raw = spark.readStream.schema("entry_id long, uploaded_at long").parquet(f"{base}/in")
        query = (supl.first_arrivals(raw).writeStream.format("parquet").option("checkpointLocation", f"{base}/progress")
                 .trigger(availableNow=True).start(f"{base}/out"))
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    assert run([(i, at) for i in range(50) for at in (i + 7, i + 5, i + 9)]) <= 4
    run([(i, 1) for i in range(30, 60)])
    got = sorted(map(tuple, spark.read.parquet(f"{base}/out").collect()))
    assert got == [(i, i + 5) for i in range(50)] + [(i, 1) for i in range(50, 60)]
