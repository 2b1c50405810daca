"""Streams against batch: same rows, restarts that lose nothing and double nothing."""

import pytest
from pyspark.sql import functions as F

from ride_rows import rows_of
from hand_messages import envelope
from tripline.operators import ingest
from tripline.plans import ingest_jobs, tables
from tripline.schemas import BRONZE, SILVER
from tripline.session import run_folder
from tripline.sources.sinks import append_stream
from tripline.sources.topic import landed_positions
from tripline.streaming import jobs as stream_jobs
from tripline.streaming.pipeline import DRAIN, run_until_done, start_bronze, start_silver


def _keys(df):
    return sorted((r.ride_id, r.timestamp) for r in df.select("ride_id", "timestamp").collect())


def test_bronze_stream_equals_batch_landing(spark, sf001):
    assert rows_of(stream_jobs.bronze_ingest(spark, sf001)) == rows_of(ingest_jobs.bronze_landing(spark, sf001))


def test_silver_stream_equals_batch_cleaning(spark, sf001):
    assert _keys(stream_jobs.silver_clean(spark, sf001)) == _keys(ingest_jobs.clean_bronze(spark, sf001))


def test_topic_to_silver_equals_batch(spark, sf001):
    streamed = stream_jobs.topic_to_silver(spark, sf001)
    batch = ingest.clean_events(ingest.land_raw(tables.messages(spark, sf001)))
    assert _keys(streamed) == _keys(batch)


def test_restart_resumes_and_dedup_state_survives(spark):
    """Messages 3 and 4 arrive after a restart: 3 is dropped by restored state, 4 lands in day 26."""
    root = run_folder(spark, "test-restart")
    topic, bronze, silver = f"{root}/topic", f"{root}/bronze", f"{root}/silver"
    first = [i for i in range(12) if i not in (2, 3)]
    envelope(spark, first).write.parquet(topic)
    for _ in range(2):
        run_until_done(start_bronze(spark, topic, bronze, f"{root}/cp_bronze", DRAIN))
        run_until_done(start_silver(spark, bronze, silver, f"{root}/cp_silver", DRAIN))
        envelope(spark, [2, 3]).write.mode("append").parquet(topic)
    run_until_done(start_bronze(spark, topic, bronze, f"{root}/cp_bronze", DRAIN))
    run_until_done(start_silver(spark, bronze, silver, f"{root}/cp_silver", DRAIN))
    landed = spark.read.schema(BRONZE).parquet(bronze)
    assert landed.count() == 14
    assert landed.select("partition", "offset").distinct().count() == 12
    stored = spark.read.parquet(silver)
    assert stored.count() == 8
    assert stored.where((F.col("ride_id") == "r2")).select("day").collect()[0][0] == 26


def test_a_topic_partition_without_messages_left_counts_as_lost(spark):
    root = run_folder(spark, "test-loss")

    def deliver(indices):
        envelope(spark, indices).withColumn("partition", F.col("offset").cast("int") % 2).write.mode("overwrite").parquet(f"{root}/topic")

    def land():
        run_until_done(start_bronze(spark, f"{root}/topic", f"{root}/bronze", f"{root}/cp", DRAIN, fail_on_data_loss=True))
        return spark.read.schema(BRONZE).parquet(f"{root}/bronze")

    deliver([0, 1, 2])
    land()
    deliver([1, 2, 3, 4])
    landed = land()
    for table in (landed, landed.where("false")):  # known positions stay known without reading their files again
        assert sorted(map(tuple, landed_positions(table, f"{root}/cp/positions").collect())) == [("rides", 0, 4), ("rides", 1, 3)]
    deliver([4])
    with pytest.raises(RuntimeError, match="partition 1 of rides may have lost messages after offset 3: none are left"):
        land()


def test_idle_restart_adds_nothing(spark):
    root = run_folder(spark, "test-idle")
    envelope(spark).write.parquet(f"{root}/topic")
    for _ in range(2):
        run_until_done(start_bronze(spark, f"{root}/topic", f"{root}/bronze", f"{root}/cp", DRAIN))
        assert spark.read.parquet(f"{root}/bronze").count() == 12


def test_snapshot_read_uses_commit_log(spark, sf001):
    snap = stream_jobs.silver_snapshot(spark, sf001)
    assert _keys(snap) == _keys(ingest_jobs.clean_bronze(spark, sf001))
    assert [f.name for f in snap.schema.fields] == [f.name for f in SILVER.fields]


def test_replay_sink_writes_one_message_per_row(spark, sf001):
    assert stream_jobs.replay_sink(spark, sf001).count() == tables.silver(spark, sf001).count()


@pytest.mark.parametrize("delay", ["1 hour"])
def test_watermark_variant_drops_only_late_events(spark, delay):
    root = run_folder(spark, "test-watermark")
    envelope(spark, list(range(7))).write.parquet(f"{root}/topic")
    run_until_done(start_bronze(spark, f"{root}/topic", f"{root}/bronze", f"{root}/cp_b", DRAIN))
    run_until_done(start_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/cp_s", DRAIN, watermark=delay))
    envelope(spark, [7, 8]).write.mode("append").parquet(f"{root}/topic")
    run_until_done(start_bronze(spark, f"{root}/topic", f"{root}/bronze", f"{root}/cp_b", DRAIN))
    run_until_done(start_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/cp_s", DRAIN, watermark=delay))
    out = spark.read.parquet(f"{root}/silver")
    assert out.where(F.col("ride_id") == "r6").count() == 2
    assert out.select("ride_id", "timestamp").distinct().count() == out.count()


def test_state_partitions_apply_to_the_query_only(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    root = run_folder(spark, "test-state-partitions")
    envelope(spark).write.parquet(f"{root}/topic")
    run_until_done(start_bronze(spark, f"{root}/topic", f"{root}/bronze", f"{root}/cp_b", DRAIN))
    run_until_done(start_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/cp_s", DRAIN, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.read.parquet(f"{root}/silver").count() == 8
    entries = spark.sparkContext._jvm.java.io.File(f"{root}/cp_s/state/0").list()
    assert sorted(int(x) for x in entries if x.isdigit()) == [0, 1, 2]


def test_payloads_are_dealt_out_before_they_are_parsed(spark):
    """However few files a day of bronze has, all cores parse it."""
    root = run_folder(spark, "test-dealt")
    ingest.land_raw(envelope(spark)).coalesce(1).write.parquet(f"{root}/bronze")
    query = start_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/cp", DRAIN)
    run_until_done(query)
    below_parsing = query._jsq.explainInternal(False).split("from_json")[-1]
    assert "Exchange" in below_parsing and "FileScan" in below_parsing.split("Exchange")[-1]


def test_files_of_a_date_are_written_by_separate_tasks(spark):
    root = run_folder(spark, "test-spread")
    spark.range(1000).selectExpr("id", "2026 AS year", "5 AS month", "int(4 + id % 8) AS day").write.parquet(f"{root}/rows")
    rows = spark.readStream.schema("id long, year int, month int, day int").parquet(f"{root}/rows")
    run_until_done(append_stream(rows, f"{root}/table", f"{root}/cp", trigger=DRAIN))
    files = spark.read.parquet(f"{root}/table").groupBy("day").agg(F.countDistinct("_metadata.file_name").alias("files"))
    assert {r.files for r in files.collect()} == {4}
