"""Silver without stream state: same events, no growing checkpoint, few files, repeated batches harmless."""

import glob
import os

from pyspark.sql import functions as F

from hand_messages import envelope
from ride_rows import rows_of
from tripline.operators import ingest
from tripline.plans import tables
from tripline.schemas import SILVER
from tripline.session import run_folder
from tripline.streaming.dated_appends import append_new
from tripline.streaming.pipeline import DRAIN, run_until_done, start_bronze, start_dated_silver


def _silver(spark, root, bronze=None):
    run_until_done(start_dated_silver(spark, bronze or f"{root}/bronze", f"{root}/silver", f"{root}/cp", DRAIN))
    return spark.read.schema(SILVER).parquet(f"{root}/silver")


def test_deliveries_in_any_order_give_the_batch_result(spark, sf001):
    """The newest half arrives first, then everything: old events are late and the newest ones come again."""
    root, bronze = run_folder(spark, "test-dated"), tables.bronze(spark, sf001)
    middle = bronze.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    for part in (bronze.where(F.col("timestamp") >= middle), bronze):
        part.write.mode("append").parquet(f"{root}/bronze")
        found = _silver(spark, root)
    keys = ["ride_id", "timestamp", "year", "month", "day"]
    assert rows_of(found.select(keys)) == rows_of(ingest.clean_events(bronze).select(keys))
    assert not os.path.exists(f"{root}/cp/state")


def test_repeated_batch_adds_only_what_is_missing(spark):
    root = run_folder(spark, "test-repeat")
    events = ingest.dated_events(ingest.land_raw(envelope(spark)))
    events.limit(0).write.partitionBy("year", "month", "day").parquet(f"{root}/silver")
    append_new(events.where("ride_id in ('r1', 'r6')"), f"{root}/silver", ingest.DEDUP_KEY)
    for _ in range(2):
        append_new(events, f"{root}/silver", ingest.DEDUP_KEY)
        assert rows_of(spark.read.schema(SILVER).parquet(f"{root}/silver")) == rows_of(ingest.clean_events(ingest.land_raw(envelope(spark))))


def test_empty_bronze_gives_an_empty_table(spark):
    root = run_folder(spark, "test-empty")
    ingest.land_raw(envelope(spark)).limit(0).write.parquet(f"{root}/bronze")
    assert _silver(spark, root).count() == 0


def test_a_batch_adds_few_files_to_a_date(spark, sf001):
    root = run_folder(spark, "test-files")
    tables.messages(spark, sf001).repartition(16).write.parquet(f"{root}/topic")
    run_until_done(start_bronze(spark, f"{root}/topic", f"{root}/bronze", f"{root}/cp_bronze", DRAIN))
    _silver(spark, root)
    for table in ("bronze", "silver"):
        days = glob.glob(f"{root}/{table}/year=*/month=*/day=*")
        assert len(days) > 20
        assert max(len(glob.glob(f"{day}/*.parquet")) for day in days) <= 4
