"""Laws that hold over the stored tables: accounting, sums, idempotence, round trips."""

import collections
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from ride_rows import data_dir, rows_of
from parse_rules import parse
from tripline.operators import audit, encode, ingest, marts
from tripline.plans import gold_jobs, ingest_jobs, tables
from tripline.session import run_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_bronze_row_is_accounted_for(spark, scale):
    r = ingest_jobs.ingest_reconciliation(spark, data_dir(scale)).collect()[0]
    assert r.bronze_rows == r.rejected_rows + r.duplicate_rows + r.silver_rows
    assert r.silver_rows == ingest_jobs.clean_bronze(spark, data_dir(scale)).count()
    assert r.rejected_rows == ingest_jobs.quarantine(spark, data_dir(scale)).count()
    summary = ingest_jobs.rejection_summary(spark, data_dir(scale)).agg(F.sum("rejected_count")).collect()[0][0]
    assert summary == r.rejected_rows


def test_counts_sum_to_silver(spark, sf001):
    n = tables.silver(spark, sf001).count()
    assert gold_jobs.hourly_demand(spark, sf001).agg(F.sum("event_count")).collect()[0][0] == n
    assert gold_jobs.daily_cancellation_rate(spark, sf001).agg(F.sum("event_count")).collect()[0][0] == n


def test_cleaning_is_idempotent_under_doubling(spark, sf001):
    bronze = tables.bronze(spark, sf001)
    once = ingest.clean_events(bronze)
    doubled = ingest.clean_events(bronze.unionByName(bronze))
    def keys(df):
        return sorted((r.ride_id, r.timestamp) for r in df.select("ride_id", "timestamp").collect())

    assert keys(once) == keys(doubled)
    assert once.count() == once.select("ride_id", "timestamp").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_round_trip_is_exact(spark, scale):
    source = tables.silver(spark, data_dir(scale))
    assert rows_of(ingest_jobs.backfill_replay(spark, data_dir(scale))) == rows_of(source)


def test_encoded_values_parse_back(spark, sf001):
    source = tables.silver(spark, sf001).limit(500)
    enc = source.select("*", encode.message_value().alias("value"))
    for r in enc.collect():
        fields = parse(bytes(r.value).decode())
        assert set(json.loads(bytes(r.value).decode())) == {
            "ride_id", "status", "driver_id", "passenger_id", "origin_lat", "origin_lon",
            "destination_lat", "destination_lon", "timestamp", "fare", "rating"}
        assert fields["ride_id"] == r.ride_id and fields["status"] == r.status
        for a, b in [("fare", "fare"), ("destination_lat", "dest_lat"), ("rating", "rating")]:
            x, y = fields[a], r[b]
            assert (x is None and y is None) or (math.isnan(x) and math.isnan(y)) or x == y


def test_offset_gaps_against_brute_force(spark, sf001):
    msgs = tables.messages(spark, sf001)
    by_part = collections.defaultdict(list)
    for r in msgs.select("topic", "partition", "offset").collect():
        by_part[(r.topic, r.partition)].append(r.offset)
    want = []
    for (_, p), offsets in by_part.items():
        offsets.sort()
        want += [(p, a, b, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b - a > 1]
    got = sorted(tuple(r) for r in audit.offset_gaps(msgs, block_bits=4).collect())
    assert got == sorted(want)
    assert sorted(tuple(r) for r in audit.offset_gaps(msgs).collect()) == sorted(want)


def test_duplicate_report_against_brute_force(spark, sf001):
    msgs = tables.messages(spark, sf001)
    groups = collections.defaultdict(list)
    for r in msgs.select("value", "timestamp").collect():
        fields = parse(bytes(r.value).decode("utf-8", "replace") if r.value is not None else None)
        if fields["ride_id"] is None or fields["status"] is None or fields["timestamp"] is None:
            continue
        dl = fields["dest_lat"] if fields["dest_lat"] is not None else fields["destination_lat"]
        row = tuple(repr(fields[k]) for k in ("status", "driver_id", "passenger_id", "origin_lat", "origin_lon",
                                             "dest_lon", "fare", "rating")) + (repr(dl),)
        groups[(fields["ride_id"], fields["timestamp"])].append((r.timestamp, row))
    want = {k: (len(v), len({x[1] for x in v}) > 1) for k, v in groups.items() if len(v) > 1}
    got = {(r.ride_id, r.ts): (r.copies, r.differing)
           for r in audit.duplicate_report(msgs).withColumn("ts", F.unix_micros("timestamp")).collect()}
    assert got == want


def test_late_arrival_counts_every_event_once(spark, sf001):
    matrix = ingest_jobs.late_arrival_matrix(spark, sf001)
    assert matrix.agg(F.sum("event_count")).collect()[0][0] == ingest_jobs.dedup_topic_events(spark, sf001).count()
    assert all(isinstance(r.event_date, dt.date) for r in matrix.collect())


def test_gold_refresh_twice_is_identical(spark, sf001):
    silver = tables.silver(spark, sf001)
    root = run_folder(spark, "refresh-twice")
    first = {k: rows_of(v) for k, v in tables.refresh_gold(spark, silver, root).items()}
    second = {k: rows_of(v) for k, v in tables.refresh_gold(spark, silver, root).items()}
    assert first == second
    assert rows_of(spark.table("driver_ratings")) == first["driver_ratings"]


def test_driver_means_are_exact(spark, sf001):
    completed = marts.completed_rides(tables.silver(spark, sf001))
    cents = collections.defaultdict(list)
    for r in completed.select("driver_id", "fare").collect():
        cents[r.driver_id].append(round(r.fare * 100))
    want = {d: (sum(v) / 100, (2 * sum(v) + len(v)) // (2 * len(v)) / 100) for d, v in cents.items()}
    got = {r.driver_id: (r.total_revenue, r.avg_fare) for r in marts.driver_performance(completed).collect()}
    assert got == want


def test_gold_tables_registered_in_a_database(spark, sf001):
    silver = tables.silver(spark, sf001)
    first = tables.refresh_gold(spark, silver, run_folder(spark, "refresh-db-1"), database="gold_catalog")
    assert spark.table("gold_catalog.hourly_demand").count() == first["hourly_demand"].count()
    second_root = run_folder(spark, "refresh-db-2")
    tables.refresh_gold(spark, silver.where(F.col("status") != "cancelled"), second_root, database="gold_catalog")
    assert spark.table("gold_catalog.cancelled_rides").count() == 0
    location = spark.sql("DESCRIBE TABLE EXTENDED gold_catalog.cancelled_rides").where("col_name = 'Location'").collect()
    assert second_root in location[0].data_type


def test_a_third_of_rows_in_one_group_of_copies(spark, sf001):
    bronze = tables.bronze(spark, sf001)
    valid = ingest.require_fields(ingest.parse_events(bronze, keep=("payload",)))
    hot_payload = valid.select("payload").limit(1).collect()[0][0]
    n = bronze.count()
    row = bronze.limit(1).collect()[0].asDict()
    row["payload"] = hot_payload
    copies = spark.range(n // 2).select(
        *[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in bronze.schema.fields]
    )
    skewed = bronze.unionByName(copies)
    assert skewed.count() >= n + n // 2
    clean = ingest.clean_events(skewed)
    assert clean.count() == ingest.clean_events(bronze).count()
    assert clean.count() == clean.select("ride_id", "timestamp").distinct().count()
