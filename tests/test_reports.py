"""Reports against plain-Python counts over every stored row, and live tables in several runs."""

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from parse_rules import parse
from ride_rows import norm, rows_of
from tripline.operators import marts, reports
from tripline.plans import report_jobs, tables
from tripline.schemas import SILVER
from tripline.session import run_folder
from tripline.sources.tables import read_table_stream
from tripline.streaming import live_tables
from tripline.streaming.pipeline import DRAIN, run_until_done


def _pct(part, whole):
    return (20000 * part + whole) // (2 * whole) / 100


def _at(minute):
    return dt.datetime(2026, 5, 4, 8, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def _silver(spark, events):
    """Silver rows from (ride, status, minute, driver)."""
    rows = [(ride, status, _at(minute), driver) for ride, status, minute, driver in events]
    df = spark.createDataFrame(rows, "ride_id string, status string, timestamp timestamp, driver_id string")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER.fields])


def test_client_faults(spark):
    # Payloads made up for the test.
    good = '"app_version": "1", "ride_id": "a", "status": "Completed ", "timestamp": "2026-05-04T01:34:18"'
    payloads = ["{" + good + "}", "{" + good + ', "fare": "12.5"}', "{" + good + ', "fare": NaN}',
                '{"app_version": "1", "ride_id": "a", "status": "", "timestamp": "soon", "fare": "NaN"}', "{broken", None]
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert rows_of(reports.client_faults(df)) == sorted([("1", None, 4, 25.0, 25.0, 25.0, 25.0), (None, None, 2, 100.0, 0.0, 0.0, 0.0)], key=repr)


def test_values_beyond_the_rules_are_faults_and_keep_their_type(spark):
    # Payloads made up for the test.
    payloads = ['{"ride_id": "a", "status": "completed", "timestamp": 1777872472, "fare": "+INF"}',
                '{"ride_id": "a", "status": "completed", "timestamp": 1777872472000000, "fare": 1}']
    df = spark.createDataFrame([(p, _at(0)) for p in payloads], "payload string, timestamp timestamp")
    assert rows_of(reports.client_faults(df)) == [(None, None, 2, 50.0, 50.0, 50.0, 0.0)]
    types = {(r.key_name, r.json_type) for r in reports.payload_keys(df).collect()}
    assert types == {("ride_id", "string"), ("status", "string"), ("timestamp", "number"), ("fare", "string"), ("fare", "number")}


def test_payload_keys(spark):
    # Payloads made up for the test.
    payloads = ['{"ride_id": "a", "x y": NaN, "n": {"ride_id": 1}}', '{"ride_id": 7, "\\u0078 y": -1.5e3, "n": [], "n": []}',
                '{"ride_id": null, "ok": true}', '{"lost": 1', '["ride_id"]', '{"ride_id": "a"} {"b": 1}', None]
    df = spark.createDataFrame([(p, _at(i)) for i, p in enumerate(payloads)], "payload string, timestamp timestamp")
    got = {(r.key_name, r.json_type): (r.message_count, r.is_parsed) for r in reports.payload_keys(df).collect()}
    assert got == {("ride_id", "string"): (1, True), ("ride_id", "number"): (1, True), ("ride_id", "null"): (1, True),
                   ("x y", "number"): (2, False), ("n", "object"): (1, False), ("n", "array"): (1, False), ("ok", "boolean"): (1, False)}


def test_late_restatements(spark, sf001):
    events = collections.defaultdict(lambda: [False, False, False])
    for m in tables.messages(spark, sf001).select("value", F.unix_micros("timestamp").alias("at")).collect():
        e = parse(m.value.decode("utf-8", "replace") if m.value is not None else None)
        if None in (e["ride_id"], e["status"], e["timestamp"]):
            continue
        day, in_time, off = 86_400_000_000, None, e["status"] == "cancelled"
        in_time = m.at < (e["timestamp"] // day + 1) * day
        seen = events[e["timestamp"] // day, e["ride_id"], e["timestamp"]]
        seen[0], seen[1], seen[2] = seen[0] or in_time, seen[1] or off, seen[2] or (off and in_time)
    want = []
    for day in {key[0] for key in events}:
        found = {key: flags for key, flags in events.items() if key[0] == day}
        known = {key: flags for key, flags in found.items() if flags[0]}
        rides, known_rides = {key[1] for key in found}, {key[1] for key in known}
        want.append((dt.date(1970, 1, 1) + dt.timedelta(day), len(known), len(found),
                     _pct(sum(f[2] for f in known.values()), len(known_rides)) if known else None,
                     _pct(sum(f[1] for f in found.values()), len(rides))))
    assert rows_of(report_jobs.late_restatements(spark, sf001)) == sorted(want, key=repr)


def test_driver_concurrency_by_hand(spark):
    # Made-up rides: b meets a and c; d starts when c ends; f and g start together; e has no driver at its end.
    spans = {"a": (0, 30), "b": (20, 90), "c": (80, 100), "d": (100, 130), "f": (200, 210), "g": (200, 290)}
    events = [e for ride, (s, t) in spans.items() for e in ((ride, "in_progress", s, None), (ride, "completed", t, "x"))]
    events += [("e", "in_progress", 0, "x"), ("e", "completed", 99, None), ("h", "completed", 1, "y"), ("h", "in_progress", 2, "y"),
               ("h", "completed", 3, "y"), ("", "in_progress", 1, "x"), ("", "completed", 9, "x")]
    assert rows_of(reports.driver_concurrency(_silver(spark, events))) == [
        ("x", 6, 5, 2, norm(_at(20))), ("y", 1, 0, 1, norm(_at(2)))]


def test_driver_concurrency_matches_all_pairs(spark, sf001):
    silver = tables.silver(spark, sf001)
    by_driver = collections.defaultdict(list)
    for t in reports.trips(silver).where("driver_id is not null").collect():
        by_driver[t.driver_id].append((t.started, t.ended))
    want = {}
    for driver, spans in by_driver.items():
        overlapping = sum(any(i != j and a[0] < b[1] and b[0] < a[1] for j, b in enumerate(spans)) for i, a in enumerate(spans))
        levels = {s: sum(a <= s < b for a, b in spans) for s, _ in spans}
        top = max(levels.values())
        want[driver] = (len(spans), overlapping, top, min(s for s, n in levels.items() if n == top))
    got = {r[0]: tuple(r)[1:] for r in reports.driver_concurrency(silver).withColumn("first_reached_at", F.unix_micros("first_reached_at")).collect()}
    assert got == want


def test_area_flows(spark):
    # Coordinates made up for the test; 45.45 * 20 falls short of 909 in floating point on some platforms.
    rows = [(45.45, 9.05, 45.45, 9.05, 10.0), (45.4999, 9.0999, 45.46, 9.06, 20.01), (0.0, 0.0, 0.0, 90.0, 5.0), (-0.01, 0.0, 91.0, 0.0, 5.0),
            (float("nan"), 0.0, 0.0, 0.0, 5.0), (None, 0.0, 0.0, 0.0, 5.0)]
    df = spark.createDataFrame(rows, "origin_lat double, origin_lon double, dest_lat double, dest_lon double, fare double")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.area_flows(df).collect()}
    assert set(got) == {(909, 181, 909, 181), (0, 0, 0, 1800)}
    assert got[909, 181, 909, 181][:3] == (2, 30.01, 15.01)
    assert math.isclose(got[0, 0, 0, 1800][3], 6371 * math.pi / 2)


def test_passenger_retention(spark, sf001):
    weeks = collections.defaultdict(set)
    completed = marts.completed_rides(tables.silver(spark, sf001))
    for r in completed.where("passenger_id is not null").select("passenger_id", F.unix_seconds("completed_at").alias("s")).collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(r.s // 86400)
        weeks[r.passenger_id].add(day - dt.timedelta(day.weekday()))
    last, want = max(max(w) for w in weeks.values()), []
    for cohort in {min(w) for w in weeks.values()}:
        members = [w for w in weeks.values() if min(w) == cohort]
        for n in range((last - cohort).days // 7 + 1):
            active = sum(cohort + dt.timedelta(7 * n) in w for w in members)
            want.append((cohort, n, len(members), active, _pct(active, len(members))))
    assert rows_of(reports.passenger_retention(completed)) == sorted(want, key=repr)


def test_driver_scorecard_reads_published_tables(spark, sf001):
    card = report_jobs.driver_scorecard(spark, sf001, "scorecard_test")
    assert card.count() == card.select("driver_id").distinct().count()
    totals = card.agg(F.sum("ride_count"), F.sum("cancelled_count")).first()
    silver = tables.silver(spark, sf001)
    assert tuple(totals) == (marts.completed_rides(silver).count(), marts.cancelled_rides(silver).where("driver_id is not null").count())


def _in_runs(spark, parts, start):
    """A live table after its input arrived in several runs with one restart point."""
    root = run_folder(spark, "live-test")
    for part in parts:
        part.write.mode("append").parquet(f"{root}/in")
        run_until_done(start(read_table_stream(spark, f"{root}/in", SILVER), f"{root}/out", f"{root}/_checkpoint", DRAIN))
    return live_tables.read_live_table(spark, f"{root}/out")


def test_live_tables_do_not_depend_on_arrival(spark, sf001):
    silver = tables.silver(spark, sf001)
    late_first = [silver.where("day >= 15"), silver.where("day < 15 and day <> 3"), silver.where("day = 3")]
    assert rows_of(_in_runs(spark, late_first, live_tables.start_ride_states)) == rows_of(live_tables.ride_states(silver))
    counted = silver.groupBy(F.window("timestamp", "15 minutes").start.alias("w")).agg(
        F.count("*"), *[F.count_if(F.col("status") == s) for s in ("requested", "completed", "cancelled")], F.countDistinct("driver_id"))
    assert rows_of(_in_runs(spark, late_first, live_tables.start_live_demand)) == rows_of(counted)


def test_a_merge_that_stopped_halfway_is_finished_from_its_copy(spark, monkeypatch):
    path = f"{run_folder(spark, 'merge-test')}/table"

    def rows(text):
        return spark.createDataFrame([(k, v, ord(k) % 2) for k, v in zip(text[::2], text[1::2])], "k string, v string, share int")

    rows("").write.partitionBy("share").parquet(path)
    live_tables.merge_rows(rows("a1b1c1d1"), path, ["k"], 0)

    def stops(merged, path):
        merged.where("share = 0").limit(0).write.mode("overwrite").partitionBy("share").parquet(path)  # the old shares are gone, no new one is there
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(live_tables, "replace_shares", stops)
        with pytest.raises(KeyboardInterrupt):
            live_tables.merge_rows(rows("a2b2e2"), path, ["k"], 1)
    live_tables.merge_rows(rows("a2b2e2"), path, ["k"], 1)
    assert "".join(sorted(r.k + r.v for r in spark.read.parquet(path).collect())) == "a2b2c1d1e2"


def test_latest_known_values_of_a_ride(spark):
    # Made-up ride whose last event names no driver.
    events = _silver(spark, [("a", "cancelled", 5, "x"), ("a", "late ping", 9, None), ("a", "requested", 1, "w"), ("", "requested", 1, "w")])
    r = live_tables.ride_states(events).collect()
    assert [(x.ride_id, x.status, x.driver_id, x.event_count, x.is_open) for x in r] == [("a", "late ping", "x", 3, False)]
