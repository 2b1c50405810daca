"""Stored tables changed in service: new columns in silver, and passengers erased.  All payloads are made up."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import DataFrameWriter

from ride_rows import rows_of
from tripline.operators import ingest
from tripline.plans.erasure import erase_passengers, inactive_passengers, without_value
from tripline.plans.payload_columns import add_payload_columns, silver_schema
from tripline.schemas import BRONZE, ENVELOPE, SILVER
from tripline.session import run_folder
from tripline.sources.replacement import read_dated
from tripline.sources.sinks import write_partitioned
from tripline.streaming.pipeline import DRAIN, run_until_done, start_dated_silver

NOON = dt.datetime(2026, 3, 27, 12, tzinfo=dt.timezone.utc)


def _payload(ride, day, passenger, **more):
    return json.dumps({"ride_id": ride, "status": "completed", "timestamp": f"2026-03-{day}T08:00:00", "passenger_id": passenger, **more})


def _bronze(spark, payloads):
    """One message per payload, with a new broker date after every fourth."""
    rows = [(None, p if p is None else p.encode(), "rides", 0, i, NOON + dt.timedelta(days=i // 4), 0) for i, p in enumerate(payloads)]
    return ingest.land_raw(spark.createDataFrame(rows, ENVELOPE))


def _files(root):
    return sorted(glob.glob(f"{root}/**/*.parquet", recursive=True))


@pytest.mark.parametrize("payload, expected", [
    ('{"p": "a", "q": 1}', '{"p": null, "q": 1}'),
    (' { "q" : {"p": "a"} , "p":"a\\"}" }', ' { "q" : {"p": "a"} , "p":null }'),
    ('{"p":[1,{"p":2}],"x":1e400,"p":NaN}', '{"p":null,"x":1e400,"p":null}'),
    ('{"\\u0070": "a"}', '{"\\u0070": null}'),
    ("{}", "{}"),
])
def test_a_value_goes_and_all_other_text_stays(payload, expected):
    assert without_value(payload, "p") == expected


@pytest.fixture
def erasable(spark):
    """Bronze and silver with rides of ann (long inactive), bob and a passenger without an id."""
    payloads = [_payload("r1", 20, "ann", fare=1.50, note={"passenger_id": "x"}), _payload("r2", 20, "bob"), _payload("r3", 20, None), _payload("r4", 20, ""),
                _payload("r5", 21, "annabel"), _payload("r6", 25, "bob"), '{"passenger_id": "ann", "ride', '{"passenger_id": "bo',
                None, "", "[]", _payload("r7", 26, "annabel")]
    root, rows = run_folder(spark, "test-erasure"), _bronze(spark, payloads)
    write_partitioned(rows.union(rows.where("offset in (0, 6)")), f"{root}/bronze")
    write_partitioned(ingest.clean_events(rows), f"{root}/silver")
    return root, payloads


def _erase(spark, root):
    def choose(events):
        return inactive_passengers(events, NOON - dt.timedelta(days=3)).union(spark.createDataFrame([("ann",), ("",)], "passenger_id string"))

    erase_passengers(spark, choose, f"{root}/bronze", f"{root}/silver", f"{root}/work")


def _check_erased(spark, root, payloads):
    bronze = read_dated(spark, f"{root}/bronze", BRONZE)
    got = sorted((r.offset, str(r.payload)) for r in bronze.collect())
    expected = [None if p and p.endswith('"ann", "ride') else p and p.replace('"passenger_id": "ann",', '"passenger_id": null,') for p in payloads]
    assert got == sorted((i, str(expected[i])) for i in [*range(len(payloads)), 0, 6])
    silver = read_dated(spark, f"{root}/silver", SILVER)
    assert {r.ride_id: r.passenger_id for r in silver.collect()} == {
        "r1": None, "r2": "bob", "r3": None, "r4": "", "r5": "annabel", "r6": "bob", "r7": "annabel"}
    assert rows_of(silver) == rows_of(ingest.clean_events(bronze).select(*SILVER.names))


def test_erased_passengers_leave_no_trace_but_their_rides(spark, erasable):
    root, payloads = erasable
    _erase(spark, root)
    _check_erased(spark, root, payloads)
    assert not any(b"ann\x22" in open(f, "rb").read() for f in _files(root))
    files = _files(f"{root}/bronze") + _files(f"{root}/silver")
    _erase(spark, root)
    assert _files(f"{root}/bronze") + _files(f"{root}/silver") == files


@pytest.mark.parametrize("table", ["silver", "bronze"])
def test_an_interrupted_erasure_is_finished_by_the_next(spark, erasable, monkeypatch, table):
    (root, payloads), write = erasable, DataFrameWriter.parquet

    def loses_a_date(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        if path.endswith(f"/{table}"):
            os.rename(min(glob.glob(f"{path}/year=*/month=*/day=*")), f"{root}/gone")  # as if its new files had not arrived yet
            raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", loses_a_date)
        with pytest.raises(KeyboardInterrupt):
            _erase(spark, root)
    _erase(spark, root)
    _check_erased(spark, root, payloads)


def test_new_columns_are_filled_from_one_message_each(spark):
    root, fields = run_folder(spark, "test-columns"), ["app_version", "device"]
    early = [_payload("r1", 20, "ann", app_version="1", device="b"), _payload("r1", 20, "ann", app_version="2", device="a"), _payload("r2", 20, "bob"),
             _payload("r3", 21, "bob"), _payload("r4", 22, None, fare=float("nan"), device="c")]
    late = [_payload("r5", 22, "bob", app_version=3), _payload("r1", 20, "ann", app_version="9", device="z")]
    _bronze(spark, early).write.parquet(f"{root}/bronze")
    run_until_done(start_dated_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/cp", DRAIN))
    before, untouched = rows_of(read_dated(spark, f"{root}/silver", SILVER)), _files(f"{root}/silver/year=2026/month=3/day=21")
    add_payload_columns(spark, f"{root}/bronze", f"{root}/silver", f"{root}/work", fields)
    assert rows_of(read_dated(spark, f"{root}/silver", SILVER)) == before
    assert _files(f"{root}/silver/year=2026/month=3/day=21") == untouched

    _bronze(spark, late).write.mode("append").parquet(f"{root}/bronze")
    run_until_done(start_dated_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/cp", DRAIN, more_fields=fields))
    files = _files(f"{root}/silver")
    add_payload_columns(spark, f"{root}/bronze", f"{root}/silver", f"{root}/work", fields)
    assert _files(f"{root}/silver") == files
    got = {r.ride_id: (r.app_version, r.device) for r in read_dated(spark, f"{root}/silver", silver_schema(fields)).collect()}
    assert got.pop("r1") in {("1", "b"), ("2", "a")}
    assert got == {"r2": (None, None), "r3": (None, None), "r4": (None, "c"), "r5": ("3", None)}
