"""The Spark payload parser against a plain-Python statement of the same rules."""

import math

import pytest
from pyspark.sql import functions as F

from ride_rows import data_dir, norm
from parse_rules import FIELDS, parse
from tripline.operators import ingest
from tripline.plans import tables


def _key(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_rules_on_every_row(spark, scale):
    bronze = tables.bronze(spark, data_dir(scale))
    parsed = ingest.parse_payload(bronze.select("topic", "partition", "offset", "payload"),
                                  keep=("topic", "partition", "offset", "payload"))
    got = parsed.select("payload", *[F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c) for c in FIELDS])
    rows = got.collect()
    assert len(rows) == bronze.count()
    mismatches = []
    for r in rows:
        want = parse(r.payload)
        for f in FIELDS:
            if _key(r[f]) != _key(want[f]):
                mismatches.append((f, r.payload[:80] if r.payload else None, r[f], want[f]))
    assert mismatches == []


# Payloads invented for this test, one per parser edge.
EDGES = [
    '{"ride_id": 7, "status": "Completed ", "timestamp": "2026-05-04T01:34:18", "fare": NaN}',
    '{"ride_id": "a", "status": "x", "timestamp": "2026-05-04T01:34:18.887", "fare": "NaN"}',
    '{"ride_id": "a", "status": "x", "timestamp": "2026-05-04T01:34:18.123456Z", "fare": "23.50"}',
    '{"ride_id": "a", "status": "x", "timestamp": "2026-05-03T19:25:28.268429-05:00", "fare": "Infinity"}',
    '{"ride_id": "a", "timestamp": 1777872472, "fare": -Infinity, "rating": true}',
    '{"ride_id": "a", "timestamp": "2026-05-04 01:34:18"}',
    '{"ride_id": "a", "timestamp": "2026-05-04"}',
    '{"ride_id": "a", "timestamp": "yesterday"}',
    '{"ride_id": "a", "timestamp": "04/05/2026 08:30:15"}',
    '{"ride_id": "a", "timestamp": "2026-05-04T01:34:18.1234567"}',
    '{"ride_id": "a", "timestamp": "2026-02-30T01:34:18"}',
    '{"ride_id": "a", "timestamp": "1777872472"}',
    '{"Ride_id": "a", "timestamp": ""}',
    '{"ride_id": "", "status": "", "dest_lat": 1.5, "destination_lat": 2.5, "destination_lon": 3.5}',
    '{"ride_id": "abc", "status": "req',
    "{'ride_id': 'a'}", '{"ride_id": "a"} trailing', '{"ride_id": "a"}] trailing', '{"ride_id": "a"}, {"ride_id": "b"}', '{"ride_id": "a"} {}',
    '{"ride_id": "a", "fare": "+INF", "rating": "-INF", "dest_lat": "+Infinity", "status": "+INF"}',
    '{"ride_id": "a", "fare": +INF}', '{"ride_id": "a", "fare" : -INF, "rating": 1}', '{"ride_id": "a", "fare": +Infinity}',
    '{"ride_id": "a", "timestamp": 1777872472000000}', '{"ride_id": "a", "timestamp" : -99999999999999999999999999999999999999999, "fare": 2}',
    '{"ride_id": "a", "timestamp": 9223372036854}', '{"ride_id": "a", "timestamp": 9223372036855}',
    '{"ride_id":{"fare":"INF","timestamp":1777872472000000},"fare":1}', '{"status": ["+INF", {"fare": "-INF"}], "fare": "INF"}',
    '{"ride_id": "\\"fare\\": +INF, ", "fare": 3, "note": "INF"}', '{"ride_id": "a", "other": +INF}', '{"ride_id": "a", "other": {"x": [-INF]}}',
    '{"fare": "+INF", "fare": 4, "timestamp": 1777872472000000, "timestamp": 1777872472}',
    '[{"ride_id": "x"}]', "null", "{}", "", None,
]


def test_parser_edges(spark):
    df = spark.createDataFrame([(p,) for p in EDGES], "payload string")
    parsed = ingest.parse_payload(df, keep=("payload",)).select(
        "payload", *[F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c) for c in FIELDS]
    )
    rows = parsed.collect()
    assert len(rows) == len(EDGES)
    for r in rows:
        want = parse(r.payload)
        assert [norm(r[f]) for f in FIELDS] == [norm(want[f]) for f in FIELDS], r.payload


def test_flatten_prefers_dest_then_destination(spark):
    df = spark.createDataFrame([(EDGES[13],)], "payload string")
    r = ingest.parse_events(df, keep=()).collect()[0]
    assert (r.dest_lat, r.dest_lon) == (1.5, 3.5)
