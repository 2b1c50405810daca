"""Twelve ride messages invented for the tests, with outcomes worked out by hand."""

import datetime as dt
import json

from tripline.schemas import ENVELOPE


def _event(ride, status, ts, driver, fare, rating):
    body = {"ride_id": ride, "driver_id": driver, "passenger_id": "p1", "origin_lat": -23.5, "origin_lon": -46.6,
            "destination_lat": -23.6, "destination_lon": -46.7, "timestamp": ts, "fare": fare, "rating": rating}
    if status is not None:
        body["status"] = status
    return json.dumps(body)


PAYLOADS = [
    _event("r1", "requested", "2026-03-26T08:00:00", "d1", 20.00, None),
    _event("r1", "completed", "2026-03-26T08:30:00.123456", "d1", 20.00, 5.0),
    _event("r1", "completed", "2026-03-26T08:30:00.123456", "d1", 20.00, 5.0),
    _event("r2", "completed", "2026-03-26T09:10:00", "d1", 30.50, 4.0),
    _event("r3", "completed", "2026-03-26T09:20:00", "d2", 10.00, None),
    _event("r4", "cancelled", "2026-03-26T09:40:00", None, 15.00, None),
    _event("r5", "completed", "2026-03-26T23:59:59", "d2", None, 3.0),
    _event("r6", "cancelled", "2026-03-27T08:05:00", "d3", 12.00, None),
    _event("r6", "cancelled", "2026-03-27T08:06:00", "d3", 12.00, None),
    _event("r7", None, "2026-03-27T10:00:00", "d3", 9.00, None),
    _event("r8", "completed", "bad", "d3", 9.00, 2.0),
    '{"ride_id": "r9", "status": "compl',
]


def envelope_rows(indices=None):
    base = dt.datetime(2026, 3, 27, 12, 0, tzinfo=dt.timezone.utc)
    chosen = range(len(PAYLOADS)) if indices is None else indices
    return [
        (None, PAYLOADS[i].encode(), "rides", 0, i, base + dt.timedelta(seconds=i), 0)
        for i in chosen
    ]


def envelope(spark, indices=None):
    return spark.createDataFrame(envelope_rows(indices), ENVELOPE)
