"""A plain-Python statement of the payload rules, used to check the Spark parser row by row."""

import datetime as dt
import json
import math
import re

STRING_FIELDS = ["ride_id", "status", "driver_id", "passenger_id"]
DOUBLE_FIELDS = ["origin_lat", "origin_lon", "dest_lat", "dest_lon", "destination_lat", "destination_lon", "fare", "rating"]
FIELDS = ["ride_id", "status", "timestamp", "driver_id", "passenger_id", "origin_lat", "origin_lon",
          "dest_lat", "dest_lon", "destination_lat", "destination_lon", "fare", "rating"]
_TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$")
_NON_FINITE = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def _micros(text):
    m = _TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    offset = 0
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * (int(zone[1:3]) * 3600 + int(zone[4:6]) * 60)
    delta = base - dt.datetime(1970, 1, 1)
    return (delta.days * 86400 + delta.seconds - offset) * 1_000_000 + delta.microseconds


def parse(payload):
    """Field values of one payload under the parser's rules (timestamps as epoch micros)."""
    out = dict.fromkeys(FIELDS)
    if payload is None:
        return out
    try:
        obj = json.loads(payload)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for k in STRING_FIELDS:
        v = obj.get(k)
        if isinstance(v, str):
            out[k] = v
        elif v is not None:
            out[k] = json.dumps(v, separators=(",", ":"))
    for k in DOUBLE_FIELDS:
        v = obj.get(k)
        if isinstance(v, bool) or v is None:
            continue
        if isinstance(v, (int, float)):
            out[k] = float(v)
        elif isinstance(v, str) and v in _NON_FINITE:
            out[k] = _NON_FINITE[v]
    ts = obj.get("timestamp")
    if isinstance(ts, str):
        out["timestamp"] = _micros(ts)
    elif isinstance(ts, int) and not isinstance(ts, bool) and abs(ts) * 1_000_000 < 2**63:
        out["timestamp"] = ts * 1_000_000
    return out
