"""Declared schemas of every stage.  Nothing in the library infers a schema."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, I, L, B = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Envelope of a message read from the ride topic (the Kafka source schema).
ENVELOPE = _struct(
    ("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", TS), ("timestampType", I),
)

# Bronze: one row per landed message, payload kept as text, broker date parts.
BRONZE = _struct(
    ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS), ("timestampType", I),
    ("payload", S), ("year", I), ("month", I), ("day", I),
)

# Fields of one ride event as sent by clients.  Both spellings of the
# drop-off point are read; unknown keys are ignored.
PAYLOAD = _struct(
    ("ride_id", S), ("status", S), ("timestamp", TS), ("driver_id", S), ("passenger_id", S),
    ("origin_lat", D), ("origin_lon", D), ("dest_lat", D), ("dest_lon", D),
    ("destination_lat", D), ("destination_lon", D), ("fare", D), ("rating", D),
)

# Event columns in silver order (date parts follow).
EVENT_COLUMNS = [
    "ride_id", "status", "timestamp", "driver_id", "passenger_id",
    "origin_lat", "origin_lon", "dest_lat", "dest_lon", "fare", "rating",
]

SILVER = _struct(
    ("ride_id", S), ("status", S), ("timestamp", TS), ("driver_id", S), ("passenger_id", S),
    ("origin_lat", D), ("origin_lon", D), ("dest_lat", D), ("dest_lon", D),
    ("fare", D), ("rating", D), ("year", I), ("month", I), ("day", I),
)

# Lineage columns a parsed row keeps before it becomes an event.
LINEAGE = ["topic", "partition", "offset"]

# Statuses a ride passes through; only two of them feed the facts.
COMPLETED = "completed"
CANCELLED = "cancelled"

# Reader options of the payload parser: ISO-8601 with seconds, 1-6 fraction
# digits and an optional Z or +HH:MM offset; text without an offset is UTC.
PAYLOAD_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
    "mode": "PERMISSIVE",
}

# Writer options of the message encoder: six fraction digits in UTC, nulls kept.
MESSAGE_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}

GOLD_TABLES = [
    "completed_rides", "cancelled_rides", "driver_performance",
    "hourly_demand", "daily_cancellation_rate", "driver_ratings",
]
