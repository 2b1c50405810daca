"""Encoding of cleaned ride events back into topic messages, for replay or backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripline.schemas import MESSAGE_JSON_OPTIONS


def message_value(prefix: str = ""):
    """UTF-8 JSON of one ride event with all eleven keys, nulls written as null.

    The timestamp is written in UTC with six fraction digits and no zone, so
    parsing the value back gives the same instant to the microsecond.  NaN
    and infinities are written as the quoted strings ``"NaN"``,
    ``"Infinity"`` and ``"-Infinity"``, which the payload parser reads back
    as those values.
    """
    def c(name: str):
        return F.col(f"{prefix}{name}")

    event = F.struct(
        c("ride_id").alias("ride_id"), c("status").alias("status"),
        c("driver_id").alias("driver_id"), c("passenger_id").alias("passenger_id"),
        c("origin_lat").alias("origin_lat"), c("origin_lon").alias("origin_lon"),
        c("dest_lat").alias("destination_lat"), c("dest_lon").alias("destination_lon"),
        c("timestamp").alias("timestamp"), c("fare").alias("fare"), c("rating").alias("rating"),
    )
    return F.to_json(event, MESSAGE_JSON_OPTIONS).cast("binary")


def encode_events(silver: DataFrame) -> DataFrame:
    """Keyless messages (``key`` null, ``value`` JSON bytes), one per event row."""
    return silver.select(F.lit(None).cast("binary").alias("key"), message_value().alias("value"))
