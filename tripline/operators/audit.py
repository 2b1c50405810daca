"""Audits of the ingest path: offset gaps, redeliveries, late data and row accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.dates import utc_date
from tripline.operators.ingest import (
    is_valid, land_raw, parse_events, rejection_reason, require_fields,
)
from tripline.schemas import EVENT_COLUMNS

# Offsets are examined in blocks of 2**20 consecutive positions, so no
# window ever holds more than a block's rows, however long a partition is.
_BLOCK_BITS = 20


def offset_gaps(envelope: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Offsets missing inside each topic partition: one row per gap between present offsets.

    Gaps inside a block are found with a lag over that block only; gaps that
    straddle blocks come from a second, much smaller pass over per-block
    minimum and maximum offsets.  Offsets before the first present one are
    not reported.
    """
    df = envelope.select("topic", "partition", "offset").where(F.col("offset").isNotNull())
    df = df.withColumn("block", F.shiftright("offset", block_bits))
    in_block = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = (
        df.withColumn("after_offset", F.lag("offset").over(in_block))
        .where(F.col("offset") - F.col("after_offset") > 1)
        .select("topic", "partition", "after_offset", F.col("offset").alias("next_offset"))
    )
    blocks = df.groupBy("topic", "partition", "block").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    across = Window.partitionBy("topic", "partition").orderBy("block")
    boundary = (
        blocks.withColumn("after_offset", F.lag("hi").over(across))
        .where(F.col("lo") - F.col("after_offset") > 1)
        .select("topic", "partition", "after_offset", F.col("lo").alias("next_offset"))
    )
    return inner.unionByName(boundary).select(
        "partition", "after_offset", "next_offset",
        (F.col("next_offset") - F.col("after_offset") - 1).alias("missing_count"),
    )


def _valid_with_broker_time(messages: DataFrame) -> DataFrame:
    bronze = land_raw(messages).withColumnRenamed("timestamp", "broker_time")
    return require_fields(parse_events(bronze, keep=("broker_time",)))


def duplicate_report(messages: DataFrame) -> DataFrame:
    """Ride events carried by more than one valid message, with copies and broker-time span.

    ``differing`` compares the parsed rows as whole structs (min against max),
    so it needs no second pass; NaN equals NaN and null equals null there.
    """
    valid = _valid_with_broker_time(messages)
    row = F.struct(*EVENT_COLUMNS)
    return (
        valid.groupBy("ride_id", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
            F.min(row).alias("_lo"), F.max(row).alias("_hi"),
        )
        .where(F.col("copies") > 1)
        .select("ride_id", "timestamp", "copies", "first_broker_time", "last_broker_time",
                (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("differing"))
    )


def late_arrival_matrix(messages: DataFrame) -> DataFrame:
    """Deduplicated events counted by UTC event date and UTC date first seen on the topic."""
    valid = _valid_with_broker_time(messages)
    first_seen = valid.groupBy("ride_id", "timestamp").agg(F.min("broker_time").alias("first_broker_time"))
    return (
        first_seen.groupBy(
            utc_date("timestamp").alias("event_date"), utc_date("first_broker_time").alias("landed_date")
        )
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def ingest_reconciliation(bronze: DataFrame) -> DataFrame:
    """One row accounting for every landed row: rejected, duplicate or kept."""
    parsed = parse_events(bronze, keep=())
    valid = is_valid()
    counts = parsed.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("ride_id")), F.when(valid, F.col("timestamp"))).alias("silver_rows"),
    )
    return counts.select(
        "bronze_rows", "rejected_rows",
        (F.col("valid_rows") - F.col("silver_rows")).alias("duplicate_rows"), "silver_rows",
    )


def rejection_summary(bronze: DataFrame) -> DataFrame:
    """Rejected landed rows per landing date (the stored broker date parts) and reason."""
    keep = ("year", "month", "day")
    parsed = parse_events(bronze, keep=keep).withColumn("reason", rejection_reason())
    return (
        parsed.where(F.col("reason").isNotNull())
        .groupBy(*keep, "reason")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
    )


# DuckDB statement of ``offset_gaps`` over a view ``ride_messages``.
OFFSET_GAPS_SQL = """
SELECT "partition", after_offset, next_offset, next_offset - after_offset - 1 AS missing_count
FROM (
  SELECT "partition", "offset" AS next_offset,
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS after_offset
  FROM ride_messages WHERE "offset" IS NOT NULL
) WHERE next_offset - after_offset > 1
"""
