"""Streaming entry points taking ``(spark, data_dir)``.

Each drains its input with an ``availableNow`` trigger into a fresh folder
under the shared root and returns the stored table read back (through the
sink's commit log).  In production the same ``start_*`` functions run with a
processing-time trigger against Kafka and long-lived locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.plans.tables import BRONZE_TABLE, MESSAGES, SILVER_TABLE
from tripline.schemas import BRONZE, ENVELOPE, SILVER
from tripline.session import run_folder
from tripline.sources.sinks import append_stream
from tripline.sources.tables import read_table, read_table_stream
from tripline.sources.topic import read_topic
from tripline.streaming import live_tables
from tripline.streaming.pipeline import DRAIN, run_until_done, start_bronze, start_dated_silver, start_replay, start_silver


def _table_file(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stream's output table read back through its commit log, columns in schema order."""
    df = read_table(spark, path, schema=schema)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message delivered once from the earliest offset, in the envelope schema."""
    root = run_folder(spark, "topic-read")
    source = read_topic(spark, _table_file(data_dir, MESSAGES))
    run_until_done(append_stream(source, f"{root}/messages", f"{root}/_checkpoint", (), "parquet", DRAIN))
    return stored(spark, f"{root}/messages", ENVELOPE)


def bronze_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table followed as a stream with its declared schema; copies stay copies."""
    root = run_folder(spark, "bronze-follow")
    source = read_table_stream(spark, _table_file(data_dir, BRONZE_TABLE), BRONZE)
    run_until_done(append_stream(source, f"{root}/bronze", f"{root}/_checkpoint", (), "parquet", DRAIN))
    return stored(spark, f"{root}/bronze", BRONZE)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze stream over the whole topic, read back from the stored bronze table."""
    root = run_folder(spark, "bronze-ingest")
    run_until_done(start_bronze(spark, _table_file(data_dir, MESSAGES), f"{root}/bronze", f"{root}/_checkpoints/bronze", DRAIN))
    return stored(spark, f"{root}/bronze", BRONZE)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver stream over the stored bronze table, read back from silver."""
    root = run_folder(spark, "silver-clean")
    run_until_done(start_dated_silver(spark, _table_file(data_dir, BRONZE_TABLE), f"{root}/silver", f"{root}/_checkpoints/silver", DRAIN))
    return stored(spark, f"{root}/silver", SILVER)


def topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both streams end to end, each with its own restart point: topic to bronze to silver."""
    root = run_folder(spark, "topic-to-silver")
    run_until_done(start_bronze(spark, _table_file(data_dir, MESSAGES), f"{root}/bronze", f"{root}/_checkpoints/bronze", DRAIN))
    run_until_done(start_dated_silver(spark, f"{root}/bronze", f"{root}/silver", f"{root}/_checkpoints/silver", DRAIN))
    return stored(spark, f"{root}/silver", SILVER)


def silver_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read the table the silver stream writes; only committed batches are visible."""
    root = run_folder(spark, "silver-snapshot")
    run_until_done(start_silver(spark, _table_file(data_dir, BRONZE_TABLE), f"{root}/silver", f"{root}/_checkpoints/silver", DRAIN))
    return stored(spark, f"{root}/silver", SILVER)


def rebuild_silver(spark: SparkSession, bronze_path: str, root: str) -> DataFrame:
    """Rebuild silver from bronze into a new location with a new restart point.

    Bronze is only read; the topic is not touched.
    """
    silver_path, checkpoint = f"{root}/silver", f"{root}/_checkpoints/silver"
    run_until_done(start_dated_silver(spark, bronze_path, silver_path, checkpoint, DRAIN))
    return stored(spark, silver_path, SILVER)


def silver_fresh_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rebuilt from the stored bronze table with fresh output and restart point."""
    return rebuild_silver(spark, _table_file(data_dir, BRONZE_TABLE), run_folder(spark, "silver-rebuild"))


def replay_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver streamed back out as keyless JSON messages into a message folder."""
    root = run_folder(spark, "replay-sink")
    run_until_done(start_replay(spark, _table_file(data_dir, SILVER_TABLE), f"{root}/messages", f"{root}/_checkpoint", DRAIN))
    return read_table(spark, f"{root}/messages").select("key", "value")


def ride_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table of each ride's latest state, kept from the stream of silver events."""
    root = run_folder(spark, "ride-state")
    events = read_table_stream(spark, _table_file(data_dir, SILVER_TABLE), SILVER)
    run_until_done(live_tables.start_ride_states(events, f"{root}/rides", f"{root}/_checkpoint", DRAIN))
    return live_tables.read_live_table(spark, f"{root}/rides")


def live_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand, outcomes and active drivers per quarter hour, kept from the stream of silver events."""
    root = run_folder(spark, "live-demand")
    events = read_table_stream(spark, _table_file(data_dir, SILVER_TABLE), SILVER)
    run_until_done(live_tables.start_live_demand(events, f"{root}/windows", f"{root}/_checkpoint", DRAIN))
    return live_tables.read_live_table(spark, f"{root}/windows")


# DuckDB statements of the streamed results over the input views.
TOPIC_READ_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM ride_messages'
BRONZE_FOLLOW_SQL = "SELECT * FROM ride_bronze"
