"""The two ingest streams and the replay stream.

Each stream has its own restart point (checkpoint), so silver can be rebuilt
from bronze without touching bronze or the topic.  Locations and triggers are
parameters; ``{"availableNow": True}`` drains what is there and stops, which
is how scheduled runs and tests drive the streams.

``start_dated_silver`` deduplicates against the stored table and needs no state.
``start_silver`` deduplicates on (ride_id, timestamp) with unbounded state
by default: any late event is accepted and appended to its own event-date
partition, and a key seen before a restart is never written again.  With
``watermark`` the state is bounded instead and older events are dropped; use
a fresh checkpoint when switching between the two.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline.operators.encode import encode_events
from tripline.operators.ingest import DEDUP_KEY, clean_events, dated_events, land_raw
from tripline.schemas import BRONZE, SILVER
from tripline.sources.sinks import DATE_PARTS, append_stream
from tripline.sources.tables import path_exists, read_table, read_table_stream
from tripline.streaming.dated_appends import start_dated_appends
from tripline.sources.topic import landed_positions, lost_offsets, read_topic, read_topic_batch

DRAIN = {"availableNow": True}

# Deduplication state outgrows memory, so it is kept on disk.  Counting its rows would look up each new key once more.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


# A file that is gone before it was read was merged into a new one, which the stream is sent too.
REWRITTEN = {"ignoreMissingFiles": "true"}


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core: every micro-batch of a stateful stream runs as one wave."""
    return max(1, int(spark.sparkContext.defaultParallelism))


@contextmanager
def query_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings while a query starts; the query keeps them in its own session copy."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_bronze(
    spark: SparkSession,
    topic_location: str,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    servers: str | None = None,
    topic: str | None = None,
    fail_on_data_loss: bool = False,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Land the ride topic into bronze, partitioned by UTC broker date.

    Stateless: each micro-batch decodes and appends; the checkpoint's offsets
    make a restart resume exactly where the last committed batch ended.
    Messages deleted before they were read are skipped, unless
    ``fail_on_data_loss``: then the start fails and nothing is landed.
    """
    if fail_on_data_loss and not servers and path_exists(spark, bronze_path):
        positions = landed_positions(read_table(spark, bronze_path, fmt, BRONZE), f"{checkpoint}/positions")
        lost = lost_offsets(positions, read_topic_batch(spark, topic_location)).head()
        if lost:
            left = "none are left" if lost.oldest is None else f"the oldest is {lost.oldest}"
            raise RuntimeError(f"partition {lost.partition} of {lost.topic} may have lost messages after offset {lost.landed}: {left}")
    source = read_topic(spark, topic_location, topic=topic, servers=servers, fail_on_data_loss=fail_on_data_loss)
    return append_stream(land_raw(source), bronze_path, checkpoint, DATE_PARTS, fmt, trigger, None)


def start_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Follow bronze and append parsed, validated, deduplicated events to silver.

    Bronze is read with its declared schema; silver is partitioned by the
    UTC event date, so a late event lands in the partition of its own day.
    ``max_files_per_trigger`` bounds each micro-batch (and so the state
    growth and the watermark step per batch).  ``state_partitions`` fixes the
    number of deduplication state partitions on the first run (a restart
    keeps the count stored in its checkpoint); by default it is one per core.

    A day of bronze lies in few files, so payloads are dealt out before they
    are parsed: that takes most of the time and keeps all cores busy.
    """
    bronze = read_table_stream(spark, bronze_path, BRONZE, fmt=fmt, max_files_per_trigger=max_files_per_trigger, options=REWRITTEN)
    dealt = bronze.repartition(spark.sparkContext.defaultParallelism, "topic", "partition", "offset")
    cleaned = clean_events(dealt, watermark=watermark)
    partitions = state_partitions or default_state_partitions(spark)
    with query_settings(spark, {"spark.sql.shuffle.partitions": str(partitions), **STATE_STORE}):
        return append_stream(cleaned, silver_path, checkpoint, DATE_PARTS, fmt, trigger, None)


def start_dated_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    more_fields: Sequence[str] = (),
) -> StreamingQuery:
    """Follow bronze like ``start_silver``, but without deduplication state.

    Events are compared with the stored partition of their own date, so the
    stream keeps nothing however long it runs, and events of any age are
    still accepted.  Readers may see part of a batch while it is being added;
    a table written by ``start_silver`` shows whole batches only.
    ``more_fields`` names further payload keys to store as text; for a table
    in service, see ``plans.payload_columns``.
    """
    bronze = read_table_stream(spark, bronze_path, BRONZE, max_files_per_trigger=max_files_per_trigger, options=REWRITTEN)
    return start_dated_appends(dated_events(bronze, more_fields), silver_path, checkpoint, DEDUP_KEY, trigger)


def start_replay(
    spark: SparkSession,
    silver_path: str,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    servers: str | None = None,
    topic: str | None = None,
) -> StreamingQuery:
    """Stream silver events back out as keyless JSON messages, to a topic or a message folder."""
    events = read_table_stream(spark, silver_path, SILVER)
    messages = encode_events(events)
    if servers:
        writer = (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic or sink)
            .option("checkpointLocation", checkpoint)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()
    return append_stream(messages, sink, checkpoint, (), "parquet", trigger, None)


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a draining query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def run_bronze(
    spark: SparkSession,
    topic_location: str,
    bronze_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    **source_options,
) -> StreamingQuery:
    """Start the bronze stream; with a draining trigger, wait until it has landed everything."""
    query = start_bronze(spark, topic_location, bronze_path, checkpoint, trigger, **source_options)
    if trigger and (trigger.get("availableNow") or trigger.get("once")):
        run_until_done(query)
    return query


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str | None = None,
    **silver_options,
) -> StreamingQuery:
    """Start the silver stream; with a draining trigger, wait until it has cleaned everything."""
    query = start_silver(spark, bronze_path, silver_path, checkpoint, trigger, watermark, **silver_options)
    if trigger and (trigger.get("availableNow") or trigger.get("once")):
        run_until_done(query)
    return query
