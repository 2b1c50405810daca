"""Ingest jobs in batch: landing, parsing, cleaning, their audits, and whole-chain runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.dates import utc_date_parts
from tripline.operators import audit, encode, ingest, marts
from tripline.plans import gold_jobs, tables
from tripline.schemas import BRONZE, GOLD_TABLES, SILVER
from tripline.session import run_folder
from tripline.sources.sinks import materialize, partition_row_counts, write_partitioned
from tripline.sources.topic import read_topic_batch

_BRONZE_COLUMNS = [f.name for f in BRONZE.fields]
_SILVER_COLUMNS = [f.name for f in SILVER.fields]


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic messages landed raw: payload text, lineage and UTC broker date; no row dropped."""
    return ingest.land_raw(tables.messages(spark, data_dir))


def parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze payload parsed into typed fields, both drop-off spellings kept."""
    return ingest.parse_payload(tables.bronze(spark, data_dir))


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row as a flat ride event, drop-off point recovered from either spelling."""
    return ingest.parse_events(tables.bronze(spark, data_dir))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze events that carry a ride id, a status and an event time (repeats kept)."""
    return ingest.require_fields(flat_events(spark, data_dir))


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that cannot become events, with a reason, written to a quarantine table."""
    path = f"{run_folder(spark, 'quarantine')}/rejected_messages"
    materialize(ingest.rejected_messages(tables.bronze(spark, data_dir)), path)
    return spark.read.parquet(path)


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected bronze rows per landing date and reason."""
    return audit.rejection_summary(tables.bronze(spark, data_dir))


def clean_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning step in batch: bronze to typed, validated, deduplicated silver events."""
    return ingest.clean_events(tables.bronze(spark, data_dir))


def dedup_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid topic events reduced to one row per (ride_id, timestamp), without date parts."""
    landed = ingest.land_raw(tables.messages(spark, data_dir))
    return ingest.dedup_events(ingest.require_fields(ingest.parse_events(landed, keep=())))


def event_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC event date parts of each stored silver event, recomputed from its time."""
    silver = tables.silver(spark, data_dir)
    parts = utc_date_parts("timestamp")
    return silver.select("ride_id", "timestamp", *[parts[c].alias(c) for c in ("year", "month", "day")])


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row accounted for as rejected, duplicate or kept."""
    return audit.ingest_reconciliation(tables.bronze(spark, data_dir))


def topic_cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cancellation rate straight from topic messages: land, clean, aggregate."""
    silver = ingest.clean_events(ingest.land_raw(tables.messages(spark, data_dir)))
    return marts.daily_cancellation_rate(silver)


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets missing inside topic partitions."""
    return audit.offset_gaps(tables.messages(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that reached the topic more than once."""
    return audit.duplicate_report(tables.messages(spark, data_dir))


def late_arrival_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated topic events by event date and first landing date."""
    return audit.late_arrival_matrix(tables.messages(spark, data_dir))


def encoded_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver events encoded as keyless JSON messages."""
    return encode.encode_events(tables.silver(spark, data_dir))


def as_topic_messages(encoded: DataFrame, topic: str) -> DataFrame:
    """Give encoded messages a topic envelope for a folder-backed topic.

    Each Spark partition becomes a topic partition with offsets counting up
    from 0, and the broker time is the write time.
    """
    pid = F.spark_partition_id()
    return encoded.select(
        "key", "value", F.lit(topic).alias("topic"), pid.alias("partition"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def backfill_replay(spark: SparkSession, data_dir: str, topic: str = "trips.replay") -> DataFrame:
    """Replay stored silver as topic messages into a folder, then land and clean them again.

    The rebuilt silver equals the source: every field survives the JSON
    round trip, microseconds and NaN included.
    """
    folder = f"{run_folder(spark, 'replay')}/messages"
    as_topic_messages(encode.encode_events(tables.silver(spark, data_dir)), topic).write.mode("error").parquet(folder)
    return ingest.clean_events(ingest.land_raw(read_topic_batch(spark, folder)))


def silver_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze, store it partitioned by event date, and count rows per partition."""
    path = f"{run_folder(spark, 'silver')}/silver"
    write_partitioned(ingest.clean_events(tables.bronze(spark, data_dir)), path, spread_key=("ride_id", "timestamp"))
    return partition_row_counts(spark, path)


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land topic messages partitioned by broker date and count rows per partition."""
    path = f"{run_folder(spark, 'bronze')}/bronze"
    write_partitioned(ingest.land_raw(tables.messages(spark, data_dir)), path, spread_key=("partition", "offset"))
    return partition_row_counts(spark, path)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain in batch: topic to bronze, silver and gold, with every table's row count."""
    root = run_folder(spark, "lakehouse")
    bronze_path, silver_path = f"{root}/bronze", f"{root}/silver"
    write_partitioned(ingest.land_raw(tables.messages(spark, data_dir)), bronze_path, spread_key=("partition", "offset"))
    bronze = spark.read.schema(BRONZE).parquet(bronze_path).select(*_BRONZE_COLUMNS)
    write_partitioned(ingest.clean_events(bronze), silver_path, spread_key=("ride_id", "timestamp"))
    silver = spark.read.schema(SILVER).parquet(silver_path).select(*_SILVER_COLUMNS)
    gold = tables.store_gold(silver, f"{root}/gold")
    return tables.row_counts({"bronze": bronze, "silver": silver, **{n: gold[n] for n in GOLD_TABLES}})


# DuckDB statement of ``event_date_parts`` over a view ``ride_silver``.
EVENT_DATE_PARTS_SQL = """
SELECT ride_id, "timestamp",
       CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day
FROM ride_silver
"""

# DuckDB statements of the ingest queries over views ``ride_bronze``,
# ``ride_messages`` and ``ride_silver``, built on the payload rules of
# ``ingest.payload_fields_sql``.  Message bytes that are not UTF-8 become a
# null payload there; every such message in the stored topic is malformed
# JSON as well, so it is rejected either way.

_BRONZE_KEEP = 'topic, "partition", "offset"'
_MESSAGE_TEXT = "TRY(decode(value))"
_EVENT_COLUMNS_SQL = 'ride_id, status, "timestamp", driver_id, passenger_id, origin_lat, origin_lon, dest_lat, dest_lon, fare, rating'
_UTC_PARTS_SQL = (
    "CAST(year(timezone('UTC', \"timestamp\")) AS INTEGER) AS year, "
    "CAST(month(timezone('UTC', \"timestamp\")) AS INTEGER) AS month, "
    "CAST(day(timezone('UTC', \"timestamp\")) AS INTEGER) AS day"
)
_VALID_SQL = 'ride_id IS NOT NULL AND status IS NOT NULL AND "timestamp" IS NOT NULL'
_REASON_SQL = (
    "CASE WHEN ride_id IS NULL THEN 'missing_ride_id' WHEN status IS NULL THEN 'missing_status' "
    "WHEN \"timestamp\" IS NULL THEN 'missing_timestamp' END"
)

PARSED_PAYLOADS_SQL = ingest.payload_fields_sql("ride_bronze", "payload", _BRONZE_KEEP)
FLAT_EVENTS_SQL = ingest.flat_events_sql("ride_bronze", "payload", _BRONZE_KEEP)
VALID_EVENTS_SQL = f"SELECT * FROM ({FLAT_EVENTS_SQL}) WHERE {_VALID_SQL}"

REJECTED_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset", broker_time AS "timestamp", payload, reason FROM (
  SELECT *, {_REASON_SQL} AS reason
  FROM ({ingest.flat_events_sql("ride_bronze", "payload", 'topic, "partition", "offset", "timestamp" AS broker_time, payload')})
) WHERE reason IS NOT NULL
"""

REJECTION_SUMMARY_SQL = f"""
SELECT year, month, day, reason, count(*) AS rejected_count FROM (
  SELECT *, {_REASON_SQL} AS reason FROM ({ingest.flat_events_sql("ride_bronze", "payload", "year, month, day")})
) WHERE reason IS NOT NULL GROUP BY year, month, day, reason
"""

CLEAN_EVENTS_SQL = f"""
SELECT {_EVENT_COLUMNS_SQL}, {_UTC_PARTS_SQL}
FROM (SELECT DISTINCT {_EVENT_COLUMNS_SQL} FROM ({VALID_EVENTS_SQL}))
"""

_TOPIC_VALID_SQL = (
    f"SELECT * FROM ({ingest.flat_events_sql('ride_messages', _MESSAGE_TEXT, 'timestamp AS broker_time')}) "
    f"WHERE {_VALID_SQL}"
)

DEDUP_TOPIC_EVENTS_SQL = f"SELECT DISTINCT {_EVENT_COLUMNS_SQL} FROM ({_TOPIC_VALID_SQL})"

TOPIC_SILVER_SQL = f"SELECT {_EVENT_COLUMNS_SQL}, {_UTC_PARTS_SQL} FROM ({DEDUP_TOPIC_EVENTS_SQL})"

TOPIC_CANCELLATION_RATE_SQL = f"WITH ride_silver AS ({TOPIC_SILVER_SQL})\n{marts.DAILY_CANCELLATION_RATE_SQL}"

INGEST_RECONCILIATION_SQL = f"""
WITH f AS ({FLAT_EVENTS_SQL})
SELECT count(*) AS bronze_rows,
       count(*) FILTER (WHERE NOT ({_VALID_SQL})) AS rejected_rows,
       count(*) FILTER (WHERE {_VALID_SQL}) - (SELECT count(*) FROM (SELECT DISTINCT ride_id, "timestamp" FROM f WHERE {_VALID_SQL})) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT DISTINCT ride_id, "timestamp" FROM f WHERE {_VALID_SQL})) AS silver_rows
FROM f
"""

DUPLICATE_REPORT_SQL = f"""
SELECT ride_id, "timestamp", count(*) AS copies, min(broker_time) AS first_broker_time,
       max(broker_time) AS last_broker_time,
       count(DISTINCT (status, driver_id, passenger_id, origin_lat, origin_lon, dest_lat, dest_lon, fare, rating)) > 1 AS differing
FROM ({_TOPIC_VALID_SQL}) GROUP BY ride_id, "timestamp" HAVING count(*) > 1
"""

LATE_ARRIVAL_MATRIX_SQL = f"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       CAST(timezone('UTC', first_broker_time) AS DATE) AS landed_date, count(*) AS event_count
FROM (SELECT ride_id, "timestamp", min(broker_time) AS first_broker_time FROM ({_TOPIC_VALID_SQL}) GROUP BY 1, 2)
GROUP BY 1, 2
"""

SILVER_PARTITION_COUNTS_SQL = f"SELECT year, month, day, count(*) AS row_count FROM ({CLEAN_EVENTS_SQL}) GROUP BY 1, 2, 3"

TOPIC_SILVER_PARTITION_COUNTS_SQL = f"SELECT year, month, day, count(*) AS row_count FROM ({TOPIC_SILVER_SQL}) GROUP BY 1, 2, 3"

BRONZE_PARTITION_COUNTS_SQL = """
SELECT CAST(year(timezone('UTC', "timestamp")) AS INTEGER) AS year,
       CAST(month(timezone('UTC', "timestamp")) AS INTEGER) AS month,
       CAST(day(timezone('UTC', "timestamp")) AS INTEGER) AS day, count(*) AS row_count
FROM ride_messages GROUP BY 1, 2, 3
"""

BACKFILL_REPLAY_SQL = "SELECT * FROM ride_silver"

END_TO_END_REFRESH_SQL = f"""
WITH ride_silver AS ({TOPIC_SILVER_SQL})
SELECT 'bronze' AS table_name, (SELECT count(*) FROM ride_messages) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM ride_silver)
UNION ALL SELECT * FROM ({gold_jobs.gold_row_counts_sql()})
"""
