"""The ride topic as a source: Kafka when brokers are given, else a folder of envelope files.

Both forms deliver the Kafka source schema (key, value, topic, partition,
offset, timestamp, timestampType), so everything downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.schemas import ENVELOPE
from tripline.session import run_folder
from tripline.sources.tables import path_exists, read_table_stream, subfolders

_ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    servers: str | None = None,
    starting: str = "earliest",
    fail_on_data_loss: bool = False,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the ride topic from its oldest offset, as a stream.

    With ``servers`` the Kafka source subscribes to ``topic``; missing offsets
    are skipped unless ``fail_on_data_loss``.  Without it, ``location`` is a
    folder (or one file) of Parquet messages in the envelope schema, every
    existing file being read first, the way a replay starts at ``earliest``.
    Files that vanish before they are read are skipped likewise.
    """
    if servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic or location)
            .option("startingOffsets", starting)
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*_ENVELOPE_COLUMNS)
    df = read_table_stream(spark, location, ENVELOPE, max_files_per_trigger=max_per_trigger,
                           options={"ignoreMissingFiles": str(not fail_on_data_loss).lower()})
    return df.select(*_ENVELOPE_COLUMNS)


def landed_positions(landed: DataFrame, store: str) -> DataFrame:
    """The newest landed offset of each topic partition (topic, partition, landed), kept in a folder from call to call.

    Only files of the landed table that came since the last call are read.
    """
    spark, columns = landed.sparkSession, "topic string, partition int, landed long, modified timestamp"
    earlier = [run for run in subfolders(spark, store) if path_exists(spark, f"{run}/_SUCCESS")]
    known = spark.read.schema(columns).parquet(*earlier) if earlier else spark.createDataFrame([], columns)
    modified = F.col("_metadata.file_modification_time")
    last = known.agg(F.max("modified")).first()[0]
    new = landed.where(modified >= F.lit(last)) if last else landed
    new = new.groupBy("topic", "partition").agg(F.max("offset").alias("landed"), F.max(modified).alias("modified"))
    run = run_folder(spark, "positions", store)
    new.write.parquet(run)
    return known.union(spark.read.schema(columns).parquet(run)).groupBy("topic", "partition").agg(F.max("landed").alias("landed"))


def lost_offsets(positions: DataFrame, available: DataFrame) -> DataFrame:
    """Topic partitions whose oldest available message is not the next one after the newest landed, or older.

    What lay between was deleted before it was read.  A partition without any
    message counts too, as unread ones may have been deleted with the others.
    Columns: topic, partition, landed (offset), oldest (offset, or null).
    """
    oldest = available.groupBy("topic", "partition").agg(F.min("offset").alias("oldest"))
    return positions.join(oldest, ["topic", "partition"], "left").where(F.col("oldest").isNull() | (F.col("oldest") > F.col("landed") + 1))


def read_topic_batch(
    spark: SparkSession,
    location: str,
    topic: str | None = None,
    servers: str | None = None,
    fail_on_data_loss: bool = False,
) -> DataFrame:
    """Everything on the topic now, as a batch DataFrame (same envelope schema)."""
    if servers:
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic or location)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .option("failOnDataLoss", str(fail_on_data_loss).lower())
            .load()
            .select(*_ENVELOPE_COLUMNS)
        )
    return spark.read.schema(ENVELOPE).parquet(location).select(*_ENVELOPE_COLUMNS)
