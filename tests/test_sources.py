"""Sources and sinks: stream locations, partitioned scans, full replacement."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ride_rows import rows_of
from tripline.plans import tables
from tripline.schemas import ENVELOPE, SILVER
from tripline.session import run_folder
from tripline.sources.sinks import materialize, partition_row_counts, write_partitioned
from tripline.sources.tables import read_partitioned, stream_location
from tripline.sources.topic import read_topic_batch


def test_a_single_file_streams_through_its_folder(spark, sf001):
    folder, name = stream_location(spark, f"{sf001}/ride_messages.parquet")
    assert name == "ride_messages.parquet" and folder.endswith("sf0.01")
    assert stream_location(spark, sf001) == (sf001, None)


def test_topic_batch_read_keeps_the_envelope(spark, sf001):
    df = read_topic_batch(spark, f"{sf001}/ride_messages.parquet")
    assert df.schema == ENVELOPE
    assert df.count() == tables.messages(spark, sf001).count()


def test_partitioned_scan_recovers_typed_parts(spark, sf001):
    path = f"{run_folder(spark, 'test-partitioned')}/silver"
    silver = tables.silver(spark, sf001)
    write_partitioned(silver, path)
    schema = T.StructType([f for f in SILVER.fields if f.name not in ("year", "month", "day")]
                          + [T.StructField(c, T.LongType()) for c in ("year", "month", "day")])
    back = read_partitioned(spark, path, schema)
    assert [f.dataType for f in back.schema.fields[-3:]] == [T.LongType()] * 3
    assert back.count() == silver.count()
    counts = partition_row_counts(spark, path)
    assert counts.agg(F.sum("row_count")).collect()[0][0] == silver.count()
    assert counts.count() == silver.select("year", "month", "day").distinct().count()


def test_materialize_replaces_in_full(spark, sf001):
    path = f"{run_folder(spark, 'test-materialize')}/t"
    silver = tables.silver(spark, sf001)
    materialize(silver, path)
    materialize(silver.limit(10), path)
    assert spark.read.parquet(path).count() == 10
    materialize(silver, path)
    assert rows_of(spark.read.parquet(path)) == rows_of(silver)
