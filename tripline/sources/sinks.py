"""Writers: checkpointed stream appends, full table replacement, partitioned batch writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

DATE_PARTS = ("year", "month", "day")


def _spread(df: DataFrame, partition_by: Sequence[str], spread_key: Sequence[str] | None, files_per_partition: int | None) -> DataFrame:
    """Arrange rows so each output partition gets few files of a useful size.

    By default this is a ``rebalance`` on the partition columns: one shuffle
    after which adaptive execution splits partitions above the advisory size
    (a hot date is written by several tasks) and merges small ones (no flood
    of tiny files).  With ``files_per_partition`` rows are instead clustered
    by partition plus a deterministic hash salt of ``spread_key``, for a fixed
    file count per date.
    """
    if not partition_by:
        return df
    if spread_key and files_per_partition:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in spread_key]), F.lit(files_per_partition))
        return df.repartition(*[F.col(c) for c in partition_by], salt)
    return df.hint("rebalance", *partition_by)


MAX_RECORDS_PER_FILE = 5_000_000


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = DATE_PARTS,
    mode: str = "append",
    fmt: str = "parquet",
    spread_key: Sequence[str] | None = None,
    files_per_partition: int | None = None,
) -> None:
    """Batch write partitioned by date parts (``append`` or ``overwrite``)."""
    out = _spread(df, partition_by, spread_key, files_per_partition)
    (out.write.format(fmt).mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_by).save(path))


def materialize(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Replace a table in full: an overwrite, never an append.

    A Parquet overwrite is not atomic (readers during the write may see a
    partial table); Delta makes it so with ``fmt="delta"``.
    """
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: Sequence[str] = DATE_PARTS,
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
    files_per_partition: int = 4,
) -> StreamingQuery:
    """Start a checkpointed append of a stream into a table.

    Rows are dealt out by partition before they are written, so a micro-batch
    adds at most ``files_per_partition`` files to each, every one written by
    a task of its own.

    The checkpoint records offsets (and any deduplication state), so a
    restarted query resumes where the last committed batch ended, with no
    row lost or doubled.  ``trigger`` is passed to ``DataStreamWriter.trigger``,
    e.g. ``{"availableNow": True}`` or ``{"processingTime": "30 seconds"}``.
    """
    if partition_by:
        others = [F.col(c) for c in df.columns if c not in partition_by]
        share = F.pmod(F.xxhash64(*others), F.lit(files_per_partition))
        tasks = max(files_per_partition, df.sparkSession.sparkContext.defaultParallelism)
        df = df.repartitionById(tasks, F.pmod(F.xxhash64(*partition_by) + share, F.lit(tasks)).cast("int"))
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def partition_row_counts(spark: SparkSession, path: str, partition_by: Sequence[str] = DATE_PARTS) -> DataFrame:
    """Rows per partition directory of a stored table, read back from storage.

    Only the partition values are scanned; Parquet answers the counts from
    file footers.
    """
    df = spark.read.schema(", ".join(f"{c} int" for c in partition_by)).parquet(path)
    return (
        df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("row_count"))
        .select(*[F.col(c).cast("int").alias(c) for c in partition_by], "row_count")
    )
