"""Tables that a stream keeps up to date: the state of each ride, and demand by quarter hour.

Spark's streaming aggregation holds the totals of every key, without a
watermark, so that an event of any age still counts.  Each micro-batch merges
the rows it changed into the stored table, which has one row per key.  The
table is kept in shares, and only those with changed rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.schemas import CANCELLED, COMPLETED
from tripline.sources.tables import drop_folder, path_exists
from tripline.streaming.pipeline import STATE_STORE, default_state_partitions, query_settings

WINDOW_SECONDS = 15 * 60

#: Shares of the table of rides. A batch rewrites up to all of them, so large tables want longer batches, not more shares.
RIDE_SHARES = 32


def replace_shares(rows: DataFrame, path: str) -> None:
    """Write all rows of some shares in place of the stored ones."""
    rows.hint("rebalance", "share").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("share").parquet(path)


def merge_rows(changed: DataFrame, path: str, key: Sequence[str], batch: int) -> list:
    """Put changed rows into a stored table in place of those with their keys, and return the shares they are in.

    changed: one row per key, with the column share, which follows from the
    key.  The new shares are first written in full beside the table.  If that
    batch comes again, because its first attempt stopped while they replaced
    the old ones, they are taken from there.
    """
    spark, copy = changed.sparkSession, f"{path}-merging/batch-{batch}"
    made_here = not path_exists(spark, f"{copy}/_SUCCESS")
    if made_here:
        changed.write.mode("overwrite").parquet(f"{copy}-changed")  # the totals are read several times from here
        changed = spark.read.schema(changed.schema).parquet(f"{copy}-changed")
        touched = [r.share for r in changed.select("share").distinct().collect()]
        stored = spark.read.schema(changed.schema).parquet(path).where(F.col("share").isin(touched))
        same = [changed[k].eqNullSafe(stored[k]) for k in (*key, "share")]
        stored.join(changed, same, "left_anti").unionByName(changed).write.mode("overwrite").parquet(copy)
    merged = spark.read.schema(changed.schema).parquet(copy)
    shares = [r.share for r in merged.select("share").distinct().collect()]
    if shares:
        replace_shares(merged, path)
    if made_here:
        drop_folder(spark, copy)
        drop_folder(spark, f"{copy}-changed")
    return shares


def start_live_table(rows: DataFrame, path: str, checkpoint: str, key: Sequence[str], share: Column, trigger: dict | None = None,
                     state_partitions: int | None = None, then: Callable[[list], None] | None = None) -> StreamingQuery:
    """Follow a streaming aggregation and merge its changed rows into a stored table after each micro-batch.

    ``then`` is called with the shares that changed, to bring further tables up to date.
    """
    rows = rows.withColumn("share", share)
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("append").partitionBy("share").parquet(path)

    def store(changed: DataFrame, batch: int) -> None:
        shares = merge_rows(changed, path, key, batch)
        if then and shares:
            then(shares)

    partitions = str(state_partitions or default_state_partitions(spark))
    with query_settings(spark, {"spark.sql.shuffle.partitions": partitions, **STATE_STORE}):
        writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store)
        return (writer.trigger(**trigger) if trigger else writer).start()


def start_ride_states(silver: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest state of each ride in the table at ``path``."""
    return start_live_table(ride_states(silver), path, checkpoint, ["ride_id"], F.pmod(F.xxhash64("ride_id"), F.lit(RIDE_SHARES)).cast("int"), trigger)


def start_live_demand(silver: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep demand per quarter hour in the table at ``path``, and what each driver adds to it in another beside it.

    Shares are days since 1970, so a batch rewrites the days it has events of.
    """
    day = F.floor(F.unix_seconds("window_start") / 86_400).cast("int")
    by_driver, spark = driver_windows(silver), silver.sparkSession
    drivers = by_driver.withColumn("share", day).schema

    def update_windows(days: list) -> None:
        stored = spark.read.schema(drivers).parquet(f"{path}-drivers").where(F.col("share").isin(days))
        replace_shares(demand_windows(stored).withColumn("share", day), path)

    return start_live_table(by_driver, f"{path}-drivers", checkpoint, ["window_start", "driver_id"], day, trigger, then=update_windows)


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table without the column it is divided by."""
    return spark.read.parquet(path).drop("share")


def ride_states(silver: DataFrame) -> DataFrame:
    """Per ride: its latest status, driver, passenger and fare, its time span, and whether it is still open.

    Works on a stream or a batch, in any order.  A missing value never
    replaces a known one.  Events with the empty ride id belong to no ride.
    """
    def latest(column: str):
        return F.max(F.when(F.col(column).isNotNull(), F.struct("timestamp", column)))[column].alias(column)

    return silver.where(F.col("ride_id") != "").groupBy("ride_id").agg(
        *[latest(c) for c in ("status", "driver_id", "passenger_id", "fare")],
        F.min("timestamp").alias("first_event_at"), F.max("timestamp").alias("last_event_at"), F.count(F.lit(1)).alias("event_count"),
        (F.count_if(F.col("status").isin(COMPLETED, CANCELLED)) == 0).alias("is_open"))


def driver_windows(silver: DataFrame) -> DataFrame:
    """Events, requests, completions and cancellations of each driver (null: no driver) in each quarter hour."""
    start = F.floor(F.unix_seconds("timestamp") / F.lit(WINDOW_SECONDS)) * WINDOW_SECONDS
    return silver.groupBy(F.timestamp_seconds(start).alias("window_start"), "driver_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        *[F.count_if(F.col("status") == s).alias(f"{s}_count") for s in ("requested", COMPLETED, CANCELLED)])


def demand_windows(by_driver: DataFrame) -> DataFrame:
    """Totals of all drivers in each quarter hour, and how many drivers were active."""
    return by_driver.groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("event_count", "requested_count", "completed_count", "cancelled_count")],
        F.count("driver_id").alias("driver_count"))
