"""Erasing passengers' ids from stored bronze and silver for data protection, while their rides still count."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.ingest import parse_events, payload_texts, require_fields
from tripline.schemas import BRONZE, SILVER
from tripline.session import run_folder
from tripline.sources.replacement import finish_replacements, read_dated, replace_dates
from tripline.sources.sinks import DATE_PARTS
from tripline.sources.tables import drop_folder

_SPACE = re.compile(r"[ \t\r\n]*")


def inactive_passengers(events: DataFrame, since: dt.datetime) -> DataFrame:
    """Ids of passengers without an event at or after an instant (column passenger_id); the empty id is none."""
    latest = events.where(F.col("passenger_id") != "").groupBy("passenger_id").agg(F.max("timestamp").alias("latest"))
    return latest.where(F.col("latest") < F.lit(since)).select("passenger_id")


def without_value(payload: str, key: str) -> str:
    """A JSON object with null as the value of a top-level key, each time it occurs; all other text stays as it is."""
    decoder, kept, copied = json.JSONDecoder(strict=False), [], 0
    at = _SPACE.match(payload, payload.index("{") + 1).end()
    while payload[at] != "}":
        name, at = decoder.raw_decode(payload, at)
        start = _SPACE.match(payload, payload.index(":", at) + 1).end()
        _, end = decoder.raw_decode(payload, start)
        if name == key:
            kept += payload[copied:start], "null"
            copied = end
        at = _SPACE.match(payload, end).end()
        if payload[at] == ",":
            at = _SPACE.match(payload, at + 1).end()
    return "".join(kept) + payload[copied:]


@F.pandas_udf(T.StringType())
def _without_passenger(payloads: pd.Series) -> pd.Series:
    return payloads.map(lambda p: without_value(p, "passenger_id"), na_action="ignore")


def _digest(kind: str, *values: Column | str) -> Column:
    return F.sha2(F.concat_ws("\n", F.lit(kind), *values), 256)


def _texts_with_ids(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Marks of the texts (payload, mark) that contain an id anywhere: their substrings of each length of id are looked up."""
    sizes = [r["size"] for r in ids.select("size").distinct().collect()]  # at most one per length
    if not sizes:
        return texts.select("mark").limit(0)
    sized = texts.distinct().select("payload", "mark", F.explode(F.lit(sizes)).alias("size")).where(F.length("payload") >= F.col("size"))
    starts = F.sequence(F.lit(1), F.length("payload") - F.col("size") + 1)
    parts = sized.select(F.col("mark").alias("text"), F.explode(F.transform(starts, lambda at: F.col("payload").substr(at, F.col("size")))).alias("part"))
    return parts.select("text", _digest("id", "part").alias("mark")).join(ids, "mark", "left_semi").select(F.col("text").alias("mark")).distinct()


def _rewrite(table: DataFrame, marks: DataFrame, column: str, value: Column, names: list[str], path: str, work: str) -> None:
    """Give a column a new value in the rows whose mark is listed, and replace the files of their dates."""
    marked = table.join(marks.select("mark", F.lit(True).alias("hit")), "mark", "left")
    due = marked.where("hit").select(*DATE_PARTS).distinct()
    if not due.isEmpty():
        rows = marked.join(due, list(DATE_PARTS), "left_semi").withColumn(column, F.when(F.col("hit"), value).otherwise(F.col(column)))
        replace_dates(rows.select(*names), path, work)


def erase_passengers(spark: SparkSession, choose: Callable[[DataFrame], DataFrame], bronze_path: str, silver_path: str, work: str) -> None:
    """Erase passengers from both stored tables.

    ``choose`` gets the valid events in bronze, and returns the ids to erase
    (column passenger_id); the empty id is none.

    In silver their passenger_id becomes null.  In bronze the value of that
    key becomes null in their payloads, and a payload that isn't a JSON object
    but contains one of the ids becomes null.  Everything else stays, repeated
    rows included, and a second run changes nothing.

    Pause the writers of both tables meanwhile.  An interrupted run is finished
    by calling the function again, before passengers are chosen.  Bronze is
    rewritten last, so that they can be chosen from it again.  No file keeps
    the ids: ``work``, a folder on lasting storage, holds only their digests,
    until the end of the run.
    """
    finish_replacements(spark, silver_path, f"{work}/silver", SILVER)
    finish_replacements(spark, bronze_path, f"{work}/bronze", BRONZE)
    run = run_folder(spark, "erasure", work)
    ids = choose(require_fields(parse_events(read_dated(spark, bronze_path, BRONZE))))
    ids = ids.where(F.col("passenger_id") != "").select(_digest("id", "passenger_id").alias("mark"), F.length("passenger_id").alias("size"))
    ids.distinct().write.parquet(f"{run}/ids")
    ids = spark.read.schema("mark string, size int").parquet(f"{run}/ids")

    # Rows without a passenger get a mark of their own, so that a join doesn't send them all to one task.
    silver = read_dated(spark, silver_path, SILVER)
    silver = silver.withColumn("mark", F.when(F.col("passenger_id").isNotNull(), _digest("id", "passenger_id"))
                               .otherwise(_digest("row", "ride_id", F.col("timestamp").cast("string"))))
    _rewrite(silver, ids, "passenger_id", F.lit(None), SILVER.names, silver_path, f"{work}/silver")

    bronze = read_dated(spark, bronze_path, BRONZE).withColumn("sent", payload_texts("payload", ["passenger_id"]))
    bronze = bronze.withColumn("passenger", F.get("sent", F.lit(0))["passenger_id"]).withColumn("is_object", F.size("sent") == 1)
    bronze = bronze.withColumn("mark", F.when(F.col("passenger").isNotNull(), _digest("id", "passenger"))
                               .when(~F.col("is_object") & F.col("payload").isNotNull(), _digest("text", "payload"))
                               .otherwise(_digest("row", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))))
    texts = _texts_with_ids(bronze.where(~F.col("is_object") & F.col("payload").isNotNull()).select("payload", "mark"), ids)
    erased = _without_passenger(F.when(F.col("hit") & F.col("is_object"), F.col("payload")))
    _rewrite(bronze, ids.select("mark").union(texts), "payload", erased, BRONZE.names, bronze_path, f"{work}/bronze")
    drop_folder(spark, run)
