"""Adding newly sent payload fields to a silver table in service.

Pause the silver stream, call ``add_payload_columns``, and start the stream
again from its restart point with the same ``more_fields``.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.operators.ingest import dated_events
from tripline.schemas import BRONZE, SILVER
from tripline.sources.replacement import finish_replacements, read_dated, replace_dates
from tripline.sources.sinks import DATE_PARTS


def silver_schema(more_fields: Sequence[str]) -> T.StructType:
    """The silver columns, followed by further payload fields as text."""
    return T.StructType(SILVER.fields + [T.StructField(name, T.StringType()) for name in more_fields])


def add_payload_columns(spark: SparkSession, bronze_path: str, silver_path: str, work: str, more_fields: Sequence[str]) -> None:
    """Fill new text columns of stored silver rows from the messages that the rows came from.

    A row's message is one that agrees with it in every silver column; if
    several do, all new values come from one of them.  Rows that have a new
    value already keep theirs.  Only dates in which a row gains a value are
    rewritten.  The files of other dates lack the new columns; readers that
    declare ``silver_schema`` see nulls there.  Bronze is only read.
    """
    more_fields = list(more_fields)
    schema = silver_schema(more_fields)
    finish_replacements(spark, silver_path, work, schema)
    silver = read_dated(spark, silver_path, schema)
    sent = dated_events(spark.read.schema(BRONZE).parquet(bronze_path), more_fields)
    sent = sent.where(F.coalesce(*more_fields).isNotNull()).groupBy(*[F.col(c).alias(f"sent_{c}") for c in SILVER.names]).agg(
        F.max(F.struct(*more_fields)).alias("sent"))
    same = functools.reduce(operator.and_, [F.col(c).eqNullSafe(F.col(f"sent_{c}")) for c in SILVER.names])
    gains = F.coalesce(*more_fields).isNull() & F.col("sent").isNotNull()
    filled = silver.join(sent, same, "left").withColumn("gains", gains)
    due = filled.where("gains").select(*DATE_PARTS).distinct()
    if not due.isEmpty():
        values = [F.when(F.col("gains"), F.col("sent")[c]).otherwise(F.col(c)).alias(c) for c in more_fields]
        replace_dates(filled.join(due, list(DATE_PARTS), "left_semi").select(*SILVER.names, *values), silver_path, work)
