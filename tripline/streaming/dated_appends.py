"""Appends that compare each micro-batch with what is stored for its own dates, and so need no stream state.

A key has one date, so a copy of a stored row can only lie in the partition of
that date.  Each batch is compared with the keys of the dates it touches:
mostly today's, and those of the events that came late.  Nothing else is read
and nothing is remembered between batches, however long the history.  The
comparison also makes a repeated batch harmless: rows that its first attempt
stored are found, and only the others are added.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripline.sources.sinks import DATE_PARTS, write_partitioned


def append_new(rows: DataFrame, path: str, key: Sequence[str], dates: Sequence[str] = DATE_PARTS) -> None:
    """Add the rows whose key isn't stored yet, one of each key, to an existing table, in few files per date.

    The date columns must follow from the key.  Null keys equal each other.
    """
    rows = rows.dropDuplicates(list(key)).persist()
    try:
        touched = rows.select(*dates).distinct().collect()  # one row per date
        if not touched:
            return
        here = functools.reduce(operator.or_, [functools.reduce(operator.and_, [F.col(d).eqNullSafe(day[d]) for d in dates]) for day in touched])
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path).where(here).select(*[F.col(k).alias(f"stored_{k}") for k in key])
        same = functools.reduce(operator.and_, [F.col(k).eqNullSafe(F.col(f"stored_{k}")) for k in key])
        write_partitioned(rows.join(stored, same, "left_anti"), path, dates)
    finally:
        rows.unpersist()


def start_dated_appends(rows: DataFrame, path: str, checkpoint: str, key: Sequence[str], trigger: dict | None = None,
                        dates: Sequence[str] = DATE_PARTS) -> StreamingQuery:
    """Follow a stream and store its new keys, batch by batch; a table that isn't there is made first."""
    write_partitioned(rows.sparkSession.createDataFrame([], rows.schema), path, dates)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: append_new(batch, path, key, dates))
    return (writer.trigger(**trigger) if trigger else writer).start()
