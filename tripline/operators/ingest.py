"""Landing and cleaning of ride messages: topic envelope -> bronze -> silver.

Every function is a plain ``DataFrame -> DataFrame`` transformation, so the
batch jobs and the streaming queries share one implementation.

The order of the cleaning step matters: messages are parsed, flattened and
filtered *before* deduplication, so an invalid message never claims a
(ride_id, timestamp) key that a valid one needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripline.functions.dates import utc_date_parts
from tripline.schemas import EVENT_COLUMNS, LINEAGE, PAYLOAD, PAYLOAD_JSON_OPTIONS

#: Timestamps count microseconds in 64 bits.
MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000

DEDUP_KEY = ("ride_id", "timestamp")
REQUIRED = ("ride_id", "status", "timestamp")
FLAT_COLUMNS = LINEAGE + EVENT_COLUMNS
SILVER_COLUMNS = EVENT_COLUMNS + ["year", "month", "day"]


def decode_utf8(value: str | Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def with_date_parts(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add integer ``year``, ``month`` and ``day``: the UTC calendar date of ``ts_col``.

    Bronze dates by broker time, silver by event time; both go through here.
    """
    return df.withColumns(utc_date_parts(ts_col))


def land_raw(envelope: DataFrame) -> DataFrame:
    """Bronze rows from topic messages: payload text, lineage and the UTC broker date.

    Nothing is parsed, validated or dropped; key and value bytes are gone.
    """
    landed = envelope.select(
        "topic", "partition", "offset", "timestamp", "timestampType",
        decode_utf8("value").alias("payload"),
    )
    return with_date_parts(landed, "timestamp")


def _read_json(payload: str, item: T.DataType) -> Column:
    """Array holding the one JSON object of a payload, or nothing.

    The payload is read as the only element of an array, so that text after
    the object makes it invalid instead of being passed over.  The reader also
    takes a bare INF or +Infinity for a number; outside of strings, these make
    the payload invalid.
    """
    parsed = F.from_json(F.concat(F.lit("["), _without_bare_infinity(payload), F.lit("]")), T.ArrayType(item), PAYLOAD_JSON_OPTIONS)
    return F.flatten(F.filter(F.array(parsed), lambda objects: F.size(objects) == 1))


def _holds_infinity(text: Column) -> Column:
    return text.contains("INF") | text.contains("+Infinity")


def _without_bare_infinity(payload: str) -> Column:
    """The payload's text, or null if it has INF or +Infinity outside of strings."""
    text = F.col(payload)
    outside = F.regexp_replace(text, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', '""')
    return F.when(~(_holds_infinity(text) & _holds_infinity(outside)), text)


def _read_event(payload: str, fields: T.StructType) -> Column:
    """``_read_json`` for typed fields, without the values that the reader takes beyond the rules.

    It reads the strings "INF", "+INF", "-INF" and "+Infinity" as numbers, and
    epoch seconds beyond the range of timestamps as some other date.  Hardly
    any payload has such text.  Where one does, the same call reads its fields
    as text too, and those with such a value become null.
    """
    text, valid = F.col(payload), _without_bare_infinity(payload)
    once = F.concat(F.lit('{"events":['), text, F.lit("]}"))
    twice = F.concat(F.lit('{"events":['), valid, F.lit('],"texts":['), valid, F.lit("]}"))
    unusual = _holds_infinity(text) | text.rlike(r":\s*-?\d{13}")
    both = T.StructType([
        T.StructField("events", T.ArrayType(fields)),
        T.StructField("texts", T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in PAYLOAD.fields]))),
    ])
    read = F.from_json(F.when(unusual, twice).otherwise(once), both, PAYLOAD_JSON_OPTIONS)

    def misread(field: T.StructField, text: Column) -> Column:
        if isinstance(field.dataType, T.DoubleType):
            return text.isin("INF", "+INF", "-INF", "+Infinity")
        if isinstance(field.dataType, T.TimestampType):
            return text.rlike(r"^-?\d+$") & F.coalesce(F.abs(text.try_cast("decimal(38,0)")) > F.lit(MAX_EPOCH_SECONDS), F.lit(True))
        return F.lit(False)

    def checked(both: Column) -> Column:
        event, texts = F.get(both["events"], F.lit(0)), F.get(both["texts"], F.lit(0))
        values = F.struct(*[
            F.when(~F.coalesce(misread(f, texts[f.name]), F.lit(False)), event[f.name]).alias(f.name) if f in PAYLOAD.fields else event[f.name].alias(f.name)
            for f in fields])
        return F.when(both["texts"].isNull() | event.isNull(), event).otherwise(values)

    return F.transform(F.filter(F.array(read), lambda both: F.size(both["events"]) == 1), checked)


def parse_payload(bronze: DataFrame, keep: Sequence[str] = LINEAGE, more_fields: Sequence[str] = ()) -> DataFrame:
    """Parse each JSON payload into the typed ride-event fields, permissively.

    Keys match exactly; unknown keys are ignored; a field of the wrong type
    is null on its own; a payload that is not a JSON object gives all nulls.
    Both spellings of the drop-off point are kept as separate fields.
    ``more_fields`` names further keys to read as text.

    The struct is expanded through ``inline`` rather than ``event.*``: a
    later filter on the required fields can then not be pushed below the
    parse, which would re-run ``from_json`` once per filtered field (about a
    third slower on the cleaning step).
    """
    fields = T.StructType(PAYLOAD.fields + [T.StructField(name, T.StringType()) for name in more_fields])
    return bronze.select(*keep, F.inline_outer(_read_event("payload", fields)))


def payload_texts(payload: str, keys: Sequence[str]) -> Column:
    """Array with one struct of the texts under these keys; empty unless the payload is one JSON object."""
    return F.coalesce(_read_json(payload, T.StructType([T.StructField(key, T.StringType()) for key in keys])), F.array())


def payload_types(payload: str) -> Column:
    """Map from each top-level key of a payload to the JSON type of its value; null unless it is one JSON object."""
    values = F.get(_read_json(payload, T.MapType(T.StringType(), T.VariantType())), F.lit(0))

    def json_type(_key: Column, value: Column) -> Column:
        name = F.lower(F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0))
        return (F.when(value.isNull() | (name == "void"), F.lit("null"))
                .when(name.isin("string", "boolean", "object", "array"), name).otherwise(F.lit("number")))

    return F.transform_values(values, json_type)


def flatten_events(parsed: DataFrame, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Flat ride-event rows; the drop-off point is taken from either key spelling."""
    return parsed.select(
        *keep,
        "ride_id", "status", "timestamp", "driver_id", "passenger_id", "origin_lat", "origin_lon",
        F.coalesce("dest_lat", "destination_lat").alias("dest_lat"),
        F.coalesce("dest_lon", "destination_lon").alias("dest_lon"),
        "fare", "rating",
    )


def parse_events(bronze: DataFrame, keep: Sequence[str] = LINEAGE) -> DataFrame:
    """Parse and flatten in one projection: lineage columns plus the event columns."""
    return flatten_events(parse_payload(bronze, keep), keep)


def is_valid(cols: Sequence[str] = REQUIRED) -> Column:
    """True for rows where every required column is non-null (ride id, status, event time)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_fields(events: DataFrame, cols: Sequence[str] = REQUIRED) -> DataFrame:
    """Keep rows whose required columns are all non-null.

    A plain null test, unlike ``na.drop``: empty strings, unknown statuses
    and NaN are values and pass.
    """
    return events.where(is_valid(cols))


def rejection_reason() -> Column:
    """Why a parsed row is rejected: the first required field that is missing (null if valid)."""
    return (
        F.when(F.col("ride_id").isNull(), F.lit("missing_ride_id"))
        .when(F.col("status").isNull(), F.lit("missing_status"))
        .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
    )


def dedup_events(events: DataFrame, keys: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """One row per (ride_id, timestamp).

    In a batch this is an aggregate with map-side combining (sort-based, as
    the kept columns are strings), so a key repeated many times never
    travels more than once per input partition.
    On a stream it keeps the seen keys in the state store across batches and
    restarts (unbounded, as no event is too late); see ``dedup_with_watermark``.
    """
    return events.dropDuplicates(list(keys))


def dedup_with_watermark(events: DataFrame, delay: str, keys: Sequence[str] = DEDUP_KEY) -> DataFrame:
    """Streaming deduplication with state bounded by an event-time watermark.

    The event time is part of the key, so state for keys older than the
    watermark is evicted; events later than ``delay`` are dropped.
    """
    return events.withWatermark("timestamp", delay).dropDuplicates(list(keys))


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the integer UTC year, month and day of the event time."""
    return with_date_parts(events, "timestamp")


def clean_events(bronze: DataFrame, watermark: str | None = None) -> DataFrame:
    """Bronze rows to silver events: parse, flatten, require, deduplicate, date.

    Works on a batch or a streaming DataFrame.  With ``watermark`` (streams
    only) deduplication state is bounded by that event-time delay.
    """
    valid = require_fields(parse_events(bronze, keep=()))
    unique = dedup_with_watermark(valid, watermark) if watermark else dedup_events(valid)
    return with_event_date(unique).select(*SILVER_COLUMNS)


def dated_events(bronze: DataFrame, more_fields: Sequence[str] = ()) -> DataFrame:
    """Silver events as ``clean_events`` gives them, but with all copies, for writers that drop these themselves.

    ``more_fields`` names further payload keys, which follow as text columns.
    """
    events = flatten_events(parse_payload(bronze, (), more_fields), more_fields)
    return with_event_date(require_fields(events)).select(*SILVER_COLUMNS, *more_fields)


def rejected_messages(bronze: DataFrame) -> DataFrame:
    """Bronze rows that cannot become ride events, with the reason."""
    lineage = ("topic", "partition", "offset", "broker_time", "payload")
    parsed = parse_events(bronze.withColumnRenamed("timestamp", "broker_time"), keep=lineage)
    return (
        parsed.withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", F.col("broker_time").alias("timestamp"), "payload", "reason")
    )


# DuckDB statement of the payload rules, used by the tests as an independent
# parser: ``payload_fields_sql`` turns a text expression into the typed
# fields with the same keys, types and fallbacks as ``parse_payload``.

_TS_PATTERN = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"
_STRING_FIELDS = ("ride_id", "status", "driver_id", "passenger_id")
_DOUBLE_FIELDS = ("origin_lat", "origin_lon", "dest_lat", "dest_lon", "destination_lat", "destination_lon", "fare", "rating")


def _json_string_sql(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (
        f"CASE WHEN json_type(_q, {path}) = 'VARCHAR' THEN json_extract_string(_q, {path}) "
        f"WHEN json_type(_q, {path}) IS NULL OR json_type(_q, {path}) = 'NULL' THEN NULL "
        f"ELSE CAST(json_extract(_q, {path}) AS VARCHAR) END"
    )


def _json_double_sql(key: str) -> str:
    path = f"'$.\"{key}\"'"
    return (
        f"CASE WHEN json_type(_q, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract(_q, {path}) AS DOUBLE) "
        f"WHEN json_type(_q, {path}) = 'VARCHAR' AND json_extract_string(_q, {path}) IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN CAST(json_extract_string(_q, {path}) AS DOUBLE) END"
    )


def _json_timestamp_sql() -> str:
    path = "'$.\"timestamp\"'"
    text = f"json_extract_string(_q, {path})"
    zoned = f"CASE WHEN regexp_matches({text}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {text} ELSE {text} || '+00:00' END"
    return (
        f"CASE WHEN json_type(_q, {path}) = 'VARCHAR' AND regexp_full_match({text}, '{_TS_PATTERN}') "
        f"THEN try_cast({zoned} AS TIMESTAMPTZ) "
        f"WHEN json_type(_q, {path}) IN ('BIGINT', 'UBIGINT') THEN to_timestamp(CAST(json_extract(_q, {path}) AS BIGINT)) END"
    )


def payload_fields_sql(source: str, payload: str, keep: str) -> str:
    """SQL over ``source`` giving ``keep`` plus the parsed payload fields (13 columns).

    ``_q`` is the payload when it is a valid JSON object, else null, so no
    JSON function ever sees malformed text.
    """
    fields = [f"{_json_string_sql(k)} AS {k}" for k in ("ride_id", "status")]
    fields.append(f'{_json_timestamp_sql()} AS "timestamp"')
    fields += [f"{_json_string_sql(k)} AS {k}" for k in ("driver_id", "passenger_id")]
    fields += [f"{_json_double_sql(k)} AS {k}" for k in _DOUBLE_FIELDS]
    return (
        f"SELECT {keep}, {', '.join(fields)} FROM ("
        f"SELECT *, CASE WHEN json_type(_v) = 'OBJECT' THEN _v END AS _q FROM ("
        f"SELECT *, CASE WHEN json_valid(_p) THEN _p END AS _v FROM (SELECT *, {payload} AS _p FROM {source})))"
    )


def _output_names(keep: str) -> str:
    return ", ".join(item.split(" AS ")[-1].strip() for item in keep.split(","))


def flat_events_sql(source: str, payload: str, keep: str) -> str:
    """SQL of ``parse_events``: ``keep`` plus the eleven event columns."""
    return (
        f"SELECT {_output_names(keep)}, ride_id, status, \"timestamp\", driver_id, passenger_id, origin_lat, origin_lon, "
        f"coalesce(dest_lat, destination_lat) AS dest_lat, coalesce(dest_lon, destination_lon) AS dest_lon, fare, rating "
        f"FROM ({payload_fields_sql(source, payload, keep)})"
    )
