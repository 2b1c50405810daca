"""Reports on clients, late data, drivers, areas and passengers.

Each report groups on keys that combine inside every task first.  Where a
running count is needed, time is cut into hours, so one busy account is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.functions.dates import utc_date
from tripline.functions.numbers import exact_mean_2dp, exact_sum_2dp, half_up_pct
from tripline.operators.ingest import is_valid, parse_events, parse_payload, payload_types, require_fields
from tripline.operators.marts import KNOWN_STATUSES, _cents_sum_sql
from tripline.schemas import CANCELLED, COMPLETED, PAYLOAD

CELLS_PER_DEGREE = 20
EARTH_RADIUS_KM = 6371.0
SHIFT_BREAK_HOURS = 2
_HOUR = 3_600_000_000


def client_faults(bronze: DataFrame) -> DataFrame:
    """Per client app version and device: messages, and the share of them with each kind of fault.

    A message may have several faults.  Messages without a version or device,
    unreadable ones included, form groups of their own.
    """
    typed = bronze.select("payload", payload_types("payload").alias("types"))
    events = parse_payload(typed, keep=("types",), more_fields=("app_version", "device"))
    kind = {c: F.element_at("types", c) for c in ("timestamp", "fare")}
    known = F.lower(F.trim("status")).isin(*KNOWN_STATUSES)
    faults = {
        "rejected_pct": ~is_valid(),
        "bad_timestamp_pct": (kind["timestamp"] != "null") & F.col("timestamp").isNull(),
        "string_fare_pct": (kind["fare"] == "string") & F.col("fare").isNull(),
        "unknown_status_pct": ~known,
    }
    rows = F.count(F.lit(1))
    return events.groupBy("app_version", "device").agg(
        rows.alias("message_count"), *[half_up_pct(F.count_if(fault), rows).alias(name) for name, fault in faults.items()])


def payload_keys(bronze: DataFrame) -> DataFrame:
    """Every top-level key of the payloads by type of value: messages, first and last broker time, and whether it is parsed."""
    seen = bronze.select("timestamp", F.explode(F.array_distinct(F.map_entries(payload_types("payload")))).alias("seen"))
    return seen.groupBy(F.col("seen.key").alias("key_name"), F.col("seen.value").alias("json_type")).agg(
        F.count(F.lit(1)).alias("message_count"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
    ).withColumn("is_parsed", F.col("key_name").isin(*PAYLOAD.names))


def late_restatements(bronze: DataFrame) -> DataFrame:
    """Each event date's cancellation rate as known at the midnight that ends it, and as known now.

    An event counts once however often it was delivered, and is a
    cancellation if any of its messages is one.
    """
    events = require_fields(parse_events(bronze.select("payload", F.col("timestamp").alias("broker_time")), keep=("broker_time",)))
    in_time = F.coalesce(utc_date("broker_time") <= utc_date("timestamp"), F.lit(False))
    cancelled = F.col("status") == CANCELLED
    distinct = events.groupBy("ride_id", "timestamp").agg(
        F.bool_or(in_time).alias("in_time"), F.bool_or(cancelled).alias("cancelled"),
        F.bool_or(cancelled & in_time).alias("cancelled_in_time"))
    rides = distinct.groupBy(utc_date("timestamp").alias("event_date"), "ride_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("in_time").alias("events_in_time"),
        F.count_if("cancelled").alias("cancelled"), F.count_if("cancelled_in_time").alias("cancelled_in_time"))
    return rides.groupBy("event_date").agg(
        F.sum("events_in_time").alias("published_events"), F.sum("events").alias("final_events"),
        half_up_pct(F.sum("cancelled_in_time"), F.count_if(F.col("events_in_time") > 0)).alias("published_pct"),
        half_up_pct(F.sum("cancelled"), F.count(F.lit(1))).alias("final_pct"))


def trips(silver: DataFrame) -> DataFrame:
    """(ride_id, driver_id, started, ended): rides from their first start to the first completion after it, in microseconds."""
    events = silver.where(F.col("ride_id") != "").select("ride_id", "driver_id", "status", F.unix_micros("timestamp").alias("at"))
    starts = events.where(F.col("status") == "in_progress").groupBy("ride_id").agg(F.min("at").alias("started"))
    ends = events.where(F.col("status") == COMPLETED).join(starts, "ride_id").where(F.col("at") > F.col("started"))
    found = ends.groupBy("ride_id", "started").agg(F.min(F.struct("at", "driver_id")).alias("end"))
    return found.select("ride_id", "end.driver_id", "started", F.col("end.at").alias("ended"))


def driver_concurrency(silver: DataFrame) -> DataFrame:
    """Per driver account: trips, trips that overlap another one, and the most trips under way at once.

    A trip overlaps as many trips, itself included, as have started before
    its end, less those that ended by its start.  Both counts run over the
    driver's starts and ends in order of time, hour by hour, on top of the
    totals of all earlier hours.  At one instant, ends come before starts.
    """
    turns = F.explode(F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("is_start")),
                              F.struct(F.col("ended").alias("at"), F.lit(0).alias("is_start"))))
    moves = trips(silver).where(F.col("driver_id").isNotNull()).select("driver_id", "ride_id", turns.alias("turn")).select(
        "driver_id", "ride_id", "turn.*", F.floor(F.col("turn.at") / F.lit(_HOUR)).alias("hour"))
    earlier = Window.partitionBy("driver_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moves.groupBy("driver_id", "hour").agg(F.sum("is_start").alias("s"), F.sum(1 - F.col("is_start")).alias("e")).select(
        "driver_id", "hour", F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("starts_before"),
        F.coalesce(F.sum("e").over(earlier), F.lit(0)).alias("ends_before"))
    so_far = Window.partitionBy("driver_id", "hour").orderBy("at", "is_start").rowsBetween(Window.unboundedPreceding, 0)
    counted = moves.join(hours, ["driver_id", "hour"]).select(
        "driver_id", "ride_id", "at", "is_start",
        (F.col("starts_before") + F.sum("is_start").over(so_far)).alias("starts"),
        (F.col("ends_before") + F.sum(1 - F.col("is_start")).over(so_far)).alias("ends"))
    per_trip = counted.groupBy("driver_id", "ride_id").agg(
        F.sum(F.when(F.col("is_start") == 1, -F.col("ends")).otherwise(F.col("starts"))).alias("under_way"),
        F.max(F.struct((F.col("starts") - F.col("ends")).alias("level"), (-F.col("at")).alias("first"))).alias("peak"))
    return per_trip.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("trip_count"), F.count_if(F.col("under_way") > 1).alias("overlapping_trips"), F.max("peak").alias("peak"),
    ).select("driver_id", "trip_count", "overlapping_trips", F.col("peak.level").alias("max_concurrent"),
             F.timestamp_micros(-F.col("peak.first")).alias("first_reached_at"))


def _cell(coordinate: str) -> Column:
    """Number of a coordinate's cell, from its decimal value: 45.45 is in cell 909, though 45.45 * 20 may fall short of it."""
    return F.floor(F.col(coordinate).cast("decimal(28,24)") * F.lit(CELLS_PER_DEGREE)).cast("int")


def area_flows(completed: DataFrame) -> DataFrame:
    """Completed rides, revenue, mean fare and mean great-circle distance from area to area.

    An area is a square of a twentieth of a degree.  Rides with a missing or
    impossible coordinate are left out.
    """
    lat, lon = ("origin_lat", "dest_lat"), ("origin_lon", "dest_lon")
    located = completed
    for names, limit in ((lat, 90), (lon, 180)):
        for name in names:
            located = located.where(F.abs(name) <= limit)
    a, b, = (F.radians(c) for c in lat)
    haversine = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon[1]) - F.radians(lon[0])) / 2), 2)
    km = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return located.groupBy(*[_cell(c).alias(f"{c}_cell") for c in ("origin_lat", "origin_lon", "dest_lat", "dest_lon")]).agg(
        F.count(F.lit(1)).alias("ride_count"), exact_sum_2dp("fare").alias("total_revenue"), exact_mean_2dp("fare").alias("avg_fare"),
        F.avg(km).alias("avg_distance_km"))


def passenger_retention(completed: DataFrame) -> DataFrame:
    """Of the passengers who first completed a ride in a week, how many rode in that week and in each later one.

    Weeks begin on Monday, UTC.  Weeks without any of them are listed too, up
    to the last week with a ride.
    """
    week = F.floor((F.unix_date(utc_date("completed_at")) + 3) / 7)  # day 0 was a Thursday
    weeks = completed.where(F.col("passenger_id").isNotNull()).groupBy("passenger_id").agg(F.collect_set(week).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")).groupBy("cohort", "week").count()
    # from here on there is one row a cohort, holding a count for each of its weeks
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "count"))).alias("counts"), F.max("week").alias("last"))
    all_weeks = cohorts.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(0))))
    rows = all_weeks.select("cohort", "counts", F.explode(F.sequence("cohort", "last")).alias("week"))
    size, count = F.element_at("counts", F.col("cohort")), F.coalesce(F.element_at("counts", F.col("week")), F.lit(0))
    return rows.select(
        F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int")).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).cast("int").alias("week_number"),
        size.alias("cohort_size"), count.alias("active_count"), half_up_pct(count, size).alias("retention_pct"))


def driver_scorecard(gold: dict[str, DataFrame]) -> DataFrame:
    """One row per driver with a completed or cancelled ride: rides, revenue, ratings and cancellations."""
    cancelled = gold["cancelled_rides"].where(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(F.count(F.lit(1)).alias("cancelled"))
    joined = gold["driver_performance"].join(cancelled, "driver_id", "full").join(
        gold["driver_ratings"].select("driver_id", "rating_count"), "driver_id", "left")
    rides, lost = F.coalesce("ride_count", F.lit(0)), F.coalesce("cancelled", F.lit(0))
    return joined.where(F.col("driver_id").isNotNull()).select(
        "driver_id", rides.alias("ride_count"), F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"), "avg_fare",
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"), "avg_rating",
        lost.alias("cancelled_count"), half_up_pct(lost, rides + lost).alias("cancellation_pct"))


def driver_shifts(silver: DataFrame) -> DataFrame:
    """Per driver and shift: its time span, events, completed rides, revenue and revenue per hour.

    A new shift starts with an event more than SHIFT_BREAK_HOURS after the
    driver's last one.  Breaks are first looked for within each day; one row
    per driver and day then tells which shift the day begins in, so that no
    task orders all events of a busy account.
    """
    ride = (F.col("status") == COMPLETED) & F.col("ride_id").isNotNull()
    at, long_break = F.unix_micros("timestamp"), SHIFT_BREAK_HOURS * _HOUR
    events = silver.where(F.col("driver_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "driver_id", at.alias("at"), F.floor(at / F.lit(24 * _HOUR)).alias("day"), F.when(ride, F.col("fare")).alias("fare"))
    in_day = Window.partitionBy("driver_id", "day").orderBy("at")
    events = events.withColumn("start", F.when(F.col("at") - F.lag("at").over(in_day) > long_break, F.col("at")))

    by_day = Window.partitionBy("driver_id").orderBy("day")
    days = events.groupBy("driver_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("start").alias("start"))
    is_new = F.coalesce(F.col("first") - F.lag("last").over(by_day) > long_break, F.lit(True))
    days = days.select("driver_id", "day", "start", F.when(is_new, F.col("first")).alias("opened"))
    before = F.max(F.coalesce("start", "opened")).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select("driver_id", "day", F.coalesce("opened", before).alias("begun"))

    start = F.coalesce(F.max("start").over(in_day), "begun")
    shifts = events.join(days, ["driver_id", "day"]).select("driver_id", "at", "fare", start.alias("start")).groupBy("driver_id", "start").agg(
        F.max("at").alias("end"), F.count(F.lit(1)).alias("event_count"), F.count("fare").alias("ride_count"),
        F.coalesce(exact_sum_2dp("fare"), F.lit(0.0)).alias("revenue"))
    hours = (F.col("end") - F.col("start")) / F.lit(float(_HOUR))
    return shifts.select("driver_id", F.timestamp_micros("start").alias("shift_start"), F.timestamp_micros("end").alias("shift_end"),
                         "event_count", "ride_count", "revenue", F.when(hours > 0, F.col("revenue") / hours).alias("hourly_revenue"))


def rebookings(silver: DataFrame) -> DataFrame:
    """Per cancelled ride: the passenger's next request of another ride, and whether that ride was completed.

    A passenger's requests and cancellations are read once, from the latest
    to the earliest.  Each request carries the next one of a different ride
    along, for cancellations whose own ride is requested again.
    """
    events = silver.where(F.col("ride_id") != "").select("ride_id", "status", "passenger_id", "timestamp")
    cancelled = events.where(F.col("status") == CANCELLED).groupBy("ride_id").agg(F.min(F.struct("timestamp", "passenger_id")).alias("c")).select(
        "ride_id", F.col("c.passenger_id").alias("passenger_id"), F.col("c.timestamp").alias("timestamp"))

    requests = events.where((F.col("status") == "requested") & F.col("passenger_id").isNotNull())
    last_ride = F.lag("ride_id").over(Window.partitionBy("passenger_id").orderBy("timestamp", "ride_id"))
    requests = requests.select("ride_id", "passenger_id", "timestamp", F.lit(0).alias("is_end"), (~last_ride.eqNullSafe(F.col("ride_id"))).alias("is_other"))
    moves = requests.union(cancelled.where("passenger_id is not null").select("*", F.lit(1), F.lit(False)))
    later = Window.partitionBy("passenger_id").orderBy(F.desc("timestamp"), F.desc("is_end"), F.desc("ride_id")).rowsBetween(Window.unboundedPreceding, -1)
    request = F.struct(F.col("ride_id").alias("next_ride_id"), F.col("timestamp").alias("next_requested_at"))
    moves = moves.withColumn("other", F.last(F.when(F.col("is_other"), request), ignorenulls=True).over(later))
    moves = moves.withColumn("next", F.last(F.when(F.col("is_end") == 0, F.struct(request.alias("r"), "other")), ignorenulls=True).over(later))
    following = F.when(F.col("next.r.next_ride_id") == F.col("ride_id"), F.col("next.other")).otherwise(F.col("next.r"))
    found = moves.where("is_end = 1").select("ride_id", "passenger_id", F.col("timestamp").alias("cancelled_at"), following.alias("f")).select(
        "ride_id", "passenger_id", "cancelled_at", "f.*")
    unknown = cancelled.where("passenger_id is null").select("ride_id", "passenger_id", F.col("timestamp").alias("cancelled_at"),
                                                            F.lit(None).cast("string"), F.lit(None).cast("timestamp"))
    done = events.where(F.col("status") == COMPLETED).select(F.col("ride_id").alias("next_ride_id"), F.lit(True).alias("done")).distinct()
    return found.union(unknown).join(done, "next_ride_id", "left").select(
        "ride_id", "passenger_id", "cancelled_at", "next_ride_id", "next_requested_at",
        F.when(F.col("next_ride_id").isNotNull(), F.coalesce("done", F.lit(False))).alias("next_completed"))


# DuckDB statements of the same results over a view ``ride_silver``.

DRIVER_SHIFTS_SQL = f"""
WITH events AS (
  SELECT driver_id, "timestamp" AS event_time, CASE WHEN status = 'completed' AND ride_id IS NOT NULL THEN fare END AS fare,
         epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY driver_id ORDER BY "timestamp") AS gap
  FROM ride_silver WHERE driver_id IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 7200000000) OVER (PARTITION BY driver_id ORDER BY event_time) AS shift FROM events
), shifts AS (
  SELECT driver_id, min(event_time) AS shift_start, max(event_time) AS shift_end, count(*) AS event_count, count(fare) AS ride_count,
         coalesce({_cents_sum_sql("fare")}, 0) AS revenue
  FROM numbered GROUP BY driver_id, shift
)
SELECT *, CASE WHEN shift_end > shift_start THEN revenue / ((epoch_us(shift_end) - epoch_us(shift_start)) / 3600000000.0) END FROM shifts
"""

REBOOKINGS_SQL = """
WITH events AS (SELECT * FROM ride_silver WHERE ride_id <> ''),
cancelled AS (SELECT ride_id, arg_min(struct_pack(p := passenger_id), "timestamp").p AS passenger_id, min("timestamp") AS cancelled_at
              FROM events WHERE status = 'cancelled' GROUP BY ride_id),
found AS (SELECT c.ride_id, min(struct_pack(at := r."timestamp", ride := r.ride_id)) AS n
          FROM cancelled c JOIN events r ON r.passenger_id = c.passenger_id AND r.ride_id <> c.ride_id
           AND r."timestamp" > c.cancelled_at AND r.status = 'requested' GROUP BY c.ride_id)
SELECT c.*, n.ride, n.at, CASE WHEN n IS NOT NULL THEN n.ride IN (SELECT ride_id FROM events WHERE status = 'completed') END
FROM cancelled c LEFT JOIN found USING (ride_id)
"""
