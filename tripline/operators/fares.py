"""Final fares predicted when a ride is requested.

Final fares differ from quoted ones by a factor that depends on the size of
the quote.  The model has one factor for each band of quotes, learned by
aggregation in Spark; bands with few rides stay close to the overall factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.dates import utc_date
from tripline.operators.forecast import REQUESTED
from tripline.schemas import COMPLETED

#: Rides with a mean quote that each band is given at the overall factor.
PRIOR_RIDES = 50
TEST_DAYS = 7
_LARGEST = 1.7e308


def _usable(fare: str) -> Column:
    return (F.col(fare) > 0) & (F.col(fare) < float("inf"))


def _band(quote: str) -> Column:
    return F.floor(2 * F.log2(quote)).cast("int")


def priced_rides(silver: DataFrame) -> DataFrame:
    """(ride_id, requested_at, quoted_fare, completed_at, final_fare) of every requested ride, from its first request and first completion."""
    events = silver.where(F.col("ride_id") != "")

    def first(status: str, at: str, fare: str) -> DataFrame:
        rows = events.where(F.col("status") == status).groupBy("ride_id").agg(F.min(F.struct("timestamp", "fare")).alias("e"))
        return rows.select("ride_id", F.col("e.timestamp").alias(at), F.col("e.fare").alias(fare))

    return first(REQUESTED, "requested_at", "quoted_fare").join(first(COMPLETED, "completed_at", "final_fare"), "ride_id", "left")


def fare_model(rides: DataFrame) -> DataFrame:
    """(band, factor, usual_fare): the factor of each band of quotes, and in the row without a band that of all together.

    usual_fare is the mean final fare, for requests without a quote.
    """
    known = rides.where(_usable("quoted_fare") & _usable("final_fare"))
    sums = F.sum("final_fare").alias("final"), F.sum("quoted_fare").alias("quoted"), F.count(F.lit(1)).alias("n")
    overall = known.agg(*sums).select(F.coalesce(F.try_divide("final", "quoted"), F.lit(1.0)).alias("usual"), F.coalesce(F.try_divide("final", "n"), F.lit(0.0)).alias("usual_fare"),
                                      F.coalesce(F.try_divide("quoted", "n"), F.lit(0.0)).alias("quote"))
    bands = known.groupBy(_band("quoted_fare").alias("band")).agg(*sums).join(F.broadcast(overall))  # overall is one row
    prior = PRIOR_RIDES * F.col("quote")
    factor = (F.col("final") + prior * F.col("usual")) / (F.col("quoted") + prior)
    return bands.select("band", factor.alias("factor"), "usual_fare").union(overall.select(F.lit(None).cast("int"), "usual", "usual_fare"))


def predicted_fares(rides: DataFrame, model: DataFrame) -> DataFrame:
    """Rides with predicted_fare, which is finite and not negative whatever the quote; it uses the request alone."""
    overall = model.where("band is null").select(F.col("factor").alias("usual"), "usual_fare")
    bands = model.where("band is not null").select("band", "factor")  # about two thousand bands hold all finite numbers
    priced = rides.withColumn("band", F.when(_usable("quoted_fare"), _band("quoted_fare"))).join(F.broadcast(bands), "band", "left").join(F.broadcast(overall))
    by_quote = F.least(F.coalesce("factor", "usual") * F.col("quoted_fare"), F.lit(_LARGEST))
    return priced.select(*rides.columns, F.when(F.col("band").isNull(), F.col("usual_fare")).otherwise(by_quote).alias("predicted_fare"))


def held_out_start(rides: DataFrame):
    """The first of the last TEST_DAYS dates with requests, or None without any."""
    return rides.agg(F.date_sub(F.max(utc_date("requested_at")), TEST_DAYS - 1)).first()[0]
