"""Estimate fares from earlier trips, to spot fares out of line with their ride.

A fare is close to a line over the trip's distance, and each rate type has a line
of its own.  The lines are *resistant*: the slope joins the medians of the short
and the long third of the trips, so refunds and broken meters do not bend it.
Every median is a mergeable sketch of bounded size, so a rate type with most of
the trips costs no more than a rare one.

A trip without a distance gets the usual one of its route, or of all trips where
the route is new.  A rate type with few trips gets the line of all trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators.clean import filter_date_range
from tripforge.operators.joins import join_dimension
from tripforge.plans.yellow_trips import BUSINESS_KEY, deduplicated
from tripforge.session import cut_lineage, job_dir
from tripforge.sources.files import materialize
from tripforge.sources.tables import yellow_trips

LEARN_FROM = ("2016-01-01", "2016-01-24")
ESTIMATE_FOR = ("2016-01-25", "2016-01-31")

# Trips that a group needs for a line of its own.
LEAST_TRIPS = 100


def _middle(c: Column | str) -> Column:
    return F.percentile_approx(c, 0.5)


def resistant_lines(points: DataFrame, least: int = LEAST_TRIPS) -> DataFrame:
    """``slope`` and ``start`` of ``y`` over ``x`` for each ``group`` with at least
    ``least`` points that do not all lie at one ``x``."""
    thirds = points.groupBy("group").agg(F.percentile_approx("x", [1 / 3, 2 / 3]).alias("cuts"), F.count("*").alias("points"))
    parted = join_dimension(points, cut_lineage(thirds.where(F.col("points") >= least)), "group", "inner")
    ends = {"short": F.col("x") <= F.col("cuts")[0], "long": F.col("x") >= F.col("cuts")[1]}
    middles = parted.groupBy("group").agg(*(_middle(F.when(inside, F.col(c))).alias(f"{c}_{end}") for end, inside in ends.items() for c in ("x", "y")))
    slopes = middles.where("x_long > x_short").select("group", F.expr("(y_long - y_short) / (x_long - x_short)").alias("slope"))
    return (join_dimension(points, cut_lineage(slopes), "group", "inner").groupBy("group", "slope")
            .agg(_middle(F.expr("y - slope * x")).alias("start")))


def estimate_fares(learned: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with an ``estimated_fare``, learned from the trips in ``learned``.

    Only the locations, the distance and the rate type of ``trips`` are read.
    Estimates are 0 where there is nothing to learn from."""
    ride = learned.where("trip_distance is not null and fare_amount is not null")
    usual = ride.agg(_middle("trip_distance").alias("distance"), _middle("fare_amount").alias("fare")).first()
    # Every trip counts for its rate type and for the group of all trips, which is named null.
    points = ride.select(F.explode(F.array(F.coalesce("rate_type", F.lit("")), F.lit(None))).alias("group"),
                         F.col("trip_distance").alias("x"), F.col("fare_amount").alias("y"))
    lines = cut_lineage(resistant_lines(points.withColumn("group", F.struct("group"))))
    every = lines.where("group.group is null").first()
    slope, start = (every.slope, every.start) if every else (0.0, usual.fare or 0.0)

    routes = ride.groupBy("pu_location", "do_location").agg(_middle("trip_distance").alias("__usual_distance"))
    by_type = lines.where("group.group is not null").select(F.col("group.group").alias("__type"), F.col("slope").alias("__slope"), F.col("start").alias("__start"))
    trips = join_dimension(trips, cut_lineage(routes), ["pu_location", "do_location"])
    trips = join_dimension(trips, by_type, F.coalesce("rate_type", F.lit("")) == F.col("__type"))
    distance = F.coalesce("trip_distance", "__usual_distance", F.lit(usual.distance), F.lit(0.0))
    estimate = F.coalesce("__start", F.lit(start)) + F.coalesce("__slope", F.lit(slope)) * distance
    return trips.withColumn("estimated_fare", estimate).drop("__usual_distance", "__type", "__slope", "__start")


def yellow_fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fares of the month's last week beside those that the weeks before suggest."""
    month = filter_date_range(yellow_trips(spark, data_dir), "tpep_pickup_datetime", LEARN_FROM[0], ESTIMATE_FOR[1])
    month = materialize(deduplicated(month), f"{job_dir(spark, 'yellow_fare_estimates')}/trips")
    learned, later = (filter_date_range(month, "tpep_pickup_datetime", *days) for days in (LEARN_FROM, ESTIMATE_FOR))
    return estimate_fares(learned, later).select(*BUSINESS_KEY, "fare_amount", "estimated_fare")
