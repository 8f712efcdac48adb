"""All questions about a month, answered from trips that are prepared and stored once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.functions.dates import is_weekend
from tripforge.operators.features import trip_duration_minutes
from tripforge.plans import warehouse_questions as green
from tripforge.plans.green_job import clean_month
from tripforge.plans.yellow_trips import PREPARED_TRIPS_SQL, prepared_trips
from tripforge.session import job_dir
from tripforge.sources.files import write_once


def answer_green_month(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """The seven questions about clean green trips as rows of ``question``,
    ``label`` and ``value``.  A question that no trip answers has no row."""
    ties = ["pickup_datetime", "dropoff_datetime", "pickup_location", "dropoff_location", "total_amount"]
    route = F.concat_ws(" > ", "pickup_location_name", "dropoff_location_name")
    answers = {
        "longest_trips": (green.longest(trips, lookup, ties), route, "trip_distance"),
        "fare_by_payment": (green.mean_fare_by_payment(trips), F.col("payment_type"), "average_fare"),
        "top_tipping_borough": (green.extreme_tipping_borough(trips, lookup, True), F.col("city_name"), "average_tip"),
        "bottom_tipping_borough": (green.extreme_tipping_borough(trips, lookup, False), F.col("city_name"), "average_tip"),
        "top_weekend_destination": (green.weekend_destination(trips, lookup), F.col("location"), "trip_count"),
        "longer_trip_type": (green.type_with_longer_trips(trips), F.col("trip_type_with_longer_average_distance"), "longer_average_distance"),
        "rush_hour_fare": (green.mean_rush_hour_fare(trips), F.lit("all"), "average_fare"),
    }
    rows = [answer.select(F.lit(question).alias("question"), label.alias("label"), F.col(value).cast("double").alias("value"))
            for question, (answer, label, value) in answers.items()]
    return reduce(DataFrame.unionAll, rows).where("value is not null")


def green_month_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the raw green month, and answer its questions from the loaded tables."""
    return answer_green_month(*clean_month(spark, data_dir, job_dir(spark, "green_month_answers")))


def answer_yellow_month(trips: DataFrame) -> DataFrame:
    """The six questions about prepared yellow trips in one pass over them.

    Each trip counts for a group of every question that it belongs to.  Groups
    add up within tasks first, so a hot day or route costs one row a task."""
    trips = trip_duration_minutes(trips, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    weekend, party = is_weekend(F.col("tpep_pickup_datetime")), F.col("passenger_count")

    def part(question: str, value: Column | str, first: Column, second: Column | None = None) -> Column:
        second = F.lit(None).cast("string") if second is None else second
        return F.struct(F.lit(question).alias("question"), first.alias("first"), second.alias("second"),
                        (F.col(value) if isinstance(value, str) else value).cast("double").alias("value"))

    parts = [
        part("average_fare", "fare_amount", F.col("payment_type")),
        part("average_duration", "trip_duration", F.when(weekend, "weekend").otherwise("weekday")),
        part("busiest_day", F.lit(None), F.date_format("tpep_pickup_datetime", "yyyy-MM-dd")),
        part("large_party_total", "total_amount", F.when(party > 2, "all")),
        part("average_tip", "tip_amount", F.when(party == 1, "single").when(party > 1, "multiple")),
        part("top_weekend_route", F.lit(None), F.when(weekend, F.col("pu_location")), F.col("do_location")),
    ]
    groups = (trips.select(F.inline(F.array(*parts))).where("first is not null")
              .groupBy("question", "first", "second").agg(F.avg("value").alias("mean"), F.count("*").alias("trips")))
    most = Window.partitionBy("question").orderBy(F.desc("trips"), "first", "second")
    # Questions without a mean ask for the group with most trips.
    return (groups.withColumn("place", F.row_number().over(most)).where("mean is not null or place = 1")
            .select("question", F.concat_ws(" > ", "first", "second").alias("label"), F.coalesce("mean", F.col("trips").cast("double")).alias("value")))


def yellow_month_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare and store the yellow month, and answer its questions from the stored trips."""
    path = f"{job_dir(spark, 'yellow_month_answers')}/trips"
    return answer_yellow_month(write_once(spark, path, lambda: prepared_trips(spark, data_dir))[0])


YELLOW_MONTH_ANSWERS_SQL = f"""
WITH trips AS (
  SELECT *, isodow(tpep_pickup_datetime) >= 6 AS weekend,
         (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS minutes
  FROM ({PREPARED_TRIPS_SQL}))
SELECT 'average_fare' AS question, payment_type AS label, avg(fare_amount) AS value FROM trips GROUP BY payment_type
UNION ALL
SELECT 'average_duration', CASE WHEN weekend THEN 'weekend' ELSE 'weekday' END, avg(minutes) FROM trips GROUP BY weekend
UNION ALL
(SELECT 'busiest_day', strftime(tpep_pickup_datetime, '%Y-%m-%d') AS day, count(*) FROM trips GROUP BY day ORDER BY count(*) DESC, day LIMIT 1)
UNION ALL
SELECT 'large_party_total', 'all', avg(total_amount) FROM trips WHERE passenger_count > 2 HAVING count(*) > 0
UNION ALL
SELECT 'average_tip', CASE WHEN passenger_count = 1 THEN 'single' ELSE 'multiple' END AS party, avg(tip_amount)
FROM trips WHERE passenger_count >= 1 GROUP BY party
UNION ALL
(SELECT 'top_weekend_route', pu_location || ' > ' || do_location, count(*) FROM trips WHERE weekend
 GROUP BY pu_location, do_location ORDER BY count(*) DESC, pu_location, do_location LIMIT 1)
"""
