"""Questions over the yellow month.

Most questions are asked on the deduplicated (and, for the month summary
questions, null-filled) trips; audits and approximate profiles read the feed
as stored.  Groupings on the pickup zone must tolerate a zone holding a
large share of the rows: every aggregate here is partially aggregated per
task (counts, sums, mergeable quantile and distinct-count sketches, or
exact per-value counters), so a hot zone adds rows to scan, not to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.columns import borough, col
from tripforge.functions.dates import day_of_week_monday1, is_weekend, parse_timestamp_text
from tripforge.operators import binning, dedup, enrich, features, profile, ranking
from tripforge.operators.quantiles import quantiles_by
from tripforge.plans.yellow_trips import (BUSINESS_KEY, DEDUPLICATED_TRIPS_SQL, PREPARED_TRIPS_SQL,
                                          deduplicated_trips, prepared_trip_keys, prepared_trips)
from tripforge.sources.tables import YELLOW_RAW, gazetteer, green_trips, yellow_trips

# Equal-width fare bins and their labels.
FARE_LABELS = ["low", "medium-low", "medium", "medium-high", "high"]

# Rank accuracy of the approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# The month the yellow questions are about.
MONTH_START = "2016-01-01 00:00:00"
MONTH_END = "2016-02-01 00:00:00"

_COLUMNS = YELLOW_RAW.fieldNames()
_REST = [c for c in _COLUMNS if c != "tpep_pickup_datetime"]


def _in_month(ts):
    return (ts >= F.to_timestamp_ntz(F.lit(MONTH_START))) & (ts < F.to_timestamp_ntz(F.lit(MONTH_END)))


# ---------------------------------------------------------------- month summary on the prepared trips

def fare_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per payment type."""
    return prepared_trips(spark, data_dir, last="fare_amount").groupBy("payment_type").agg(F.avg("fare_amount").alias("average_fare"))


FARE_BY_PAYMENT_SQL = f"SELECT payment_type, avg(fare_amount) AS average_fare FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1"


def duration_by_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip minutes on weekends (1) against weekdays (0); both times are
    key columns, so the distinct keys suffice."""
    trips = features.trip_duration_minutes(prepared_trip_keys(spark, data_dir), "tpep_pickup_datetime",
                                           "tpep_dropoff_datetime")
    trips = features.weekend_flag(trips, "tpep_pickup_datetime", as_int=True)
    return trips.groupBy("is_weekend").agg(F.avg("trip_duration").alias("average_trip_duration"))


DURATION_BY_WEEKEND_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) >= 6 AS INTEGER) AS is_weekend,
       avg((epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0)
         AS average_trip_duration
FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1
"""


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per calendar date, any month (one per distinct business key)."""
    return prepared_trip_keys(spark, data_dir).groupBy(F.to_date("tpep_pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("trip_count"))


DAILY_TRIP_COUNTS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trip_count FROM ({PREPARED_TRIPS_SQL}) GROUP BY 1
"""


def busiest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date with the most pickups (ties: earlier date)."""
    return ranking.extreme_group(daily_trip_counts(spark, data_dir), "trip_count", True, ["date"])


BUSIEST_DAY_SQL = f"{DAILY_TRIP_COUNTS_SQL} ORDER BY trip_count DESC, date LIMIT 1"


def large_party_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total of trips with more than two passengers."""
    return prepared_trips(spark, data_dir).filter(F.col("passenger_count") > 2).agg(
        F.avg("total_amount").alias("average_total_amount"))


LARGE_PARTY_TOTAL_SQL = f"""
SELECT avg(total_amount) AS average_total_amount FROM ({PREPARED_TRIPS_SQL}) WHERE passenger_count > 2
"""


def tip_by_party_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip of single-passenger trips against several passengers, one pass."""
    p, tip = F.col("passenger_count"), F.col("tip_amount")
    return prepared_trips(spark, data_dir, last="tip_amount").agg(
        F.avg(F.when(p == 1, tip)).alias("average_tip_single_passenger"),
        F.avg(F.when(p > 1, tip)).alias("average_tip_multiple_passengers"),
    )


TIP_BY_PARTY_SIZE_SQL = f"""
SELECT avg(tip_amount) FILTER (WHERE passenger_count = 1) AS average_tip_single_passenger,
       avg(tip_amount) FILTER (WHERE passenger_count > 1) AS average_tip_multiple_passengers
FROM ({PREPARED_TRIPS_SQL})
"""


def top_weekend_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent pickup-dropoff pair among weekend trips."""
    trips = prepared_trip_keys(spark, data_dir).filter(is_weekend(F.col("tpep_pickup_datetime")))
    counts = trips.groupBy("pu_location", "do_location").agg(F.count(F.lit(1)).alias("trip_count"))
    return ranking.extreme_group(counts, "trip_count", True, ["pu_location", "do_location"])


TOP_WEEKEND_ROUTE_SQL = f"""
SELECT pu_location, do_location, count(*) AS trip_count FROM ({PREPARED_TRIPS_SQL})
WHERE isodow(tpep_pickup_datetime) >= 6
GROUP BY 1, 2 ORDER BY trip_count DESC, pu_location, do_location LIMIT 1
"""


# ---------------------------------------------------------------- questions on deduplicated trips

def borough_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough and pickup date: distinct business keys."""
    trips = yellow_trips(spark, data_dir).select(*BUSINESS_KEY).distinct()
    return trips.groupBy(borough(col("pu_location")).alias("borough"), F.to_date("tpep_pickup_datetime").alias("date")) \
        .agg(F.count(F.lit(1)).alias("trip_count"))


BOROUGH_DAILY_DEMAND_SQL = f"""
SELECT split_part(pu_location, ',', 1) AS borough, CAST(tpep_pickup_datetime AS DATE) AS date, count(*) AS trip_count
FROM ({DEDUPLICATED_TRIPS_SQL}) GROUP BY 1, 2
"""


def hourly_fare_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean tip by day of week (1 Monday) and pickup hour."""
    ts = F.col("tpep_pickup_datetime")
    return deduplicated_trips(spark, data_dir, last="tip_amount").groupBy(
        day_of_week_monday1(ts).alias("day_of_week"), F.hour(ts).alias("hour")
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("average_fare"),
          F.avg("tip_amount").alias("average_tip"))


HOURLY_FARE_PROFILE_SQL = f"""
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS day_of_week, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trip_count, avg(fare_amount) AS average_fare, avg(tip_amount) AS average_tip
FROM ({DEDUPLICATED_TRIPS_SQL}) GROUP BY 1, 2
"""


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination matrix between boroughs: trips, mean distance, revenue."""
    return deduplicated_trips(spark, data_dir).groupBy(
        borough(col("pu_location")).alias("pu_borough"), borough(col("do_location")).alias("do_borough")
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.avg("trip_distance").alias("average_distance"),
          F.sum("total_amount").alias("revenue"))


BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT split_part(pu_location, ',', 1) AS pu_borough, split_part(do_location, ',', 1) AS do_borough,
       count(*) AS trip_count, avg(trip_distance) AS average_distance, sum(total_amount) AS revenue
FROM ({DEDUPLICATED_TRIPS_SQL}) GROUP BY 1, 2
"""


def zone_tip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: card trips, share that tip, mean tip as percent of fare."""
    trips = deduplicated_trips(spark, data_dir, last="tip_amount").filter(
        (F.col("payment_type") == F.lit("Credit card")) & (F.col("fare_amount") > 0))
    tip, fare = F.col("tip_amount"), F.col("fare_amount")
    return trips.groupBy("pu_location").agg(
        F.count(F.lit(1)).alias("card_trips"),
        F.avg(F.coalesce(tip > 0, F.lit(False)).cast("double")).alias("tipped_share"),
        F.avg(F.lit(100.0) * tip / fare).alias("average_tip_percent"),
    )


ZONE_TIP_SHARE_SQL = f"""
SELECT pu_location, count(*) AS card_trips, avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share,
       avg(100.0 * tip_amount / fare_amount) AS average_tip_percent
FROM ({DEDUPLICATED_TRIPS_SQL}) WHERE payment_type = 'Credit card' AND fare_amount > 0 GROUP BY 1
"""


def service_daily_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """January daily trip counts and mean fares of green and yellow side by side."""
    green = dedup.dedup_rows(green_trips(spark, data_dir))
    green = green.select(parse_timestamp_text(col("lpep_pickup_datetime")).alias("pickup"), "fare_amount") \
        .filter(F.col("pickup").isNotNull()).withColumn("service", F.lit("green"))
    yellow = deduplicated_trips(spark, data_dir, last="fare_amount").select(
        F.col("tpep_pickup_datetime").alias("pickup"), "fare_amount").withColumn("service", F.lit("yellow"))
    both = green.unionByName(yellow).filter(_in_month(F.col("pickup")))
    return both.groupBy("service", F.to_date("pickup").alias("date")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("average_fare"))


SERVICE_DAILY_COMPARISON_SQL = rf"""
WITH g AS (
  SELECT try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup, fare_amount
  FROM (SELECT DISTINCT * FROM green_trips)
  WHERE regexp_full_match(lpep_pickup_datetime, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}')
), u AS (
  SELECT 'green' AS service, pickup, fare_amount FROM g WHERE pickup IS NOT NULL
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, fare_amount FROM ({DEDUPLICATED_TRIPS_SQL})
)
SELECT service, CAST(pickup AS DATE) AS date, count(*) AS trip_count, avg(fare_amount) AS average_fare
FROM u WHERE pickup >= TIMESTAMP '2016-01-01' AND pickup < TIMESTAMP '2016-02-01' GROUP BY 1, 2
"""


# ---------------------------------------------------------------- the feed as stored

def yellow_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One yellow trip per business key, the survivor chosen deterministically."""
    return deduplicated_trips(spark, data_dir)


YELLOW_DEDUP_BY_KEY_SQL = DEDUPLICATED_TRIPS_SQL


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys held by two or more rows, with their count."""
    return dedup.duplicate_keys(yellow_trips(spark, data_dir), BUSINESS_KEY)


DUPLICATE_KEYS_SQL = f"""
SELECT {', '.join(BUSINESS_KEY)}, count(*) AS count FROM yellow_trips GROUP BY ALL HAVING count(*) > 1
"""


def missing_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent missing per column, empty text counting as missing."""
    return profile.missing_percentage(yellow_trips(spark, data_dir))


MISSING_PERCENTAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, 100.0::DOUBLE * count(*) FILTER (WHERE {f.name} IS NULL"
    + (f" OR {f.name} = ''" if f.dataType.typeName() == "string" else "")
    + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
    + ") / nullif(count(*), 0) AS missing_percentage FROM yellow_trips"
    for f in YELLOW_RAW.fields
)


def latest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 trips with the latest pickup times (ties by the other columns)."""
    trips = yellow_trips(spark, data_dir)
    order = [F.col("tpep_pickup_datetime").desc()] + [col(c).asc_nulls_first() for c in _REST]
    return ranking.top_k(trips, 20, order)


LATEST_TRIPS_SQL = f"""
SELECT * FROM yellow_trips ORDER BY tpep_pickup_datetime DESC, {', '.join(c + ' ASC NULLS FIRST' for c in _REST)} LIMIT 20
"""


def zone_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact fare quartiles per pickup zone; even a zone with a tenth of all
    trips brings only its distinct fares together."""
    found = quantiles_by(yellow_trips(spark, data_dir), "pu_location", "fare_amount", [0.25, 0.5, 0.75], "trip_count")
    return found.select("pu_location", "trip_count", *(F.col("quantiles")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])))


ZONE_FARE_QUARTILES_SQL = """
SELECT pu_location, count(*) AS trip_count, quantile_cont(fare_amount, 0.25) AS q1,
       quantile_cont(fare_amount, 0.5) AS median, quantile_cont(fare_amount, 0.75) AS q3
FROM yellow_trips GROUP BY 1
"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct counts of every column."""
    return profile.approx_distinct_profile(yellow_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per pickup borough with bounded rank error."""
    q = F.percentile_approx(F.col("fare_amount"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return yellow_trips(spark, data_dir).groupBy(borough(col("pu_location")).alias("borough")).agg(
        F.count(F.lit(1)).alias("trip_count"), q.alias("q")
    ).select("borough", "trip_count", F.col("q")[0].cast("double").alias("q1"),
             F.col("q")[1].cast("double").alias("median"), F.col("q")[2].cast("double").alias("q3"))


def approx_destination_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup location: trips and sketched distinct dropoff locations."""
    value = F.concat(F.lit("#"), F.col("do_location"))
    return yellow_trips(spark, data_dir).groupBy("pu_location").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, profile.HLL_LG_K)), F.lit(0)).cast("long")
        .alias("approx_destinations"),
    )


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location seen as a pickup or a dropoff."""
    return enrich.distinct_locations(yellow_trips(spark, data_dir), ["pu_location", "do_location"])


DISTINCT_LOCATIONS_SQL = """
SELECT pu_location AS location FROM yellow_trips WHERE pu_location IS NOT NULL
UNION
SELECT do_location FROM yellow_trips WHERE do_location IS NOT NULL
"""


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every yellow location by place, else borough, else none."""
    return enrich.resolve_locations(distinct_locations(spark, data_dir), gazetteer(spark, data_dir))


RESOLVE_LOCATIONS_SQL = f"""
WITH l AS ({DISTINCT_LOCATIONS_SQL})
SELECT l.location,
       CASE WHEN p.place IS NOT NULL THEN p.latitude WHEN b.place IS NOT NULL THEN b.latitude END AS latitude,
       CASE WHEN p.place IS NOT NULL THEN p.longitude WHEN b.place IS NOT NULL THEN b.longitude END AS longitude,
       CASE WHEN p.place IS NOT NULL THEN 'place' WHEN b.place IS NOT NULL THEN 'borough' END AS resolved_by
FROM l LEFT JOIN gazetteer p ON p.place = l.location
       LEFT JOIN gazetteer b ON b.place = split_part(l.location, ',', 1)
"""


def fare_equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's fare labelled with one of five right-closed equal-width bins."""
    return binning.bin_equal_width(yellow_trips(spark, data_dir), "fare_amount", 5, "fare_amount_discretized", FARE_LABELS)


FARE_EQUAL_WIDTH_BINS_SQL = """
WITH s AS (SELECT min(fare_amount) AS lo, max(fare_amount) AS hi FROM yellow_trips)
SELECT y.*, CASE WHEN s.hi = s.lo THEN 'medium' ELSE
  ['low', 'medium-low', 'medium', 'medium-high', 'high'][1
    + CAST(fare_amount > lo + 1 * ((hi - lo) / 5) AS INTEGER) + CAST(fare_amount > lo + 2 * ((hi - lo) / 5) AS INTEGER)
    + CAST(fare_amount > lo + 3 * ((hi - lo) / 5) AS INTEGER) + CAST(fare_amount > lo + 4 * ((hi - lo) / 5) AS INTEGER)]
  END AS fare_amount_discretized
FROM yellow_trips y, s
"""


def _january(spark: SparkSession, data_dir: str) -> DataFrame:
    return yellow_trips(spark, data_dir).filter(_in_month(F.col("tpep_pickup_datetime")))


def seven_day_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """January pickups numbered in seven-day bins from the earliest, with labels."""
    return binning.bin_seven_day(_january(spark, data_dir), "tpep_pickup_datetime", 5, "week_number", "date_range")


SEVEN_DAY_BINS_SQL = """
WITH j AS (SELECT * FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2016-01-01' AND tpep_pickup_datetime < TIMESTAMP '2016-02-01'),
t AS (SELECT min(tpep_pickup_datetime) AS t0 FROM j),
w AS (SELECT j.*, t0, CASE WHEN tpep_pickup_datetime = t0 THEN 1
                      ELSE CAST(ceil(epoch_us(tpep_pickup_datetime - t0) / 604800000000.0) AS INTEGER) END AS wn FROM j, t)
SELECT * EXCLUDE (t0, wn), CASE WHEN wn <= 5 THEN wn END AS week_number,
       CASE WHEN wn <= 5 THEN strftime(CAST(t0 AS DATE) + 7 * (wn - 1), '%Y-%m-%d') || ' / ' || strftime(CAST(t0 AS DATE) + (7 * wn - 1), '%Y-%m-%d') END AS date_range
FROM w
"""


def calendar_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """January pickups numbered by Monday-to-Sunday calendar weeks."""
    return binning.calendar_weeks(_january(spark, data_dir), "tpep_pickup_datetime")


CALENDAR_WEEKS_SQL = """
WITH j AS (SELECT * FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2016-01-01' AND tpep_pickup_datetime < TIMESTAMP '2016-02-01'),
m AS (SELECT min(CAST(tpep_pickup_datetime AS DATE)) AS d0 FROM j)
SELECT j.*, CAST(floor((CAST(tpep_pickup_datetime AS DATE) - (d0 - CAST(isodow(d0) - 1 AS INTEGER))) / 7) + 1 AS INTEGER) AS week_number,
       strftime(CAST(tpep_pickup_datetime AS DATE) - CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER), '%Y-%m-%d') || ' / ' ||
       strftime(CAST(tpep_pickup_datetime AS DATE) - CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) + 6, '%Y-%m-%d') AS week_range
FROM j, m
"""


def rate_type_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare, mean tip and mean distance per rate type of the
    deduplicated trips, to compare airport, negotiated and standard fares."""
    return deduplicated_trips(spark, data_dir, last="tip_amount").groupBy("rate_type").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("average_fare"),
        F.avg("tip_amount").alias("average_tip"), F.avg("trip_distance").alias("average_distance"))


RATE_TYPE_FARES_SQL = f"""
SELECT rate_type, count(*) AS trip_count, avg(fare_amount) AS average_fare, avg(tip_amount) AS average_tip,
       avg(trip_distance) AS average_distance
FROM ({DEDUPLICATED_TRIPS_SQL}) GROUP BY 1
"""


def hourly_borough_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed (mph) per pickup hour and pickup borough over the distinct
    trips, leaving out trips with no positive duration or distance.  Only key
    columns are read, so the distinct business keys suffice."""
    trips = features.trip_duration_minutes(prepared_trip_keys(spark, data_dir), "tpep_pickup_datetime",
                                           "tpep_dropoff_datetime")
    moving = trips.filter((F.col("trip_duration") > 0) & (F.col("trip_distance") > 0))
    speed = F.col("trip_distance") / (F.col("trip_duration") / F.lit(60.0))
    return moving.groupBy(F.hour("tpep_pickup_datetime").alias("hour"), borough(col("pu_location")).alias("borough")) \
        .agg(F.count(F.lit(1)).alias("trip_count"), F.avg(speed).alias("average_speed_mph"))


HOURLY_BOROUGH_SPEED_SQL = f"""
WITH t AS (
  SELECT tpep_pickup_datetime, pu_location, trip_distance,
         (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0
           AS minutes
  FROM ({PREPARED_TRIPS_SQL})
)
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, split_part(pu_location, ',', 1) AS borough,
       count(*) AS trip_count, avg(trip_distance / (minutes / 60.0)) AS average_speed_mph
FROM t WHERE minutes > 0 AND trip_distance > 0 GROUP BY 1, 2
"""


def fare_per_mile_by_borough_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per mile for each pickup and dropoff borough pair of
    the deduplicated trips with a positive distance, to spot mispriced routes."""
    trips = deduplicated_trips(spark, data_dir, last="fare_amount").filter(F.col("trip_distance") > 0)
    return trips.groupBy(borough(col("pu_location")).alias("pu_borough"), borough(col("do_location")).alias("do_borough")) \
        .agg(F.count(F.lit(1)).alias("trip_count"),
             F.avg(F.col("fare_amount") / F.col("trip_distance")).alias("average_fare_per_mile"))


FARE_PER_MILE_BY_BOROUGH_PAIR_SQL = f"""
SELECT split_part(pu_location, ',', 1) AS pu_borough, split_part(do_location, ',', 1) AS do_borough,
       count(*) AS trip_count, avg(fare_amount / trip_distance) AS average_fare_per_mile
FROM ({DEDUPLICATED_TRIPS_SQL}) WHERE trip_distance > 0 GROUP BY 1, 2
"""
