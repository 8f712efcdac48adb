"""Questions over the clean green trips in the warehouse and its lookup table.

Location codes are decoded through the lookup table once per role (the same
code names different places as pickup and as dropoff); categorical values
are recovered from their one-hot flags.  Lookup slices are bounded by the
number of zones, so they are joined with a size-checked broadcast and the
trips are never shuffled for a decode.

The questions themselves take any table of clean trips with its lookup, whether
its times are text, as in the loaded warehouse, or typed, as the job stores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.functions.columns import col
from tripforge.functions.dates import is_weekend, parse_timestamp_text, seconds_of_day
from tripforge.operators import encode, profile, ranking
from tripforge.operators.joins import join_dimension
from tripforge.sources.tables import GREEN_WAREHOUSE, green_lookup, green_warehouse

# One-hot flags of the warehouse and the category each stands for, in the order
# a decode tests them; the value when no flag is set is the dropped category.
VENDOR_FLAGS = [("vendor_verifone_inc", "VeriFone Inc.")]
VENDOR_DEFAULT = "Creative Mobile Technologies, LLC"
STORE_FLAGS = [("store_and_fwd_y", "Y")]
STORE_DEFAULT = "N"
PAYMENT_FLAGS = [("payment_type_credit_card", "Credit card"), ("payment_type_dispute", "Dispute"),
                 ("payment_type_no_charge", "No charge")]
PAYMENT_DEFAULT = "Cash"
RATE_FLAGS = [("rate_type_harbor_airport", "Harbor airport"), ("rate_type_inland_airport", "Inland airport"),
              ("rate_type_negotiated_fare", "Negotiated fare"), ("rate_type_out_of_county", "Out of county"),
              ("rate_type_standard_rate", "Standard rate")]
RATE_DEFAULT = "Group ride"
TRIP_TYPE_FLAGS = [("trip_type_street_hail", "Street-hail")]
TRIP_TYPE_DEFAULT = "Dispatch"

_WH = GREEN_WAREHOUSE.fieldNames()


def _decoded_slice(lookup: DataFrame, role: str, name: str) -> DataFrame:
    """(code text, location name) rows of one role; joined on the code as text."""
    return lookup.filter(F.col("column_name") == F.lit(role)).select(
        F.col("new_value").alias(f"__{name}_code"), F.col("original_value").alias(name))


def decode_both(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``pickup_location_name`` and ``dropoff_location_name``; trips missing
    either match are left out."""
    out = join_dimension(trips, _decoded_slice(lookup, "pickup_location", "pickup_location_name"),
                         col("pickup_location").cast("string") == F.col("__pickup_location_name_code"), "inner")
    out = join_dimension(out, _decoded_slice(lookup, "dropoff_location", "dropoff_location_name"),
                         col("dropoff_location").cast("string") == F.col("__dropoff_location_name_code"), "inner")
    return out.drop("__pickup_location_name_code", "__dropoff_location_name_code")


def _time(trips: DataFrame, name: str) -> Column:
    """A time column as a timestamp."""
    return parse_timestamp_text(col(name)) if trips.schema[name].dataType == T.StringType() else col(name)


def longest(trips: DataFrame, lookup: DataFrame, ties: list[str]) -> DataFrame:
    """The 20 longest trips with every column and both location names; ``ties`` settle equal distances."""
    return ranking.top_k(decode_both(trips, lookup), 20, [col("trip_distance").desc(), *(col(c).asc_nulls_first() for c in ties)])


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 longest trips of the warehouse."""
    return longest(green_warehouse(spark, data_dir), green_lookup(spark, data_dir), ["index"])


_DECODE_JOINS = """
JOIN green_lookup pl ON pl.column_name = 'pickup_location' AND pl.new_value = CAST(w.pickup_location AS VARCHAR)
JOIN green_lookup dl ON dl.column_name = 'dropoff_location' AND dl.new_value = CAST(w.dropoff_location AS VARCHAR)
"""

LONGEST_TRIPS_SQL = f"""
SELECT w.*, pl.original_value AS pickup_location_name, dl.original_value AS dropoff_location_name
FROM green_warehouse w {_DECODE_JOINS}
ORDER BY w.trip_distance DESC, w."index" ASC LIMIT 20
"""


def decode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's index with both location names."""
    trips = green_warehouse(spark, data_dir).select("index", "pickup_location", "dropoff_location")
    return decode_both(trips, green_lookup(spark, data_dir)).select(
        "index", "pickup_location_name", "dropoff_location_name")


DECODE_LOCATIONS_SQL = f"""
SELECT w."index", pl.original_value AS pickup_location_name, dl.original_value AS dropoff_location_name
FROM green_warehouse w {_DECODE_JOINS}
"""


def payment_label(flags=PAYMENT_FLAGS, default=PAYMENT_DEFAULT) -> Column:
    return encode.decode_one_hot(flags, default)


def mean_fare_by_payment(trips: DataFrame) -> DataFrame:
    """Mean fare per payment type recovered from the one-hot flags."""
    labels = [("payment_type_credit_card", "Credit Card"), ("payment_type_dispute", "Dispute"),
              ("payment_type_no_charge", "No Charge")]
    return trips.groupBy(payment_label(labels, "Cash").alias("payment_type")).agg(
        F.avg("fare_amount").alias("average_fare"))


def fare_by_decoded_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per payment type of the warehouse trips."""
    return mean_fare_by_payment(green_warehouse(spark, data_dir))


FARE_BY_DECODED_PAYMENT_SQL = """
SELECT CASE WHEN payment_type_credit_card = 1 THEN 'Credit Card' WHEN payment_type_dispute = 1 THEN 'Dispute'
            WHEN payment_type_no_charge = 1 THEN 'No Charge' ELSE 'Cash' END AS payment_type,
       avg(fare_amount) AS average_fare
FROM green_warehouse GROUP BY 1
"""


def pickup_borough_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup slice of the lookup as integer codes with borough names."""
    return encode.lookup_view(green_lookup(spark, data_dir), "pickup_location", with_city=True).select(
        "encoded_value", "city_name")


PICKUP_BOROUGH_CODES_SQL = """
SELECT TRY_CAST(new_value AS INTEGER) AS encoded_value, split_part(original_value, ',', 1) AS city_name
FROM green_lookup WHERE column_name = 'pickup_location' AND TRY_CAST(new_value AS INTEGER) IS NOT NULL
"""


def tip_by_borough(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Mean tip per pickup borough."""
    codes = encode.lookup_view(lookup, "pickup_location", with_city=True).select(
        F.col("encoded_value").alias("__code"), "city_name")
    joined = join_dimension(trips.select("pickup_location", "tip_amount"), codes, col("pickup_location") == F.col("__code"), "inner")
    return joined.groupBy("city_name").agg(F.avg("tip_amount").alias("average_tip"))


def extreme_tipping_borough(trips: DataFrame, lookup: DataFrame, highest: bool) -> DataFrame:
    """The pickup borough with the highest or lowest mean tip (ties: smaller name)."""
    return ranking.extreme_group(tip_by_borough(trips, lookup), "average_tip", highest, ["city_name"])


def top_tipping_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup borough with the highest mean tip (ties: smaller name)."""
    return extreme_tipping_borough(green_warehouse(spark, data_dir), green_lookup(spark, data_dir), True)


def bottom_tipping_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup borough with the lowest mean tip (ties: smaller name)."""
    return extreme_tipping_borough(green_warehouse(spark, data_dir), green_lookup(spark, data_dir), False)


_TIP_BY_BOROUGH = """
SELECT split_part(l.original_value, ',', 1) AS city_name, avg(w.tip_amount) AS average_tip
FROM green_warehouse w
JOIN green_lookup l ON l.column_name = 'pickup_location' AND TRY_CAST(l.new_value AS INTEGER) = w.pickup_location
GROUP BY 1
"""

TOP_TIPPING_BOROUGH_SQL = f"{_TIP_BY_BOROUGH} ORDER BY average_tip DESC, city_name LIMIT 1"
BOTTOM_TIPPING_BOROUGH_SQL = f"{_TIP_BY_BOROUGH} ORDER BY average_tip ASC, city_name LIMIT 1"


def weekend_destination(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """The dropoff location most often reached on a weekend (by dropoff day)."""
    codes = encode.lookup_view(lookup, "dropoff_location").select(
        F.col("encoded_value").alias("__code"), F.col("original_value").alias("location"))
    weekend = trips.filter(is_weekend(_time(trips, "dropoff_datetime"))).select("dropoff_location")
    joined = join_dimension(weekend, codes, col("dropoff_location") == F.col("__code"), "inner")
    counts = joined.groupBy("location").agg(F.count(F.lit(1)).alias("trip_count"))
    return ranking.extreme_group(counts, "trip_count", True, ["location"])


def top_weekend_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location where most weekend trips of the warehouse end."""
    return weekend_destination(green_warehouse(spark, data_dir), green_lookup(spark, data_dir))


TOP_WEEKEND_DESTINATION_SQL = """
SELECT l.original_value AS location, count(*) AS trip_count
FROM green_warehouse w
JOIN green_lookup l ON l.column_name = 'dropoff_location' AND TRY_CAST(l.new_value AS INTEGER) = w.dropoff_location
WHERE isodow(CAST(w.dropoff_datetime AS TIMESTAMP)) IN (6, 7)
GROUP BY 1 ORDER BY trip_count DESC, location LIMIT 1
"""


def type_with_longer_trips(trips: DataFrame) -> DataFrame:
    """Street-hail or dispatch: which has the longer mean distance, and that mean."""
    flag, d = col("trip_type_street_hail"), col("trip_distance")
    means = trips.agg(
        F.avg(F.when(flag == 1, d)).alias("s"), F.avg(F.when(flag == 0, d)).alias("d"))
    return means.select(
        F.when(F.col("s") > F.col("d"), F.lit("Street-hail")).otherwise(F.lit("Dispatch"))
        .alias("trip_type_with_longer_average_distance"),
        F.greatest("s", "d").alias("longer_average_distance"),
    )


def longer_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip type of the warehouse trips with the longer mean distance."""
    return type_with_longer_trips(green_warehouse(spark, data_dir))


LONGER_TRIP_TYPE_SQL = """
WITH m AS (
  SELECT avg(trip_distance) FILTER (WHERE trip_type_street_hail = 1) AS s,
         avg(trip_distance) FILTER (WHERE trip_type_street_hail = 0) AS d
  FROM green_warehouse
)
SELECT CASE WHEN s > d THEN 'Street-hail' ELSE 'Dispatch' END AS trip_type_with_longer_average_distance,
       CASE WHEN s IS NULL THEN d WHEN d IS NULL THEN s ELSE greatest(s, d) END AS longer_average_distance
FROM m
"""


def mean_rush_hour_fare(trips: DataFrame) -> DataFrame:
    """Mean fare of trips picked up in [16:00, 18:00) and dropped off in
    [16:00, 18:00:00] by clock time alone."""
    pu, do = (seconds_of_day(_time(trips, c)) for c in ("pickup_datetime", "dropoff_datetime"))
    start, end = 16 * 3600, 18 * 3600
    kept = trips.filter((pu >= start) & (pu < end) & (do >= start) & (do <= end))
    return kept.agg(F.avg("fare_amount").alias("average_fare"))


def rush_hour_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare of the warehouse trips within the rush hours."""
    return mean_rush_hour_fare(green_warehouse(spark, data_dir))


RUSH_HOUR_FARE_SQL = """
WITH t AS (
  SELECT fare_amount,
         extract(epoch FROM CAST(CAST(pickup_datetime AS TIMESTAMP) AS TIME)) AS pu,
         extract(epoch FROM CAST(CAST(dropoff_datetime AS TIMESTAMP) AS TIME)) AS du
  FROM green_warehouse
)
SELECT avg(fare_amount) AS average_fare FROM t
WHERE pu >= 57600 AND pu < 64800 AND du >= 57600 AND du <= 64800
"""


def restore_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's five categorical values recovered from its flags."""
    return green_warehouse(spark, data_dir).select(
        "index",
        encode.decode_one_hot(VENDOR_FLAGS, VENDOR_DEFAULT).alias("vendor"),
        encode.decode_one_hot(STORE_FLAGS, STORE_DEFAULT).alias("store_and_fwd"),
        encode.decode_one_hot(PAYMENT_FLAGS, PAYMENT_DEFAULT).alias("payment_type"),
        encode.decode_one_hot(RATE_FLAGS, RATE_DEFAULT).alias("rate_type"),
        encode.decode_one_hot(TRIP_TYPE_FLAGS, TRIP_TYPE_DEFAULT).alias("trip_type"),
    )


def _case(flags, default) -> str:
    return "CASE " + " ".join(f"WHEN {f} = 1 THEN '{v}'" for f, v in flags) + f" ELSE '{default}' END"


RESTORE_CATEGORIES_SQL = f"""
SELECT "index", {_case(VENDOR_FLAGS, VENDOR_DEFAULT)} AS vendor, {_case(STORE_FLAGS, STORE_DEFAULT)} AS store_and_fwd,
       {_case(PAYMENT_FLAGS, PAYMENT_DEFAULT)} AS payment_type, {_case(RATE_FLAGS, RATE_DEFAULT)} AS rate_type,
       {_case(TRIP_TYPE_FLAGS, TRIP_TYPE_DEFAULT)} AS trip_type
FROM green_warehouse
"""


def key_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse columns never null and never repeated."""
    return profile.key_candidates(green_warehouse(spark, data_dir))


KEY_CANDIDATES_SQL = "SELECT column_name FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(\"{c}\") = count(*) AND count(DISTINCT \"{c}\") = count(*) AS ok "
    f"FROM green_warehouse" for c in _WH
) + "\n) WHERE ok"


def weekly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean total per seven-day bin of the clean month."""
    return green_warehouse(spark, data_dir).groupBy("week_number", "date_range").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("fare_amount").alias("average_fare"),
        F.avg("total_amount").alias("average_total"))


WEEKLY_TRIP_COUNTS_SQL = """
SELECT week_number, date_range, count(*) AS trip_count, avg(fare_amount) AS average_fare, avg(total_amount) AS average_total
FROM green_warehouse GROUP BY 1, 2
"""

# Average speeds above this many miles per hour are implausible for a city trip.
SPEED_LIMIT_MPH = 80.0


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose average speed is implausible: above the limit, or
    negative other than the -1 failed-meter marker; audits the duration and
    distance repairs."""
    speed = col("avg_speed_mph")
    trips = green_warehouse(spark, data_dir)
    odd = (speed > F.lit(SPEED_LIMIT_MPH)) | ((speed < 0) & (speed != -1))
    return trips.filter(odd).select("index", "pickup_datetime", "dropoff_datetime", "trip_distance",
                                    "duration_hours", "avg_speed_mph")


SPEED_OUTLIERS_SQL = """
SELECT "index", pickup_datetime, dropoff_datetime, trip_distance, duration_hours, avg_speed_mph FROM green_warehouse
WHERE avg_speed_mph > 80.0 OR (avg_speed_mph < 0 AND avg_speed_mph <> -1)
"""
