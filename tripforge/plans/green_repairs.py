"""Row-level cleaning steps on the raw green trips, each usable on its own.

Each function applies one repair from the green cleaning job to the raw
table and returns every row and column, so the effect of a single rule can
be inspected or re-run in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.functions.dates import parse_timestamp_text
from tripforge.operators import clean, dedup, distributions, encode, enrich, impute, outliers
from tripforge.operators.joins import is_small, join_dimension
from tripforge.plans.green_profile import AMOUNT_PARTS
from tripforge.session import cut_lineage, job_dir
from tripforge.sources.tables import GREEN_RAW, green_trips, zone_coordinates

# Allowed extra charges in the first domain repair (83 is a known flat fee).
EXTRA_ALLOWED = [0.0, 0.5, -0.5, 1.0, -1.0, 83.0]

# Payment categories of the green trips, in sorted order; the first is dropped.
PAYMENT_CATEGORIES = ["Cash", "Credit card", "Dispute", "No charge"]

# The money columns of a trip.
MONEY_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]

# Toll amounts above this are replaced by the mean of the positive tolls below it.
TOLL_THRESHOLD = 10.0

_COLUMNS = GREEN_RAW.fieldNames()


def _select_all(replace: dict[str, str]) -> str:
    return ", ".join(f"{replace[c]} AS \"{c}\"" if c in replace else f'"{c}"' for c in _COLUMNS)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green trips with whole-row copies removed."""
    return dedup.dedup_rows(green_trips(spark, data_dir))


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM green_trips"


def drop_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green trips without rows whose amounts do not add up to the total."""
    return clean.drop_total_mismatch(green_trips(spark, data_dir), AMOUNT_PARTS, "total_amount")


_PARTS_SUM = " + ".join(f"coalesce({p}, 0)" for p in AMOUNT_PARTS)

DROP_TOTAL_MISMATCH_SQL = f"""
SELECT * FROM green_trips WHERE NOT coalesce(abs({_PARTS_SUM} - total_amount) > 1e-6, false)
"""


def extra_domain_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero out extra charges outside the allowed values, taking them off the total."""
    return clean.enforce_domain(green_trips(spark, data_dir), "extra", "total_amount", EXTRA_ALLOWED)


_EXTRA_BAD = "NOT coalesce(extra IN (0, 0.5, -0.5, 1, -1, 83), false)"

EXTRA_DOMAIN_REPAIR_SQL = f"""
SELECT {_select_all({
    "extra": f"CASE WHEN {_EXTRA_BAD} THEN 0.0 ELSE extra END",
    "total_amount": f"CASE WHEN {_EXTRA_BAD} THEN total_amount - extra ELSE total_amount END",
})} FROM green_trips
"""


def january_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips picked up on whole days from 1 to 31 January 2016.

    The bounds are also given as text ranges so that Parquet statistics can
    skip row groups; the strict parse then drops malformed times."""
    trips = green_trips(spark, data_dir)
    text = col("lpep_pickup_datetime")
    pickup = parse_timestamp_text(text)
    return trips.filter(
        (text >= F.lit("2016-01-01 00:00:00")) & (text < F.lit("2016-02-01 00:00:00"))
        & (pickup >= F.to_timestamp_ntz(F.lit("2016-01-01 00:00:00")))
        & (pickup < F.to_timestamp_ntz(F.lit("2016-02-01 00:00:00")))
    )


JANUARY_PICKUPS_SQL = r"""
SELECT * FROM green_trips
WHERE regexp_full_match(lpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2016-01-01 00:00:00'
  AND try_strptime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2016-02-01 00:00:00'
"""


def refund_rows(trips: DataFrame) -> DataFrame:
    """Refunds: negative total and fare, no positive charge (a null extra is 0)."""
    c = col
    return trips.filter(
        (c("total_amount") < 0) & (c("fare_amount") < 0) & (F.coalesce(c("extra"), F.lit(0.0)) <= 0)
        & (c("mta_tax") <= 0) & (c("tip_amount") <= 0) & (c("tolls_amount") <= 0)
        & (c("improvement_surcharge") <= 0)
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup time, dropoff time, pickup and dropoff location each
    occur among the refunds (possibly in different refunds).

    One scan stores the distinct values of the refunds; a second keeps the trips
    that match.  A value set is broadcast only if it is small."""
    return match_refund_originals(green_trips(spark, data_dir))


def match_refund_originals(trips: DataFrame) -> DataFrame:
    """Rows whose two times and two locations each occur among the refunds."""
    columns = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "pu_location", "do_location"]
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), col(c).alias("__v")) for c in columns])).alias("p")
    values = cut_lineage(refund_rows(trips).select(pairs).select("p.*").filter(F.col("__v").isNotNull()).distinct())
    out = trips
    for c in columns:
        of_column = values.filter(F.col("c") == c).select("__v")
        out = join_dimension(out, of_column, col(c) == F.col("__v"), "left_semi")
    return out


MATCH_REFUNDS_SQL = """
WITH refunds AS (
  SELECT * FROM green_trips
  WHERE total_amount < 0 AND fare_amount < 0 AND coalesce(extra, 0) <= 0 AND mta_tax <= 0
    AND tip_amount <= 0 AND tolls_amount <= 0 AND improvement_surcharge <= 0
)
SELECT * FROM green_trips
WHERE lpep_pickup_datetime IN (SELECT lpep_pickup_datetime FROM refunds WHERE lpep_pickup_datetime IS NOT NULL)
  AND lpep_dropoff_datetime IN (SELECT lpep_dropoff_datetime FROM refunds WHERE lpep_dropoff_datetime IS NOT NULL)
  AND pu_location IN (SELECT pu_location FROM refunds WHERE pu_location IS NOT NULL)
  AND do_location IN (SELECT do_location FROM refunds WHERE do_location IS NOT NULL)
"""


def passenger_mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing passenger counts with the most frequent count.

    The replacement is logged as the lookup row (passenger_count, null/nan, m),
    stored as the table ``lookup`` in the job's folder."""
    out, lookup = passenger_mode_impute_with_lookup(spark, data_dir)
    lookup.write.mode("overwrite").parquet(f"{job_dir(spark, 'passenger_mode_impute')}/lookup")
    return out


def passenger_mode_impute_with_lookup(spark: SparkSession, data_dir: str):
    trips = green_trips(spark, data_dir)
    out, rows = impute.impute_statistic(trips, "passenger_count", "mode")
    return out, encode.lookup_frame(spark, rows)


PASSENGER_MODE_IMPUTE_SQL = f"""
WITH m AS (SELECT passenger_count AS m FROM green_trips WHERE passenger_count IS NOT NULL
           GROUP BY passenger_count ORDER BY count(*) DESC, passenger_count LIMIT 1)
SELECT {_select_all({"passenger_count": "coalesce(passenger_count, (SELECT m FROM m))"})} FROM green_trips
"""


def mark_unknown_payments(trips: DataFrame):
    """Infer card payments from tips, fix the misspelling ``Uknown`` and mark
    the remaining nulls ``unknown``.  Returns the trips and the lookup rows."""
    tip = col("tip_amount")
    out = impute.fill_where(trips, "payment_type", (tip != 0) | tip.isNull(), "Credit card")
    out = clean.fix_value(out, "payment_type", "Uknown", "unknown")
    return impute.fill_category(out, "payment_type", "unknown")


def known_payment_mode():
    """Aggregate: the most frequent payment type other than ``unknown``."""
    return F.mode(F.when(col("payment_type") != F.lit("unknown"), col("payment_type")), True)


def impute_unknown_payments(trips: DataFrame, mode):
    """Replace ``unknown`` with the fitted mode (nothing changes without one)."""
    if mode is None:
        return trips, []
    out = trips.withColumn("payment_type", F.when(col("payment_type") == F.lit("unknown"), F.lit(mode))
                           .otherwise(col("payment_type")))
    return out, [("payment_type", "unknown", impute.lookup_text(mode))]


def repair_payment_type(trips: DataFrame):
    """The whole payment repair: mark unknowns, then impute them with the most
    frequent other type.  Returns the trips and the lookup rows."""
    out, rows = mark_unknown_payments(trips)
    out, more = impute_unknown_payments(out, out.agg(known_payment_mode().alias("m")).first()["m"])
    return out, rows + more


def payment_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the payment type; only ``payment_type`` changes.

    The replacements are stored as the table ``lookup`` in the job's folder."""
    out, rows = repair_payment_type(green_trips(spark, data_dir))
    encode.lookup_frame(spark, rows).write.mode("overwrite").parquet(f"{job_dir(spark, 'payment_type_imputation')}/lookup")
    return out


PAYMENT_TYPE_IMPUTATION_SQL = f"""
WITH s AS (
  SELECT *, CASE
      WHEN payment_type IS NULL AND (tip_amount <> 0 OR tip_amount IS NULL) THEN 'Credit card'
      WHEN payment_type = 'Uknown' THEN 'unknown'
      WHEN payment_type IS NULL THEN 'unknown'
      ELSE payment_type END AS p3
  FROM green_trips
), m AS (
  SELECT p3 AS m FROM s WHERE p3 <> 'unknown' GROUP BY p3 ORDER BY count(*) DESC, p3 LIMIT 1
)
SELECT {_select_all({"payment_type": "CASE WHEN p3 = 'unknown' THEN coalesce((SELECT m FROM m), p3) ELSE p3 END"})}
FROM s
"""


def payment_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot payment flags against the pinned category list, ``Cash`` dropped."""
    return encode.encode_one_hot(green_trips(spark, data_dir), "payment_type", PAYMENT_CATEGORIES)


PAYMENT_ONE_HOT_SQL = """
SELECT * EXCLUDE (payment_type),
  CASE WHEN payment_type = 'Credit card' THEN 1.0 ELSE 0.0 END AS payment_type_credit_card,
  CASE WHEN payment_type = 'Dispute' THEN 1.0 ELSE 0.0 END AS payment_type_dispute,
  CASE WHEN payment_type = 'No charge' THEN 1.0 ELSE 0.0 END AS payment_type_no_charge
FROM green_trips
"""


def refund_amounts_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money columns as absolute values, for analyses of refunds as amounts."""
    return clean.make_positive(green_trips(spark, data_dir), MONEY_COLUMNS)


REFUND_AMOUNTS_POSITIVE_SQL = f"SELECT {_select_all({c: f'abs({c})' for c in MONEY_COLUMNS})} FROM green_trips"


def tip_outlier_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile tip outliers become the inlier mean; totals follow."""
    return outliers.impute_outliers_iqr(green_trips(spark, data_dir), "tip_amount", "total_amount")


TIP_OUTLIER_REPAIR_SQL = f"""
WITH q AS (SELECT quantile_cont(tip_amount, 0.25) AS q1, quantile_cont(tip_amount, 0.75) AS q3 FROM green_trips),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
m AS (SELECT avg(tip_amount) AS m FROM green_trips, f WHERE tip_amount >= lo AND tip_amount <= hi),
t AS (SELECT g.*, (tip_amount < lo OR tip_amount > hi) AND (SELECT m FROM m) IS NOT NULL AS hit,
             (SELECT m FROM m) AS mean FROM green_trips g, f)
SELECT {_select_all({
    "tip_amount": "CASE WHEN hit THEN mean ELSE tip_amount END",
    "total_amount": "CASE WHEN hit THEN total_amount - tip_amount + mean ELSE total_amount END",
})} FROM t
"""


def tolls_threshold_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolls beyond the threshold become the mean of the positive tolls below it."""
    return outliers.impute_outliers_threshold(green_trips(spark, data_dir), "tolls_amount", "total_amount", TOLL_THRESHOLD)


TOLLS_THRESHOLD_REPAIR_SQL = f"""
WITH m AS (SELECT avg(tolls_amount) AS m FROM green_trips WHERE tolls_amount > 0 AND tolls_amount < 10),
t AS (SELECT g.*, abs(tolls_amount) > 10 AND (SELECT m FROM m) IS NOT NULL AS hit, (SELECT m FROM m) AS mean
      FROM green_trips g)
SELECT {_select_all({
    "tolls_amount": "CASE WHEN hit THEN mean ELSE tolls_amount END",
    "total_amount": "CASE WHEN hit THEN total_amount - tolls_amount + mean ELSE total_amount END",
})} FROM t
"""


def fare_histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of raw fares with an automatically chosen bin width."""
    return distributions.histogram_auto(green_trips(spark, data_dir), "fare_amount", count_name="fare_count")


FARE_HISTOGRAM_AUTO_SQL = """
WITH s AS (
  SELECT count(fare_amount) AS n, min(fare_amount) AS lo, max(fare_amount) AS hi,
         quantile_cont(fare_amount, 0.25) AS q1, quantile_cont(fare_amount, 0.75) AS q3
  FROM green_trips
), w AS (
  SELECT *, hi - lo AS r,
         CASE WHEN q3 - q1 > 0 THEN least((hi - lo) / (log2(n) + 1), 2 * (q3 - q1) * pow(n, -1.0 / 3))
              ELSE (hi - lo) / (log2(n) + 1) END AS width
  FROM s
), k AS (
  SELECT lo, hi, CASE WHEN r <= 0 THEN 1 ELSE greatest(1, CAST(ceil(r / width) AS BIGINT)) END AS k FROM w
), p AS (
  SELECT lo, hi, k, (hi - lo) / k AS bw FROM k
), b AS (
  SELECT CASE WHEN p.hi = p.lo THEN 1 ELSE
           least(greatest(CAST(floor((fare_amount - p.lo) / p.bw) AS BIGINT) + 1, 1), p.k) END AS est,
         fare_amount AS v, p.*
  FROM green_trips, p WHERE fare_amount IS NOT NULL
), c AS (
  SELECT CASE WHEN hi = lo THEN 1
              WHEN est > 1 AND v < lo + (est - 1) * bw THEN est - 1
              WHEN est < k AND v >= lo + est * bw THEN est + 1 ELSE est END AS bin, count(*) AS fare_count
  FROM b GROUP BY 1
)
SELECT CAST(r.bin AS INTEGER) AS bin, p.lo + (r.bin - 1) * p.bw AS bin_start, p.lo + r.bin * p.bw AS bin_end,
       coalesce(c.fare_count, 0) AS fare_count
FROM p, (SELECT range AS bin FROM p, range(1, p.k + 1)) r LEFT JOIN c ON c.bin = r.bin
"""


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored pickup and dropoff coordinates on every raw green trip."""
    coords = zone_coordinates(spark, data_dir)
    small = is_small(coords)
    out = enrich.attach_coordinates(green_trips(spark, data_dir), "pu_location", "pickup", coords, small=small)
    return enrich.attach_coordinates(out, "do_location", "dropoff", coords, small=small)


ATTACH_COORDINATES_SQL = """
SELECT g.*, p.latitude AS pickup_lat, p.longitude AS pickup_long, d.latitude AS dropoff_lat, d.longitude AS dropoff_long
FROM green_trips g
LEFT JOIN zone_coordinates p ON g.pu_location = p.location
LEFT JOIN zone_coordinates d ON g.do_location = d.location
"""


def location_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-role label codes of the pickup and dropoff locations as lookup rows."""
    trips = green_trips(spark, data_dir).select(
        col("pu_location").alias("pickup_location"), col("do_location").alias("dropoff_location"))
    return encode.label_vocabulary(trips, ["pickup_location", "dropoff_location"])


LOCATION_LABEL_CODES_SQL = """
SELECT column_name, original_value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY original_value) - 1 AS VARCHAR) AS new_value
FROM (
  SELECT DISTINCT 'pickup_location' AS column_name, pu_location AS original_value FROM green_trips WHERE pu_location IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'dropoff_location', do_location FROM green_trips WHERE do_location IS NOT NULL
)
"""
