"""The dashboard's tables over the clean green trips.

Each chart of the trips dashboard is served by a small aggregate table
instead of the raw points: equal-width histograms, grid-cell counts for the
scatter plots, per-group counts and means, a kernel density curve and the
box-plot numbers.  Their size depends on the bin counts, not on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators import distributions, encode
from tripforge.plans.warehouse_questions import PAYMENT_DEFAULT, PAYMENT_FLAGS
from tripforge.sources.tables import green_warehouse

# Bins of the trip-distance histogram and cells per axis of the grid charts.
DISTANCE_BINS = 9
GRID_CELLS = 50

# Columns summarised by the box plots.
BOX_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]


# Columns whose ranges the histogram and grid charts need.
RANGE_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]


def fit_chart_ranges(trips: DataFrame) -> dict:
    """Minimum and maximum of every charted column in one pass."""
    return distributions.value_ranges(trips, RANGE_COLUMNS)


def distance_histogram(trips: DataFrame, ranges: dict | None = None) -> DataFrame:
    value_range = ranges["trip_distance"] if ranges else None
    return distributions.histogram(trips, "trip_distance", DISTANCE_BINS, "trip_count", value_range)


def passenger_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trip_count"))


def payment_counts(trips: DataFrame) -> DataFrame:
    label = encode.decode_one_hot(PAYMENT_FLAGS, PAYMENT_DEFAULT)
    return trips.groupBy(label.alias("payment_type")).agg(F.count(F.lit(1)).alias("trip_count"))


def tip_vs_total(trips: DataFrame, ranges: dict | None = None) -> DataFrame:
    return distributions.scatter_grid(trips, "total_amount", "tip_amount", GRID_CELLS, "trip_count", ranges)


def distance_vs_fare(trips: DataFrame, ranges: dict | None = None) -> DataFrame:
    return distributions.scatter_grid(trips, "trip_distance", "fare_amount", GRID_CELLS, "trip_count", ranges)


def distance_by_passengers(trips: DataFrame) -> DataFrame:
    return trips.groupBy("passenger_count").agg(F.avg("trip_distance").alias("average_distance"))


def dashboard_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in nine equal-width distance bins."""
    return distance_histogram(green_warehouse(spark, data_dir))


def dashboard_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count."""
    return passenger_counts(green_warehouse(spark, data_dir))


def dashboard_payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment type recovered from the flags."""
    return payment_counts(green_warehouse(spark, data_dir))


def dashboard_tip_vs_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid counts of total amount (x) against tip (y)."""
    return tip_vs_total(green_warehouse(spark, data_dir))


def dashboard_distance_vs_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid counts of distance (x) against fare (y)."""
    return distance_vs_fare(green_warehouse(spark, data_dir))


def dashboard_distance_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance per passenger count."""
    return distance_by_passengers(green_warehouse(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of trip distances on 200 grid points."""
    return distributions.density_curve(green_warehouse(spark, data_dir), "trip_distance", 200)


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of the amount and distance columns."""
    return distributions.box_summary(green_warehouse(spark, data_dir), BOX_COLUMNS)


def _bins_sql(x: str, k: int, alias: str) -> str:
    """Left-closed bin of ``x`` over [lo, hi] of green_warehouse, k bins: one
    plus the number of inner edges at or below the value."""
    lo, hi = f"s.{x}_lo", f"s.{x}_hi"
    inner = f"(SELECT count(*) FROM range(1, {k}) e(i) WHERE {lo} + e.i * (({hi} - {lo}) / {k}) <= {x})"
    return f"CASE WHEN {hi} = {lo} THEN 1 ELSE least({k}, 1 + {inner}) END AS {alias}"


DASHBOARD_DISTANCE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT min(trip_distance) AS trip_distance_lo, max(trip_distance) AS trip_distance_hi FROM green_warehouse),
b AS (SELECT {_bins_sql('trip_distance', DISTANCE_BINS, 'bin')} FROM green_warehouse, s),
c AS (SELECT bin, count(*) AS trip_count FROM b GROUP BY bin)
SELECT CAST(r.range AS INTEGER) AS bin,
       s.trip_distance_lo + (r.range - 1) * ((s.trip_distance_hi - s.trip_distance_lo) / {DISTANCE_BINS}) AS bin_start,
       s.trip_distance_lo + r.range * ((s.trip_distance_hi - s.trip_distance_lo) / {DISTANCE_BINS}) AS bin_end,
       coalesce(c.trip_count, 0) AS trip_count
FROM s, range(1, {DISTANCE_BINS + 1}) r LEFT JOIN c ON c.bin = r.range
"""

DASHBOARD_PASSENGER_COUNTS_SQL = "SELECT passenger_count, count(*) AS trip_count FROM green_warehouse GROUP BY 1"

DASHBOARD_PAYMENT_COUNTS_SQL = """
SELECT CASE WHEN payment_type_credit_card = 1 THEN 'Credit card' WHEN payment_type_dispute = 1 THEN 'Dispute'
            WHEN payment_type_no_charge = 1 THEN 'No charge' ELSE 'Cash' END AS payment_type, count(*) AS trip_count
FROM green_warehouse GROUP BY 1
"""

DASHBOARD_DISTANCE_BY_PASSENGERS_SQL = """
SELECT passenger_count, avg(trip_distance) AS average_distance FROM green_warehouse GROUP BY 1
"""


def _grid_sql(x: str, y: str, k: int) -> str:
    return f"""
WITH s AS (SELECT min({x}) AS {x}_lo, max({x}) AS {x}_hi, min({y}) AS {y}_lo, max({y}) AS {y}_hi FROM green_warehouse),
b AS (SELECT {_bins_sql(x, k, 'x_cell')}, {_bins_sql(y, k, 'y_cell')} FROM green_warehouse, s)
SELECT CAST(x_cell AS INTEGER) AS x_cell, CAST(y_cell AS INTEGER) AS y_cell,
       s.{x}_lo + (x_cell - 1) * ((s.{x}_hi - s.{x}_lo) / {k}) AS x_start,
       s.{y}_lo + (y_cell - 1) * ((s.{y}_hi - s.{y}_lo) / {k}) AS y_start,
       count(*) AS trip_count
FROM b, s GROUP BY ALL
"""


DASHBOARD_TIP_VS_TOTAL_SQL = _grid_sql("total_amount", "tip_amount", GRID_CELLS)
DASHBOARD_DISTANCE_VS_FARE_SQL = _grid_sql("trip_distance", "fare_amount", GRID_CELLS)

BOX_SUMMARY_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, q1, med AS median, q3,
  (SELECT min({c}) FROM green_warehouse WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  (SELECT max({c}) FROM green_warehouse WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  (SELECT count(*) FROM green_warehouse WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3 FROM green_warehouse)
""" for c in BOX_COLUMNS)

DENSITY_CURVE_SQL = """
WITH s AS (SELECT count(trip_distance) AS n, stddev_samp(trip_distance) AS sd, min(trip_distance) AS lo,
                  max(trip_distance) AS hi FROM green_warehouse),
h AS (SELECT n, sd * pow(n, -0.2) AS h, lo, hi FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(r.range + 1 AS INTEGER) AS point,
             CASE WHEN r.range = 199 THEN hi + 3 * h ELSE (lo - 3 * h) + r.range * (((hi + 3 * h) - (lo - 3 * h)) / 199) END AS x,
             n, h FROM h, range(0, 200) r)
SELECT point, x, sum(exp(-((x - trip_distance) ^ 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, green_warehouse GROUP BY point, x, n, h
"""
