"""Profiles and data-quality audits of the raw green trips.

These are the numbers a data team reads before deciding how to clean the
month: counts, distinct values, summary statistics, correlations, quantiles,
skew, interquartile outliers, duplicate copies and broken business rules.
Every profile is one scan of the table, however many columns it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.functions.stats import total_mismatch
from tripforge.operators import dedup, profile
from tripforge.operators.outliers import iqr_outlier_report as _iqr_report
from tripforge.sources.tables import GREEN_NUMERIC, GREEN_RAW, green_trips

# The six amounts that should add up to total_amount, in summation order.
AMOUNT_PARTS = ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "fare_amount", "tip_amount"]

# Categorical columns of the raw green trips.
GREEN_CATEGORIES = ["vendor", "store_and_fwd_flag", "rate_type", "payment_type", "trip_type"]

# Skewed amount and distance columns screened for interquartile outliers.
IQR_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "tolls_amount", "total_amount"]

# Probabilities reported by the quantile profile.
QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]

# Allowed values of the charge columns.
EXTRA_VALID = [0.0, 0.5, -0.5, 1.0, -1.0]
MTA_VALID = [0.0, 0.5, -0.5]
SURCHARGE_VALID = [0.0, 0.3, -0.3]

_COLUMNS = GREEN_RAW.fieldNames()


def _union(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(selects)


def profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and non-null count of every raw green column."""
    return profile.profile_counts(green_trips(spark, data_dir))


PROFILE_COUNTS_SQL = _union([
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(\"{c}\") AS non_null_count FROM green_trips"
    for c in _COLUMNS
])


def profile_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values of every raw green column."""
    return profile.profile_distinct(green_trips(spark, data_dir))


PROFILE_DISTINCT_SQL = _union([
    f"SELECT '{c}' AS column_name, count(DISTINCT \"{c}\") AS distinct_count FROM green_trips" for c in _COLUMNS
])


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, quartiles and max of the numeric columns."""
    return profile.profile_describe(green_trips(spark, data_dir), GREEN_NUMERIC)


PROFILE_DESCRIBE_SQL = _union([
    f"SELECT '{c}' AS column_name, count(\"{c}\") AS count, avg(\"{c}\") AS mean, stddev_samp(\"{c}\") AS std, "
    f"min(\"{c}\") AS min, quantile_cont(\"{c}\", 0.25) AS q25, quantile_cont(\"{c}\", 0.5) AS q50, "
    f"quantile_cont(\"{c}\", 0.75) AS q75, max(\"{c}\") AS max FROM green_trips"
    for c in GREEN_NUMERIC
])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return profile.correlation_matrix(green_trips(spark, data_dir), GREEN_NUMERIC)


CORRELATION_MATRIX_SQL = _union([
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN regr_sxx(\"{b}\", \"{a}\") * regr_syy(\"{b}\", \"{a}\") > 0 "
    f"THEN greatest(-1.0, least(1.0, regr_sxy(\"{b}\", \"{a}\") / sqrt(regr_sxx(\"{b}\", \"{a}\") * regr_syy(\"{b}\", \"{a}\")))) "
    f"END AS correlation FROM green_trips"
    for a in GREEN_NUMERIC for b in GREEN_NUMERIC
])


def null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of nulls for the columns that have any."""
    return profile.null_percentage(green_trips(spark, data_dir))


NULL_PERCENTAGE_SQL = "SELECT * FROM (\n" + _union([
    f"SELECT '{c}' AS column_name, 100.0::DOUBLE * count(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if c in GREEN_NUMERIC else "")
    + ") / count(*) AS null_percentage FROM green_trips"
    for c in _COLUMNS
]) + "\n) WHERE null_percentage > 0"


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, null included, of each categorical column."""
    return profile.distinct_values(green_trips(spark, data_dir), GREEN_CATEGORIES)


CATEGORY_VALUES_SQL = _union([
    f"SELECT DISTINCT '{c}' AS column_name, \"{c}\" AS value FROM green_trips" for c in GREEN_CATEGORIES
])


def column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated quantiles of the numeric columns at five probabilities."""
    return profile.column_quantiles(green_trips(spark, data_dir), GREEN_NUMERIC, QUANTILE_PROBABILITIES)


COLUMN_QUANTILES_SQL = _union([
    f"SELECT '{c}' AS column_name, {p}::DOUBLE AS probability, quantile_cont(\"{c}\", {p}) AS value FROM green_trips"
    for c in GREEN_NUMERIC for p in QUANTILE_PROBABILITIES
])


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent passenger count and payment type (smallest on a tie)."""
    return profile.column_modes(
        green_trips(spark, data_dir),
        {"passenger_count": "passenger_count_mode", "payment_type": "payment_type_mode"},
    )


COLUMN_MODE_SQL = """
SELECT
  (SELECT passenger_count FROM green_trips WHERE passenger_count IS NOT NULL
   GROUP BY passenger_count ORDER BY count(*) DESC, passenger_count LIMIT 1) AS passenger_count_mode,
  (SELECT payment_type FROM green_trips WHERE payment_type IS NOT NULL
   GROUP BY payment_type ORDER BY count(*) DESC, payment_type LIMIT 1) AS payment_type_mode
"""


def skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-corrected sample skewness of the numeric columns."""
    return profile.skewness_profile(green_trips(spark, data_dir), GREEN_NUMERIC)


SKEWNESS_SQL = _union([
    f"SELECT '{c}' AS column_name, CASE WHEN count(\"{c}\") < 3 THEN NULL "
    f"WHEN min(\"{c}\") = max(\"{c}\") THEN 0.0 ELSE skewness(\"{c}\") END AS skewness FROM green_trips"
    for c in GREEN_NUMERIC
])


def payment_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per non-null payment type text."""
    return profile.value_counts(green_trips(spark, data_dir), "payment_type", name="trip_count")


PAYMENT_VALUE_COUNTS_SQL = """
SELECT payment_type, count(*) AS trip_count FROM green_trips
WHERE payment_type IS NOT NULL GROUP BY payment_type
"""


def total_mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose six amount parts do not add up to the total."""
    return profile.total_mismatch_count(green_trips(spark, data_dir), AMOUNT_PARTS, "total_amount")


_PARTS_SUM = " + ".join(f"coalesce({p}, 0)" for p in AMOUNT_PARTS)

TOTAL_MISMATCH_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE abs({_PARTS_SUM} - total_amount) > 1e-6) AS mismatch_count FROM green_trips
"""


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows."""
    return dedup.duplicate_row_count(green_trips(spark, data_dir))


DUPLICATE_ROW_COUNT_SQL = """
SELECT (SELECT count(*) FROM green_trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM green_trips)) AS duplicate_count
"""


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences and outlier counts of the skewed columns."""
    return _iqr_report(green_trips(spark, data_dir), IQR_COLUMNS)


IQR_OUTLIER_REPORT_SQL = _union([
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       (SELECT count(*) FROM green_trips WHERE "{c}" < q1 - 1.5 * (q3 - q1) OR "{c}" > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM (SELECT quantile_cont("{c}", 0.25) AS q1, quantile_cont("{c}", 0.75) AS q3 FROM green_trips)"""
    for c in IQR_COLUMNS
])


def _in(c: str, values: list[float]):
    return col(c).isin(values)


def quality_rules() -> dict:
    """The data-quality rules the cleaning acts on, as Spark predicates."""
    return {
        "zero_distance": col("trip_distance") == 0,
        "negative_fare": col("fare_amount") < 0,
        "null_passengers": col("passenger_count").isNull(),
        "passengers_666": col("passenger_count") == 666,
        "extra_invalid": col("extra").isNotNull() & ~_in("extra", EXTRA_VALID),
        "mta_invalid": ~_in("mta_tax", MTA_VALID),
        "surcharge_invalid": ~_in("improvement_surcharge", SURCHARGE_VALID),
        "null_payment": col("payment_type").isNull(),
        "unknown_trip_type": col("trip_type") == F.lit("Unknown"),
        "total_mismatch": total_mismatch([col(p) for p in AMOUNT_PARTS], col("total_amount")),
        "zero_total": col("total_amount") == 0,
    }


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips breaking each data-quality rule, all rules in one scan."""
    return profile.rule_counts(green_trips(spark, data_dir), quality_rules())


_RULE_SQL = {
    "zero_distance": "trip_distance = 0",
    "negative_fare": "fare_amount < 0",
    "null_passengers": "passenger_count IS NULL",
    "passengers_666": "passenger_count = 666",
    "extra_invalid": "extra IS NOT NULL AND extra NOT IN (0, 0.5, -0.5, 1, -1)",
    "mta_invalid": "mta_tax NOT IN (0, 0.5, -0.5)",
    "surcharge_invalid": "improvement_surcharge NOT IN (0, 0.3, -0.3)",
    "null_payment": "payment_type IS NULL",
    "unknown_trip_type": "trip_type = 'Unknown'",
    "total_mismatch": f"abs({_PARTS_SUM} - total_amount) > 1e-6",
    "zero_total": "total_amount = 0",
}

RULE_COUNTS_SQL = _union([
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE {cond}) AS row_count FROM green_trips"
    for name, cond in _RULE_SQL.items()
])
