"""Revenue of the yellow month by vendor and payment type, with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.operators.clean import filter_date_range
from tripforge.plans.yellow_trips import DEDUPLICATED_TRIPS_SQL, deduplicated
from tripforge.sources.tables import yellow_trips

MONTH = ("2016-01-01", "2016-01-31")

# Dollars with two decimals; sums of them are exact.
MONEY = "decimal(18,2)"


def revenue_statement(trips: DataFrame) -> DataFrame:
    """Trips, charges, refunds and net revenue per vendor and payment type, per
    vendor, per payment type and in total.

    A subtotal has null in place of what it spans.  Trips that lack a vendor or
    payment type count as ``Unknown``, so they never look like a subtotal.  The
    trips are added up once, and the subtotals from these sums."""
    amount = F.col("total_amount").cast(MONEY)
    keys = [F.coalesce(c, F.lit("Unknown")).alias(c) for c in ("vendor", "payment_type")]
    cells = trips.groupBy(*keys).agg(F.count("*").alias("trip_count"), F.sum(F.greatest(amount, F.lit(0))).alias("charged"),
                                     F.sum(F.greatest(-amount, F.lit(0))).alias("refunded"))
    totals = cells.cube("vendor", "payment_type").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("trip_count", "charged", "refunded")))
    return totals.select("vendor", "payment_type", "trip_count", *(F.col(c).cast("double") for c in ("charged", "refunded")),
                         (F.col("charged") - F.col("refunded")).cast("double").alias("net"))


def yellow_revenue_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """January revenue by vendor and payment type, refunds apart, with all totals."""
    # The pickup time is part of the business key, so the month may be cut out first.
    return revenue_statement(deduplicated(filter_date_range(yellow_trips(spark, data_dir), "tpep_pickup_datetime", *MONTH)))


YELLOW_REVENUE_STATEMENT_SQL = f"""
SELECT vendor, payment_type, count(*) AS trip_count,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DOUBLE) AS charged,
       CAST(-coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DOUBLE) AS refunded,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS net
FROM (SELECT vendor, payment_type, CAST(total_amount AS DECIMAL(18, 2)) AS amount FROM ({DEDUPLICATED_TRIPS_SQL})
      WHERE tpep_pickup_datetime >= '2016-01-01' AND tpep_pickup_datetime < '2016-02-01')
GROUP BY CUBE (vendor, payment_type)
"""
