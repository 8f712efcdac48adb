"""Audits of the green job: what its cleaning removes, and whether the loaded trips
keep what it promises.  Each audit reads the trips once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.functions.dates import is_weekend, parse_timestamp_text
from tripforge.functions.stats import total_mismatch
from tripforge.operators.joins import join_dimension
from tripforge.plans.green_job import (EXTRA_FIRST_PASS, EXTRA_SECOND_PASS, MTA_ALLOWED, SURCHARGE_ALLOWED,
                                       VALID_TIMES_CONDITION, valid_times)
from tripforge.plans.green_profile import AMOUNT_PARTS
from tripforge.sources.tables import green_lookup, green_trips, green_warehouse

MONTH_START, MONTH_END = "2016-01-01 00:00:00", "2016-02-01 00:00:00"

LOSS_STEPS = ["bad_time", "duplicate", "unknown_trip_type", "total_mismatch", "zero_total_and_distance", "zero_total_verifone", "outside_month"]


def _in_month(time: Column) -> Column:
    return F.coalesce((time >= F.lit(MONTH_START).cast("timestamp_ntz")) & (time < F.lit(MONTH_END).cast("timestamp_ntz")), F.lit(False))


def _allowed(column: str, values: list[float]) -> Column:
    return F.coalesce(col(column).isin(values), F.lit(False))


def cleaning_losses(trips: DataFrame) -> DataFrame:
    """How many raw trips each cleaning step removes from what the steps before left.

    Equal rows meet as one row with their number.  All of them go at the first
    step if their times are bad; else the copies go as duplicates and one row
    goes on to the first step that removes it."""
    repaired = col("total_amount")
    for c, values in (("extra", EXTRA_FIRST_PASS), ("mta_tax", MTA_ALLOWED), ("improvement_surcharge", SURCHARGE_ALLOWED)):
        repaired = repaired - F.when(_allowed(c, values), F.lit(0.0)).otherwise(F.coalesce(col(c), F.lit(0.0)))
    # Sums of cents in binary: a total of zero may come out as a tiny fraction.
    free = F.round(repaired, 6) == 0
    pickup = parse_timestamp_text(col("lpep_pickup_datetime"))
    rules = {
        "unknown_trip_type": col("trip_type") == "Unknown",
        "total_mismatch": total_mismatch([col(c) for c in AMOUNT_PARTS], col("total_amount")),
        "zero_total_and_distance": free & (col("trip_distance") == 0),
        "zero_total_verifone": free & (col("vendor") == "VeriFone Inc."),
        "outside_month": ~_in_month(pickup),
    }
    last = F.coalesce(*[F.when(rule, F.lit(LOSS_STEPS.index(step) + 1)) for step, rule in rules.items()], F.lit(0))
    counted = trips.groupBy(*map(col, trips.columns)).agg(F.count("*").alias("__copies"))
    valid = valid_times(col("lpep_pickup_datetime"), col("lpep_dropoff_datetime"))
    removed = F.when(valid, F.array(F.struct(F.lit(2).alias("step_number"), (F.col("__copies") - 1).alias("n")),
                                    F.struct(last.alias("step_number"), F.lit(1).cast("long").alias("n"))))
    removed = F.coalesce(removed, F.array(F.struct(F.lit(1).alias("step_number"), F.col("__copies").alias("n"))))
    sums = counted.select(F.inline(removed)).groupBy("step_number").agg(F.sum("n").alias("n"))
    steps = trips.sparkSession.createDataFrame([(i, s) for i, s in enumerate([None, *LOSS_STEPS])], "step_number int, step string")
    # Eight rows: step 0 stands for the rows that stay.
    left = Window.partitionBy().orderBy(F.col("step_number") != 0, F.desc("step_number"))
    return (steps.join(F.broadcast(sums), "step_number", "left").withColumn("n", F.coalesce("n", F.lit(0)))
            .withColumn("rows_before", F.sum("n").over(left)).where("step_number > 0")
            .select("step_number", "step", "rows_before", F.col("n").alias("rows_removed")))


def green_cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw green trips that each cleaning step removes."""
    return cleaning_losses(green_trips(spark, data_dir))


def _sql_in(column: str, values: list[float]) -> str:
    return f"{column} IN ({', '.join(str(v) for v in values)})"


_MISMATCH_SQL = f"coalesce(abs({' + '.join(f'coalesce({c}, 0)' for c in AMOUNT_PARTS)} - total_amount) > 1e-6, false)"

# Each table holds what the step before it left.
GREEN_CLEANING_LOSSES_SQL = f"""
WITH valid AS (SELECT * FROM green_trips WHERE {VALID_TIMES_CONDITION}),
different AS (
  SELECT DISTINCT *, round(total_amount
    - CASE WHEN {_sql_in('extra', EXTRA_FIRST_PASS)} THEN 0 ELSE coalesce(extra, 0) END
    - CASE WHEN {_sql_in('mta_tax', MTA_ALLOWED)} THEN 0 ELSE coalesce(mta_tax, 0) END
    - CASE WHEN {_sql_in('improvement_surcharge', SURCHARGE_ALLOWED)} THEN 0 ELSE coalesce(improvement_surcharge, 0) END, 6) AS repaired
  FROM valid),
known AS (SELECT * FROM different WHERE trip_type IS DISTINCT FROM 'Unknown'),
matching AS (SELECT * FROM known WHERE NOT {_MISMATCH_SQL}),
moving AS (SELECT * FROM matching WHERE NOT coalesce(repaired = 0 AND trip_distance = 0, false)),
paid AS (SELECT * FROM moving WHERE NOT coalesce(repaired = 0 AND vendor = 'VeriFone Inc.', false)),
january AS (SELECT * FROM paid WHERE lpep_pickup_datetime >= '2016-01-01' AND lpep_pickup_datetime < '2016-02-01'),
sizes AS (
  SELECT 0 AS step_number, NULL AS step, count(*) AS n FROM green_trips
  {' '.join(f"UNION ALL SELECT {i + 1}, '{step}', count(*) FROM {table}" for i, (step, table) in
            enumerate(zip(LOSS_STEPS, ['valid', 'different', 'known', 'matching', 'moving', 'paid', 'january'])))})
SELECT step_number, step, rows_before, rows_before - n AS rows_removed
FROM (SELECT *, lag(n) OVER (ORDER BY step_number) AS rows_before FROM sizes) WHERE step_number > 0
"""


def load_check(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """How many loaded trips fail each check; a trip fails a check whose values it lacks."""
    for role in ("pickup_location", "dropoff_location"):
        codes = lookup.where((F.col("column_name") == role) & F.col("new_value").isNotNull())
        codes = codes.select(F.col("new_value").alias(f"__{role}")).distinct()
        trips = join_dimension(trips, codes, col(role).cast("string") == F.col(f"__{role}"))
    pickup, dropoff = (parse_timestamp_text(col(c)) for c in ("pickup_datetime", "dropoff_datetime"))
    flags = [c for c in trips.columns if c.startswith("payment_type_")]
    passes = {
        "pickup_code": F.col("__pickup_location").isNotNull(),
        "dropoff_code": F.col("__dropoff_location").isNotNull(),
        "coordinates": F.concat("pickup_lat", "pickup_long", "dropoff_lat", "dropoff_long").isNotNull(),
        "charges": _allowed("extra", EXTRA_SECOND_PASS) & _allowed("mta_tax", MTA_ALLOWED) & _allowed("improvement_surcharge", SURCHARGE_ALLOWED),
        "total": ~total_mismatch([col(c) for c in AMOUNT_PARTS], col("total_amount")),
        "payment_flags": sum((F.when(col(c) == 1, 1).otherwise(0) for c in flags), F.lit(0)) <= 1,
        "month": _in_month(pickup),
        "weekend": is_weekend(pickup) == col("is_weekend"),
        "duration": dropoff > pickup,
    }
    counts = trips.agg(*(F.count_if(~F.coalesce(ok, F.lit(False))).alias(check) for check, ok in passes.items()))
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failed_trips")) for c in passes])))


def warehouse_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded green trips that their lookup table or the cleaning's rules contradict."""
    return load_check(green_warehouse(spark, data_dir), green_lookup(spark, data_dir))


_PICKUP_SQL, _DROPOFF_SQL = (f"try_strptime({c}, '%Y-%m-%d %H:%M:%S')" for c in ("pickup_datetime", "dropoff_datetime"))

_PASSES_SQL = {
    "pickup_code": "CAST(pickup_location AS VARCHAR) IN (SELECT new_value FROM green_lookup WHERE column_name = 'pickup_location')",
    "dropoff_code": "CAST(dropoff_location AS VARCHAR) IN (SELECT new_value FROM green_lookup WHERE column_name = 'dropoff_location')",
    "coordinates": "pickup_lat + pickup_long + dropoff_lat + dropoff_long IS NOT NULL",
    "charges": f"{_sql_in('extra', EXTRA_SECOND_PASS)} AND {_sql_in('mta_tax', MTA_ALLOWED)} AND {_sql_in('improvement_surcharge', SURCHARGE_ALLOWED)}",
    "total": f"NOT {_MISMATCH_SQL}",
    "payment_flags": "payment_type_credit_card + payment_type_dispute + payment_type_no_charge <= 1",
    "month": f"{_PICKUP_SQL} >= '2016-01-01' AND {_PICKUP_SQL} < '2016-02-01'",
    "weekend": f"is_weekend = (isodow({_PICKUP_SQL}) >= 6)",
    "duration": f"{_DROPOFF_SQL} > {_PICKUP_SQL}",
}

WAREHOUSE_LOAD_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, count(*) FILTER (WHERE NOT coalesce({ok}, false)) AS failed_trips FROM green_warehouse"
    for check, ok in _PASSES_SQL.items())
