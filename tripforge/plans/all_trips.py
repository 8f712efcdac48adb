"""One table of all trips, green and yellow, stored by service and pickup month.

The pickup time is part of what makes a trip, so no two months share a trip and
each month is deduplicated on its own.  One job writes one large month or several
small ones, and a record of each follows once that job has committed.  A run that
was stopped goes on with the months that lack a record.  The record holds how
many raw rows the month had, so a month with more trips than then is written anew.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.operators import dedup
from tripforge.plans.green_job import VALID_TIMES_CONDITION, split_valid_times, valid_times
from tripforge.plans.yellow_trips import DEDUPLICATED_TRIPS_SQL, deduplicated
from tripforge.session import job_dir
from tripforge.sources.files import parquet_sink, path_exists
from tripforge.sources.tables import YELLOW_RAW, green_trips, yellow_trips

_NAMES = {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime",
          "pu_location": "pickup_location", "do_location": "dropoff_location"}
# The green job's names for the columns that both services have.
_GREEN_NAMES = {"store_and_fwd": "store_and_fwd_flag"}

TRIP_COLUMNS = ["vendor", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "rate_type", "pickup_location",
                "dropoff_location", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                "tolls_amount", "improvement_surcharge", "total_amount", "payment_type"]
_KINDS = {_NAMES.get(f.name, f.name): f.dataType for f in YELLOW_RAW.fields} | {"passenger_count": T.DoubleType()}
TABLE = T.StructType([T.StructField(c, _KINDS[c]) for c in TRIP_COLUMNS]
                     + [T.StructField("service", T.StringType()), T.StructField("pickup_month", T.StringType())])
MONTHS = "service string, pickup_month string, raw_rows long, finished_at timestamp"

# Raw rows after which a job takes no further month.
JOB_ROWS = 100_000_000


def green_month(trips: DataFrame) -> DataFrame:
    """Distinct raw green trips under the names and types of both services."""
    typed = split_valid_times(dedup.dedup_rows(trips))[0]
    return typed.withColumnsRenamed(_GREEN_NAMES).select(*TRIP_COLUMNS)


def yellow_month(trips: DataFrame) -> DataFrame:
    """Yellow trips, one for each business key, under the names and types of both services."""
    trips = deduplicated(trips).withColumnsRenamed(_NAMES)
    return trips.withColumn("passenger_count", F.col("passenger_count").cast("double")).select(*TRIP_COLUMNS)


def _after(month: str) -> str:
    first = datetime.date.fromisoformat(f"{month}-01")
    return (first.replace(day=28) + datetime.timedelta(days=4)).isoformat()[:7]


def _month(pickup: Column) -> Column:
    """``yyyy-MM`` of a time or of its text."""
    return F.substring(pickup.cast("string"), 1, 7)


def _jobs(months: list[tuple[str | None, int]], job_rows: int) -> list[list[tuple[str | None, int]]]:
    """Months in order, dealt to jobs of about ``job_rows`` raw rows."""
    jobs: list[list[tuple[str | None, int]]] = []
    for month, rows in months:
        if not jobs or jobs[-1][0][0] is None or sum(n for _, n in jobs[-1]) + rows > job_rows:
            jobs.append([])
        jobs[-1].append((month, rows))
    return jobs


class MonthlyTrips:
    """The stored table, the records of its finished months and the green rows it could not take."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.trips, self.months, self.quarantine = (f"{root}/{name}" for name in ("trips", "months", "quarantine"))

    def finished(self) -> dict[tuple[str, str | None], int]:
        """How many raw rows each finished service and month had."""
        if not path_exists(self._spark, self.months):
            return {}
        records = self._spark.read.schema(MONTHS).parquet(self.months)
        latest = records.groupBy("service", "pickup_month").agg(F.max_by("raw_rows", "finished_at"))
        return {(service, month): rows for service, month, rows in latest.collect()}

    def add(self, service: str, raw: DataFrame, pickup: str, prepare: Callable[[DataFrame], DataFrame], job_rows: int = JOB_ROWS) -> None:
        """Store every month of ``raw`` that is not finished.  ``prepare`` turns the
        raw trips of whole months into rows of the table."""
        time, kind, finished = F.col(pickup), raw.schema[pickup].dataType.simpleString(), self.finished()
        counts = raw.groupBy(_month(time).alias("month")).count().orderBy(F.col("month").asc_nulls_first()).collect()
        for job in _jobs([(month, n) for month, n in counts if finished.get((service, month)) != n], job_rows):
            months = [month for month, _ in job]
            if months == [None]:
                rows = raw.where(time.isNull())
            else:
                # The range lets file scans skip what lies outside it.
                start, end = (F.lit(f"{month}-01 00:00:00").cast(kind) for month in (months[0], _after(months[-1])))
                rows = raw.where((time >= start) & (time < end) & _month(time).isin(months))
            stored = prepare(rows).withColumns({"service": F.lit(service), "pickup_month": _month(F.col("pickup_datetime"))})
            (stored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("service", "pickup_month").parquet(self.trips))
            now = datetime.datetime.now(datetime.timezone.utc)
            records = self._spark.createDataFrame([(service, month, n, now) for month, n in job], MONTHS)
            parquet_sink(records.coalesce(1), self.months, mode="append")

    def read(self) -> DataFrame:
        if not path_exists(self._spark, self.trips):
            return self._spark.createDataFrame([], TABLE).select("service", "pickup_month", *TRIP_COLUMNS)
        return self._spark.read.schema(TABLE).parquet(self.trips).select("service", "pickup_month", *TRIP_COLUMNS)


def store_all_trips(spark: SparkSession, green: DataFrame, yellow: DataFrame, root: str, job_rows: int = JOB_ROWS) -> MonthlyTrips:
    """Bring the table under ``root`` up to date with the raw trips of both services.

    Green rows without a valid pickup, or with an invalid dropoff, are kept
    apart in the quarantine as they came."""
    table = MonthlyTrips(spark, root)
    valid = valid_times(F.col("lpep_pickup_datetime"), F.col("lpep_dropoff_datetime"))
    parquet_sink(green.where(~valid), table.quarantine)
    table.add("green", green.where(valid), "lpep_pickup_datetime", green_month, job_rows)
    table.add("yellow", yellow, "tpep_pickup_datetime", yellow_month, job_rows)
    return table


def all_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every green and yellow trip once, from the stored table."""
    return store_all_trips(spark, green_trips(spark, data_dir), yellow_trips(spark, data_dir), job_dir(spark, "all_trips")).read()


ALL_TRIPS_TABLE_SQL = f"""
SELECT 'green' AS service, left(lpep_pickup_datetime, 7) AS pickup_month, vendor,
       CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       store_and_fwd_flag, rate_type, pu_location AS pickup_location, do_location AS dropoff_location, passenger_count,
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type
FROM (SELECT DISTINCT * FROM green_trips WHERE {VALID_TIMES_CONDITION})
UNION ALL
SELECT 'yellow', strftime(tpep_pickup_datetime, '%Y-%m'), vendor, tpep_pickup_datetime, tpep_dropoff_datetime,
       store_and_fwd_flag, rate_type, pu_location, do_location, CAST(passenger_count AS DOUBLE),
       trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type
FROM ({DEDUPLICATED_TRIPS_SQL})
"""
