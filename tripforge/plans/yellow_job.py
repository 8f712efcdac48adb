"""The yellow month preparation: normalise names, deduplicate by business
key, fill nulls, add duration, weekend and week-of-month features,
frequency-encode six categories, and write the trips and the code lookup.

Vocabularies are ranked from per-value counts (partially aggregated, so a hot
zone costs one counter per task) and joined back with a size-checked
broadcast; the trips are shuffled once, for the deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripforge.operators import encode, features
from tripforge.plans.yellow_trips import PREPARED_TRIPS_SQL, prepared_trips
from tripforge.session import cut_lineage, job_dir
from tripforge.sources.files import materialize, parquet_sink

# The categories the yellow preparation encodes, in output order.
ENCODED_COLUMNS = ["vendor", "rate_type", "store_and_fwd_flag", "pu_location", "do_location", "payment_type"]

# Column order of the prepared trips.
PREPARED_COLUMNS = [
    "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount", "trip_duration",
    "is_weekend", "week_number",
] + [f"{c}_encoded" for c in ENCODED_COLUMNS]


def with_features(trips: DataFrame) -> DataFrame:
    out = features.trip_duration_minutes(trips, "tpep_pickup_datetime", "tpep_dropoff_datetime")
    out = features.weekend_flag(out, "tpep_pickup_datetime", as_int=True)
    return features.week_of_month_column(out, "tpep_pickup_datetime")


def prepare(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prepared (deduplicated, filled) trips -> encoded trips and code lookup."""
    vocab = cut_lineage(encode.frequency_vocabulary(trips, ENCODED_COLUMNS))
    encoded = encode.encode_with_vocabulary(with_features(trips), vocab, ENCODED_COLUMNS, suffix="_encoded",
                                            code_type="double", key="feature", value="old_value",
                                            code="new_value")
    return encoded.select(*PREPARED_COLUMNS), vocab


def run(spark: SparkSession, trips: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the prepared trips and the lookup under ``out_dir`` (overwriting).

    The deduplicated trips are written first: both the vocabulary counts
    and the encoded output read them, and the shuffle behind them should run
    once."""
    encoded, vocab = prepare(materialize(trips, f"{out_dir}/deduplicated"))
    parquet_sink(vocab, f"{out_dir}/lookup")
    parquet_sink(encoded, f"{out_dir}/trips")
    return spark.read.parquet(f"{out_dir}/trips"), spark.read.parquet(f"{out_dir}/lookup")


def yellow_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared yellow month as stored."""
    return run(spark, prepared_trips(spark, data_dir), job_dir(spark, "yellow_prepare_job"))[0]


def yellow_frequency_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code lookup of the six encoded categories."""
    return encode.frequency_vocabulary(prepared_trips(spark, data_dir), ENCODED_COLUMNS)


YELLOW_FREQUENCY_LOOKUP_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS feature, {c} AS old_value,
       CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS VARCHAR) AS new_value
FROM ({PREPARED_TRIPS_SQL}) WHERE {c} IS NOT NULL GROUP BY {c}""" for c in ENCODED_COLUMNS)


def _rank(c: str) -> str:
    return f"""(SELECT {c} AS v, CAST(row_number() OVER (ORDER BY count(*) DESC, {c}) - 1 AS DOUBLE) AS code
      FROM p GROUP BY {c}) AS r_{c}"""


YELLOW_PREPARE_JOB_SQL = f"""
WITH p AS ({PREPARED_TRIPS_SQL})
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, improvement_surcharge, total_amount,
       (epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0
         AS trip_duration,
       CAST(isodow(tpep_pickup_datetime) >= 6 AS INTEGER) AS is_weekend,
       CAST(floor((day(tpep_pickup_datetime) - 1 + isodow(date_trunc('month', tpep_pickup_datetime)) - 1) / 7) + 1 AS INTEGER)
         AS week_number,
       {', '.join(f'r_{c}.code AS {c}_encoded' for c in ENCODED_COLUMNS)}
FROM p {' '.join(f'LEFT JOIN {_rank(c)} ON r_{c}.v = p.{c}' for c in ENCODED_COLUMNS)}
"""
