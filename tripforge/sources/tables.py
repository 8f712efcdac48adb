"""Declared schemas of the trip tables and a reader that applies them.

Every job reads its inputs with a declared schema: a changed or corrupt file
then fails fast instead of silently changing types downstream.  Tables live
as ``{data_dir}/{name}.parquet``; the folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw green trips as exported from CSV: both times are still text.
GREEN_RAW = _schema(
    ("vendor", _S), ("lpep_pickup_datetime", _S), ("lpep_dropoff_datetime", _S),
    ("store_and_fwd_flag", _S), ("rate_type", _S), ("pu_location", _S), ("do_location", _S),
    ("passenger_count", _D), ("trip_distance", _D), ("fare_amount", _D), ("extra", _D),
    ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D), ("ehail_fee", _D),
    ("improvement_surcharge", _D), ("total_amount", _D), ("payment_type", _S),
    ("trip_type", _S), ("congestion_surcharge", _D),
)

# Raw yellow trips with typed, zone-less times.
YELLOW_RAW = _schema(
    ("vendor", _S), ("tpep_pickup_datetime", _TS), ("tpep_dropoff_datetime", _TS),
    ("passenger_count", _L), ("trip_distance", _D), ("rate_type", _S),
    ("store_and_fwd_flag", _S), ("pu_location", _S), ("do_location", _S),
    ("payment_type", _S), ("fare_amount", _D), ("extra", _D), ("mta_tax", _D),
    ("tip_amount", _D), ("tolls_amount", _D), ("improvement_surcharge", _D),
    ("total_amount", _D),
)

# Known places: a full "Borough,Zone" or a bare borough.
GAZETTEER = _schema(("place", _S), ("latitude", _D), ("longitude", _D))

# Coordinates stored by an earlier run, keyed by "Borough,Zone".
ZONE_COORDINATES = _schema(("location", _S), ("latitude", _D), ("longitude", _D))

# The warehouse lookup table: imputations, replacements and label codes.
LOOKUP = _schema(("column_name", _S), ("original_value", _S), ("new_value", _S))

# Clean, encoded green trips as loaded into the warehouse.
GREEN_WAREHOUSE = _schema(
    ("index", _L), ("pickup_datetime", _S), ("dropoff_datetime", _S),
    ("passenger_count", _L), ("trip_distance", _D), ("fare_amount", _D), ("extra", _D),
    ("mta_tax", _D), ("tip_amount", _D), ("tolls_amount", _D),
    ("improvement_surcharge", _D), ("total_amount", _D),
    ("trip_distance_discretized", _S), ("fare_amount_discretized", _S),
    ("tip_amount_discretized", _S), ("total_amount_discretized", _S),
    ("week_number", _I), ("date_range", _S),
    ("pickup_lat", _D), ("pickup_long", _D), ("dropoff_lat", _D), ("dropoff_long", _D),
    ("vendor_verifone_inc", _D), ("store_and_fwd_y", _D),
    ("payment_type_credit_card", _D), ("payment_type_dispute", _D),
    ("payment_type_no_charge", _D), ("rate_type_harbor_airport", _D),
    ("rate_type_inland_airport", _D), ("rate_type_negotiated_fare", _D),
    ("rate_type_out_of_county", _D), ("rate_type_standard_rate", _D),
    ("trip_type_street_hail", _D), ("pickup_location", _I), ("dropoff_location", _I),
    ("duration_hours", _D), ("avg_speed_mph", _D), ("is_weekend", T.BooleanType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "green_trips": GREEN_RAW,
    "yellow_trips": YELLOW_RAW,
    "gazetteer": GAZETTEER,
    "zone_coordinates": ZONE_COORDINATES,
    "green_lookup": LOOKUP,
    "green_warehouse": GREEN_WAREHOUSE,
}

# Numeric columns of the raw green trips, in stored order.
GREEN_NUMERIC = [f.name for f in GREEN_RAW.fields if isinstance(f.dataType, T.DoubleType)]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips")


def green_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_warehouse")


def green_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_lookup")


def gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gazetteer")


def zone_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_coordinates")
