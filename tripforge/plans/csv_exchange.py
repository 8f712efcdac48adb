"""Tables handed to other tools as CSV, and read back from it.

Both exchanges keep every row and value: empty text stays apart from null, and
quotes, backslashes, spaces and line breaks inside text survive.  Columns come
back with declared types; nothing is inferred from the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripforge.session import job_dir
from tripforge.sources.files import csv_scan, csv_sink, dimension_scan, dimension_sink
from tripforge.sources.tables import GREEN_NUMERIC, GREEN_RAW, green_trips, zone_coordinates


def green_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw green trips as they come back from their CSV export."""
    path = f"{job_dir(spark, 'green_csv_export')}/trips"
    csv_sink(green_trips(spark, data_dir), path)
    return csv_scan(spark, path, GREEN_RAW)


GREEN_CSV_ROUNDTRIP_SQL = f"""
SELECT * REPLACE ({', '.join(f'CASE WHEN NOT isnan({c}) THEN {c} END AS {c}' for c in GREEN_NUMERIC)}) FROM green_trips
"""


def coordinates_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored coordinates as they come back from the keyed CSV that map tools
    read and write, where places without coordinates have empty cells."""
    path = f"{job_dir(spark, 'coordinates_csv_export')}/coordinates"
    dimension_sink(zone_coordinates(spark, data_dir), path)
    return dimension_scan(spark, path)


COORDINATES_CSV_ROUNDTRIP_SQL = "SELECT location, latitude, longitude FROM zone_coordinates"
