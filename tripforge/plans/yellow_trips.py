"""Shared preparation of the yellow trips.

The yellow feed repeats about one business key in a hundred (exact copies and
re-sent rows with another payment type).  ``deduplicated`` keeps one row per
key, chosen deterministically; ``prepared`` adds the name
normalisation and null filling that the month's questions are asked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripforge.operators import clean, dedup, impute
from tripforge.sources.tables import YELLOW_RAW, yellow_trips

# The yellow business key: both times, both locations and the distance.
BUSINESS_KEY = ["tpep_pickup_datetime", "pu_location", "tpep_dropoff_datetime", "do_location", "trip_distance"]

_COLUMNS = YELLOW_RAW.fieldNames()
_REST = [c for c in _COLUMNS if c not in BUSINESS_KEY]


def deduplicated(trips: DataFrame, last: str | None = None) -> DataFrame:
    """One row per business key: the smallest on the other columns in table order.

    A question that reads no column behind ``last`` names it.  Rows that tie up
    to there answer it alike, so what follows is not read, sorted or shuffled."""
    return dedup.dedup_by_key(trips, BUSINESS_KEY, _REST[: _REST.index(last) + 1] if last else None)


def prepared(trips: DataFrame, last: str | None = None) -> DataFrame:
    """Normalised names, one row per business key, numeric nulls 0 and text
    nulls ``Unknown`` (empty strings stay).  ``last`` as in :func:`deduplicated`."""
    named = clean.normalize_names(trips, strip=False)
    return impute.fill_by_type(deduplicated(named, last), 0, "Unknown")


def prepared_keys(trips: DataFrame) -> DataFrame:
    """The business keys of the prepared trips, for questions that read only
    key columns (pickup time, locations, dropoff time, distance).

    Which row survives a key does not matter to them, so a distinct over the
    five key columns - partially aggregated, no sort - replaces the ranked
    deduplication of whole rows.  Nulls are filled as in :func:`prepared`."""
    named = clean.normalize_names(trips, strip=False)
    return impute.fill_by_type(named.select(*BUSINESS_KEY).distinct(), 0, "Unknown")


def deduplicated_trips(spark: SparkSession, data_dir: str, last: str | None = None) -> DataFrame:
    return deduplicated(yellow_trips(spark, data_dir), last)


def prepared_trips(spark: SparkSession, data_dir: str, last: str | None = None) -> DataFrame:
    return prepared(yellow_trips(spark, data_dir), last)


def prepared_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_keys(yellow_trips(spark, data_dir))


def _order_sql() -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in _REST)


# DuckDB view bodies for the two preparations, reused by the question SQL.
DEDUPLICATED_TRIPS_SQL = f"""
SELECT {', '.join(_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(BUSINESS_KEY)} ORDER BY {_order_sql()}) AS rn
  FROM yellow_trips
) WHERE rn = 1
"""

_FILLED = ", ".join(
    f"coalesce({f.name}, {'0' if f.dataType.typeName() in ('long', 'double') else chr(39) + 'Unknown' + chr(39)}) AS {f.name}"
    if f.dataType.typeName() in ("long", "double", "string") else f.name
    for f in YELLOW_RAW.fields
)

PREPARED_TRIPS_SQL = f"SELECT {_FILLED} FROM ({DEDUPLICATED_TRIPS_SQL})"
