"""Location enrichment: distinct locations, gazetteer resolution, the stored
coordinate dimension and coordinate lookups.

Resolution runs on the distinct locations only, never per trip, and the
dimension is joined back to the trips by its unique key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.columns import borough, col
from tripforge.operators.joins import is_small, join_dimension


def distinct_locations(df: DataFrame, columns: Sequence[str], name: str = "location") -> DataFrame:
    """Distinct non-null values found in any of ``columns``, in one scan."""
    return (
        df.select(F.explode(F.array(*[col(c) for c in columns])).alias(name))
        .filter(F.col(name).isNotNull())
        .distinct()
    )


def resolve_locations(locations: DataFrame, gazetteer: DataFrame, location: str = "location") -> DataFrame:
    """Coordinates for each location: the gazetteer place equal to the whole
    text, else the place equal to its borough (text before the first comma),
    else null.  ``resolved_by`` says which (``place``, ``borough`` or null)."""
    places = gazetteer.select(
        F.col("place").alias("__place"), F.col("latitude").alias("__plat"), F.col("longitude").alias("__plon"))
    boroughs = gazetteer.select(
        F.col("place").alias("__bor"), F.col("latitude").alias("__blat"), F.col("longitude").alias("__blon"))
    loc = col(location)
    small = is_small(gazetteer)
    out = join_dimension(locations, places, loc == F.col("__place"), small=small)
    out = join_dimension(out, boroughs, borough(loc) == F.col("__bor"), small=small)
    by_place = F.col("__place").isNotNull()
    by_borough = F.col("__bor").isNotNull()
    return out.select(
        *[col(c) for c in locations.columns],
        F.when(by_place, F.col("__plat")).when(by_borough, F.col("__blat")).alias("latitude"),
        F.when(by_place, F.col("__plon")).when(by_borough, F.col("__blon")).alias("longitude"),
        F.when(by_place, F.lit("place")).when(by_borough, F.lit("borough")).alias("resolved_by"),
    )


def location_dimension(trips: DataFrame, columns: Sequence[str], gazetteer: DataFrame,
                       stored: DataFrame | None = None) -> DataFrame:
    """The coordinate table for every distinct trip location.

    Stored rows are kept unchanged (nulls included), also for locations no
    longer seen; only locations missing from the stored table are resolved
    through the gazetteer.  Rerunning with the output as the stored table
    returns the same rows.
    """
    locations = distinct_locations(trips, columns)
    if stored is None:
        fresh = locations
        kept = None
    else:
        kept = stored.select(F.col("location"), F.col("latitude").cast("double"), F.col("longitude").cast("double"))
        fresh = locations.join(kept.select("location"), "location", "left_anti")
    resolved = resolve_locations(fresh, gazetteer).select("location", "latitude", "longitude")
    return resolved if kept is None else kept.unionByName(resolved)


def attach_coordinates(df: DataFrame, location_column: str, prefix: str, coordinates: DataFrame,
                       key: str = "location", small: bool | None = None) -> DataFrame:
    """Add ``{prefix}_lat`` and ``{prefix}_long`` by exact lookup of
    ``location_column`` in a coordinate table with a unique key; misses give
    null and the row count is unchanged."""
    dim = coordinates.select(
        F.col(key).alias("__loc"),
        F.col("latitude").alias(f"{prefix}_lat"),
        F.col("longitude").alias(f"{prefix}_long"),
    )
    return join_dimension(df, dim, col(location_column) == F.col("__loc"), small=small).drop("__loc")
