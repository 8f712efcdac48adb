"""Deduplication and duplicate audits.

Whole-row and per-key deduplication are hash aggregations or a ranked window
on the key: partial aggregation removes copies before the shuffle, so a group
of copies holding a large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripforge.functions.columns import col


def dedup_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls equal nulls, text compared exactly."""
    return df.distinct()


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """One row per key (nulls equal).  The survivor is the smallest row on the
    ``order`` columns (default: the remaining columns in table order), ascending,
    nulls first, strings by code point.

    The filter ``rank == 1`` lets Spark insert a per-partition group limit
    before the shuffle, so exact copies and re-sent rows collapse map-side.
    """
    rest = list(order) if order is not None else [c for c in df.columns if c not in set(keys)]
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*[col(c).asc_nulls_first() for c in rest])
    return (
        df.withColumn("__rank", F.row_number().over(w))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Surplus copies of whole rows: for each group of k equal rows, k - 1."""
    counts = df.groupBy(*[col(c) for c in df.columns]).count()
    return counts.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_count"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by two or more rows, with their row count."""
    return (
        df.groupBy(*[col(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )
