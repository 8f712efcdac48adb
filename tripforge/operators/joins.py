"""Dimension joins with a checked broadcast.

A dimension is broadcast only after its row count is checked against a bound;
beyond the bound the join is left to the planner (sort-merge, with adaptive
execution free to switch strategy or split skewed partitions at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension we broadcast to every executor.
BROADCAST_ROWS = 2_000_000


def is_small(dim: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether the dimension holds at most ``max_rows`` rows (counts no further)."""
    return dim.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """Hint a broadcast only when the dimension holds at most ``max_rows`` rows;
    ``small`` passes on the result of an earlier :func:`is_small` check of the
    table this dimension was selected from."""
    if small is None:
        small = is_small(dim, max_rows)
    return F.broadcast(dim) if small else dim


def join_dimension(fact: DataFrame, dim: DataFrame, on: Column | list[str] | str, how: str = "left",
                   max_rows: int = BROADCAST_ROWS, small: bool | None = None) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when its
    size is proven small."""
    return fact.join(broadcast_if_small(dim, max_rows, small), on, how)
