"""Top-k rows and extreme groups with deterministic ties.

``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
small merge (``TakeOrderedAndProject``), so no full sort or shuffle of the
table happens; tie-breaking columns make the answer independent of how the
data is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions.columns import col


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows under ``order`` (all rows if fewer)."""
    return df.orderBy(*order).limit(k)


def head_tail(df: DataFrame, n: int, order: Sequence[str], last: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows under an explicit ascending ordering,
    nulls first, returned in that ordering."""
    if not last:
        return top_k(df, n, [col(c).asc_nulls_first() for c in order])
    tail = top_k(df, n, [col(c).desc_nulls_last() for c in order])
    return tail.orderBy(*[col(c).asc_nulls_first() for c in order])


def extreme_group(grouped: DataFrame, measure: str, highest: bool = True,
                  tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The one group with the highest (or lowest) ``measure``; ties go to the
    smallest ``tie_breakers`` values."""
    m = F.col(measure).desc() if highest else F.col(measure).asc()
    return top_k(grouped, 1, [m] + [col(c).asc() for c in tie_breakers])
