"""Aggregate-expression helpers with pandas-compatible statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def skewness_corrected(c: Column) -> Column:
    """Bias-corrected sample skewness g*sqrt(n(n-1))/(n-2); null under three
    values and 0 for a constant column."""
    n = F.count(c)
    g = F.skewness(c)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(c) == F.max(c), F.lit(0.0))
        .otherwise(g * F.sqrt(n * (n - 1)) / (n - 2))
    )


def parts_sum(parts: list[Column]) -> Column:
    """Left-to-right sum of parts, a null part counting as zero."""
    total = F.coalesce(parts[0], F.lit(0.0))
    for p in parts[1:]:
        total = total + F.coalesce(p, F.lit(0.0))
    return total


def total_mismatch(parts: list[Column], total: Column, tolerance: float = 1e-6) -> Column:
    """True where the parts do not add up to the total; never true (false) for a
    null total."""
    return F.coalesce(F.abs(parts_sum(parts) - total) > F.lit(tolerance), F.lit(False))
