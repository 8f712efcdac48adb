"""Exact, linearly interpolated quantiles in two steps.

The p-quantile lies at position p * (n - 1) of the n sorted non-null values.  The
first step counts every distinct value, spread over all tasks by value; copies of
a value meet as one counter a task.  The second step weighs the counted values,
so what reaches the task of a column, or of a hot group, is each distinct value
once, however many rows and tasks there were.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions.columns import col


def _weighted(value: str, count: str, probabilities: Sequence[float]) -> Column:
    return F.percentile(value, [float(p) for p in probabilities], F.col(count))


def fit_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> dict[str, list[float] | None]:
    """Quantiles of several numeric columns in one scan; None for a column without values."""
    cells = F.array(*[F.struct(F.lit(i).alias("column"), col(c).cast("double").alias("value")) for i, c in enumerate(columns)])
    counted = df.select(F.inline(cells)).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("copies"))
    found = counted.groupBy("column").agg(_weighted("value", "copies", probabilities).alias("q")).collect()
    out: dict[str, list[float] | None] = dict.fromkeys(columns)
    return out | {columns[row["column"]]: [float(q) for q in row["q"]] for row in found}


def quantiles_by(df: DataFrame, group: str, column: str, probabilities: Sequence[float], count_name: str) -> DataFrame:
    """Each group's number of rows and its ``quantiles`` of ``column`` as an array."""
    counted = df.groupBy(col(group), col(column).alias("__value")).agg(F.count("*").alias("__copies"))
    return counted.groupBy(col(group)).agg(F.sum("__copies").alias(count_name),
                                           _weighted("__value", "__copies", probabilities).alias("quantiles"))
