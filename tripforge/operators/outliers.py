"""Interquartile and threshold outlier handling.

Each repair is fitted in two passes (exact quartiles, then the mean of the
inliers) whose scalars come back as literals; the apply step is a plain
projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.operators.quantiles import fit_quantiles


@dataclass(frozen=True)
class Fences:
    q1: float | None
    q3: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - 1.5 * self.iqr

    @property
    def upper(self) -> float | None:
        return None if self.q1 is None else self.q3 + 1.5 * self.iqr


def fit_fences(df: DataFrame, columns: Sequence[str]) -> dict[str, Fences]:
    """Interpolated first and third quartiles of several columns in one pass."""
    return {c: Fences(*(q or (None, None))) for c, q in fit_quantiles(df, columns, [0.25, 0.75]).items()}


def _outside(c, fences: Fences):
    return (c < F.lit(fences.lower)) | (c > F.lit(fences.upper))


def fit_inlier_means(df: DataFrame, fences: dict[str, Fences],
                     thresholds: dict[str, float] | None = None) -> dict[str, float | None]:
    """Mean of the values inside each column's fences, all columns in one pass;
    ``thresholds`` adds the mean of ``0 < x < t`` for threshold repairs."""
    exprs = []
    for c, t in (thresholds or {}).items():
        exprs.append(F.avg(F.when((col(c) > 0) & (col(c) < F.lit(t)), col(c))).alias(c))
    for c, f in fences.items():
        if f.q1 is None:
            exprs.append(F.lit(None).cast("double").alias(c))
        else:
            exprs.append(F.avg(F.when(~_outside(col(c), f), col(c))).alias(c))
    row = df.agg(*exprs).first()
    return {c: row[c] for c in list(fences) + list(thresholds or {})}


def apply_outlier_mean(df: DataFrame, column: str, fences: Fences, mean: float | None, total: str | None = None) -> DataFrame:
    """Replace values strictly outside the fences with ``mean``; optionally move
    ``total`` by the same change.  Nulls and inliers are untouched."""
    if fences.q1 is None or mean is None:
        return df
    c = col(column)
    hit = F.coalesce(_outside(c, fences), F.lit(False))
    updates = {column: F.when(hit, F.lit(mean)).otherwise(c)}
    if total is not None:
        updates[total] = F.when(hit, col(total) - c + F.lit(mean)).otherwise(col(total))
    return df.withColumns(updates)


def impute_outliers_iqr(df: DataFrame, column: str, total: str | None = None) -> DataFrame:
    """Replace interquartile outliers with the mean of the inliers."""
    fences = fit_fences(df, [column])
    means = fit_inlier_means(df, fences)
    return apply_outlier_mean(df, column, fences[column], means[column], total)


def fit_threshold_mean(df: DataFrame, column: str, threshold: float = 10.0) -> float | None:
    c = col(column)
    return df.agg(F.avg(F.when((c > 0) & (c < F.lit(threshold)), c)).alias("m")).first()["m"]


def apply_threshold_mean(df: DataFrame, column: str, mean: float | None, threshold: float = 10.0, total: str | None = None) -> DataFrame:
    if mean is None:
        return df
    c = col(column)
    hit = F.coalesce(F.abs(c) > F.lit(threshold), F.lit(False))
    updates = {column: F.when(hit, F.lit(mean)).otherwise(c)}
    if total is not None:
        updates[total] = F.when(hit, col(total) - c + F.lit(mean)).otherwise(col(total))
    return df.withColumns(updates)


def impute_outliers_threshold(df: DataFrame, column: str, total: str | None = None, threshold: float = 10.0) -> DataFrame:
    """Replace ``|x| > threshold`` with the mean of ``0 < x < threshold``; meant
    for columns whose quartiles are equal.  ``x == threshold`` is neither
    averaged nor replaced; nothing changes if no value lies in (0, threshold)."""
    mean = fit_threshold_mean(df, column, threshold)
    return apply_threshold_mean(df, column, mean, threshold, total)


def iqr_outlier_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, fences and the count of values strictly outside them."""
    fences = fit_fences(df, columns)
    aggs = []
    for c in columns:
        f = fences[c]
        if f.q1 is None:
            aggs.append(F.lit(0).cast("long").alias(c))
        else:
            aggs.append(F.count_if(_outside(col(c), f)).alias(c))
    counts = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(fences[c].q1).cast("double").alias("q1"),
            F.lit(fences[c].q3).cast("double").alias("q3"),
            F.lit(fences[c].lower).cast("double").alias("lower_fence"),
            F.lit(fences[c].upper).cast("double").alias("upper_fence"),
            F.col(c).cast("long").alias("outlier_count"),
        )
        for c in columns
    ])
    return counts.select(F.inline(rows))
