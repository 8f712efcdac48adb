"""Equal-width binning, seven-day bins and calendar weeks.

Bin edges come from one min/max aggregate; assigning a bin is a comparison
against literal edges, so the apply step is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.functions.dates import MICROS_PER_WEEK, micros_between, monday_of, ntz_literal


def fit_range(df: DataFrame, column: str) -> tuple:
    return fit_ranges(df, [column])[column]


def fit_ranges(df: DataFrame, columns) -> dict:
    """Minimum and maximum of several columns in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(col(c)).alias(f"lo{i}"), F.max(col(c)).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def right_closed_edges(lo: float, hi: float, bins: int) -> list[float]:
    """Inner edges ``lo + i*((hi-lo)/bins)`` for i = 1..bins-1; a constant range is
    first widened by 0.1% each way (0.001 at zero), as pandas does."""
    if hi == lo:
        pad = 0.001 * abs(lo) if lo != 0 else 0.001
        lo, hi = lo - pad, hi + pad
    step = (hi - lo) / bins
    return [lo + i * step for i in range(1, bins)]


def right_closed_bin(c: Column, edges: Sequence[float]) -> Column:
    """1 + the number of inner edges strictly below the value; null stays null."""
    index = F.lit(1)
    for e in edges:
        index = index + (c > F.lit(e)).cast("int")
    return F.when(c.isNotNull(), index)


def bin_equal_width(df: DataFrame, column: str, bins: int = 10, new_column: str | None = None,
                    labels: Sequence[str] | None = None, value_range: tuple | None = None) -> DataFrame:
    """Cut min..max into ``bins`` right-closed bins (the minimum in bin 1).

    Labels default to the bin numbers 1..bins; a label list of the wrong
    length is an error.  The column is overwritten unless ``new_column`` is given.
    A ``value_range`` fitted beforehand (see :func:`fit_ranges`) saves a pass.
    """
    if labels is not None and len(labels) != bins:
        raise ValueError(f"{bins} bins need {bins} labels, got {len(labels)}")
    lo, hi = value_range if value_range is not None else fit_range(df, column)
    target = new_column or column
    if lo is None:
        dtype = "string" if labels is not None else "int"
        return df.withColumn(target, F.lit(None).cast(dtype))
    index = right_closed_bin(col(column), right_closed_edges(float(lo), float(hi), bins))
    if labels is None:
        return df.withColumn(target, index)
    return df.withColumn(target, F.element_at(F.array(*[F.lit(x) for x in labels]), index))


def seven_day_index(ts: Column, t0, bins: int) -> Column:
    """Right-closed seven-day bins counted from ``t0``: ``t0`` itself is bin 1,
    a time exactly on an edge belongs to the earlier bin; beyond ``bins`` null."""
    elapsed = micros_between(ntz_literal(t0), ts)
    index = F.when(elapsed <= 0, F.lit(1)).otherwise(
        ((elapsed + F.lit(MICROS_PER_WEEK - 1)) / F.lit(MICROS_PER_WEEK)).cast("long").cast("int")
    )
    return F.when(ts.isNotNull() & (index <= bins), index)


def seven_day_label(index: Column, t0) -> Column:
    """``yyyy-MM-dd / yyyy-MM-dd``: the first and last date of a seven-day bin."""
    day0 = F.lit(t0.date())
    start = F.date_add(day0, (index - 1) * 7)
    end = F.date_add(day0, index * 7 - 1)
    return F.when(index.isNotNull(), F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit(" / "), F.date_format(end, "yyyy-MM-dd")))


def bin_seven_day(df: DataFrame, column: str, bins: int = 5, new_column: str | None = None,
                  label_column: str | None = None, start=None) -> DataFrame:
    """Number rows in seven-day bins from the earliest timestamp (or a
    ``start`` fitted beforehand), and optionally label each bin with its
    date range."""
    t0 = start if start is not None else df.agg(F.min(col(column)).alias("t0")).first()["t0"]
    target = new_column or column
    if t0 is None:
        out = df.withColumn(target, F.lit(None).cast("int"))
        return out.withColumn(label_column, F.lit(None).cast("string")) if label_column else out
    out = df.withColumn(target, seven_day_index(col(column), t0, bins))
    if label_column:
        out = out.withColumn(label_column, seven_day_label(col(target), t0))
    return out


def bin_date_range(df: DataFrame, column: str, bins: int = 5, new_column: str | None = None) -> DataFrame:
    """The date-range label of each row's seven-day bin, without the number."""
    t0 = df.agg(F.min(col(column)).alias("t0")).first()["t0"]
    target = new_column or column
    if t0 is None:
        return df.withColumn(target, F.lit(None).cast("string"))
    return df.withColumn(target, seven_day_label(seven_day_index(col(column), t0, bins), t0))


def calendar_weeks(df: DataFrame, column: str, number_column: str = "week_number",
                   range_column: str = "week_range") -> DataFrame:
    """Monday-to-Sunday weeks numbered from the week of the earliest date, with
    each row's own week as ``yyyy-MM-dd / yyyy-MM-dd``."""
    first = df.agg(F.min(F.to_date(col(column))).alias("d")).first()["d"]
    day = F.to_date(col(column))
    monday = monday_of(day)
    if first is None:
        number = F.lit(None).cast("int")
    else:
        m0 = monday_of(F.lit(first))
        number = (F.floor(F.datediff(day, m0) / 7) + 1).cast("int")
    week_range = F.concat(
        F.date_format(monday, "yyyy-MM-dd"), F.lit(" / "), F.date_format(F.date_add(monday, 6), "yyyy-MM-dd")
    )
    return df.withColumns({number_column: number, range_column: week_range})
