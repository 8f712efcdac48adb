"""Projections, filters and rule-based repairs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.functions.dates import parse_timestamp_text
from tripforge.functions.stats import total_mismatch


def normalize_names(df: DataFrame, rename: Mapping[str, str] | None = None, strip: bool = True) -> DataFrame:
    """Lower-case column names and turn spaces into ``_`` (optionally stripping
    surrounding blanks first), then apply ``rename`` whose keys are normalised the
    same way.  Two columns ending up with one name is an error."""

    def norm(name: str) -> str:
        name = name.strip() if strip else name
        return name.replace(" ", "_").lower()

    mapping = {norm(k): v for k, v in (rename or {}).items()}
    names = [mapping.get(norm(c), norm(c)) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text columns to ``timestamp_ntz`` (NULL where
    the text is not such a time)."""
    return df.withColumns({c: parse_timestamp_text(col(c)) for c in columns})


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; casting a double to an integer type truncates toward zero."""
    return df.withColumns({c: col(c).cast(t) for c, t in types.items()})


def drop_value(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Remove rows whose ``column`` equals ``value``; nulls stay."""
    return df.filter(~col(column).eqNullSafe(F.lit(value)))


def drop_where_all(df: DataFrame, conditions: Iterable[tuple[str, Any]]) -> DataFrame:
    """Remove rows that match every ``(column, value)`` pair; a null never matches."""
    match = F.lit(True)
    for c, v in conditions:
        match = match & col(c).eqNullSafe(F.lit(v))
    return df.filter(~match)


def filter_date_range(df: DataFrame, column: str, lower: str | None = None, upper: str | None = None) -> DataFrame:
    """Keep rows whose timestamp lies on whole days from ``lower`` to ``upper``,
    both inclusive (``yyyy-MM-dd``); either bound may be omitted."""
    c = col(column)
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (c >= F.to_timestamp_ntz(F.lit(lower + " 00:00:00")))
    if upper is not None:
        cond = cond & (c < F.to_timestamp_ntz(F.date_format(F.date_add(F.lit(upper).cast("date"), 1), "yyyy-MM-dd HH:mm:ss")))
    return df.filter(cond)


def drop_total_mismatch(df: DataFrame, parts: list[str], total: str, tolerance: float = 1e-6) -> DataFrame:
    """Remove rows whose parts (nulls as 0) differ from the total by more than
    ``tolerance``; a null total is kept."""
    return df.filter(~total_mismatch([col(p) for p in parts], col(total), tolerance))


def enforce_domain(df: DataFrame, column: str, total: str, allowed: Iterable[float]) -> DataFrame:
    """A value outside ``allowed`` (null included) is taken off ``total`` and set
    to 0.  Both new values are computed from the old row."""
    c = col(column)
    invalid = ~F.coalesce(c.isin([float(v) for v in allowed]), F.lit(False))
    return df.withColumns({
        total: F.when(invalid, col(total) - c).otherwise(col(total)),
        column: F.when(invalid, F.lit(0.0)).otherwise(c),
    })


def set_where_equal(df: DataFrame, condition_column: str, condition_value: Any, target: str, value: Any) -> DataFrame:
    """Set ``target`` to ``value`` where ``condition_column`` equals ``condition_value``."""
    return df.withColumn(
        target,
        F.when(col(condition_column).eqNullSafe(F.lit(condition_value)), F.lit(value)).otherwise(col(target)),
    )


def update_where(df: DataFrame, condition: Column | None, updates: Mapping[str, Any]) -> DataFrame:
    """Set several columns where ``condition`` holds on the old row; no condition
    means no change."""
    if condition is None:
        return df
    hit = F.coalesce(condition, F.lit(False))
    return df.withColumns({
        c: F.when(hit, v if isinstance(v, Column) else F.lit(v)).otherwise(col(c))
        for c, v in updates.items()
    })


def replace_value(df: DataFrame, column: str, old: Any, new: Any) -> tuple[DataFrame, list[tuple[str, str, str]]]:
    """Replace one value and return the lookup row that records it."""
    out = df.withColumn(column, F.when(col(column).eqNullSafe(F.lit(old)), F.lit(new)).otherwise(col(column)))
    return out, [(column, _text(old), _text(new))]


def fix_value(df: DataFrame, column: str, old: Any, new: Any) -> DataFrame:
    """Replace one value without recording it."""
    return replace_value(df, column, old, new)[0]


def make_positive(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Absolute values of the listed columns; nulls stay null."""
    return df.withColumns({c: F.abs(col(c)) for c in columns})


def _text(value: Any) -> str:
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)
