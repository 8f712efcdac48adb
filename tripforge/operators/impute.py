"""Missing-value imputation.  Logged operators return their lookup rows
``(column_name, original_value, new_value)`` next to the DataFrame."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.functions.columns import col
from tripforge.operators.quantiles import fit_quantiles

NULL_TEXT = "null/nan"

LookupRows = list[tuple[str, str, str]]


def lookup_text(value: Any) -> str:
    """Render a statistic the way the lookup table stores it."""
    if value is None:
        return "None"
    if isinstance(value, float) and value.is_integer():
        return str(int(value))
    return str(value)


def fit_statistic(df: DataFrame, column: str, method: str = "mean", where: Column | None = None) -> Any:
    """Mean, median or mode (smallest on ties) of the non-null values, optionally
    only over rows where ``where`` holds.  One aggregate; None if undefined."""
    c = col(column)
    if where is not None:
        c = F.when(where, c)
    if method == "mean":
        expr = F.avg(c)
    elif method == "median":
        found = fit_quantiles(df.select(c.alias("x")), ["x"], [0.5])["x"]
        return found[0] if found else None
    elif method == "mode":
        expr = F.mode(c, True)
    else:
        raise ValueError("method must be one of 'mean', 'median' or 'mode'")
    return df.agg(expr.alias("stat")).first()["stat"]


def impute_statistic(df: DataFrame, column: str, method: str = "mean") -> tuple[DataFrame, LookupRows]:
    """Fill nulls with the column's mean, median or mode.  A column without
    values is left unchanged and logs nothing."""
    value = fit_statistic(df, column, method)
    if value is None:
        return df, []
    out = df.withColumn(column, F.coalesce(col(column), F.lit(value).cast(df.schema[column].dataType)))
    return out, [(column, NULL_TEXT, lookup_text(value))]


def fill_zero(df: DataFrame, column: str) -> tuple[DataFrame, LookupRows]:
    out = df.withColumn(column, F.coalesce(col(column), F.lit(0).cast(df.schema[column].dataType)))
    return out, [(column, NULL_TEXT, "0")]


def fill_category(df: DataFrame, column: str, label: str) -> tuple[DataFrame, LookupRows]:
    out = df.withColumn(column, F.coalesce(col(column), F.lit(label)))
    return out, [(column, NULL_TEXT, label)]


def impute_placeholder(df: DataFrame, column: str, placeholder: Any, method: str = "mean") -> tuple[DataFrame, LookupRows]:
    """Replace ``placeholder`` with the statistic of the other non-null values;
    nulls are untouched.  Nothing changes if no other value exists."""
    value = fit_statistic(df, column, method, where=~col(column).eqNullSafe(F.lit(placeholder)))
    if value is None:
        return df, []
    out = df.withColumn(
        column,
        F.when(col(column).eqNullSafe(F.lit(placeholder)), F.lit(value)).otherwise(col(column)),
    )
    return out, [(column, lookup_text(placeholder), lookup_text(value))]


def fill_where(df: DataFrame, column: str, condition: Column, value: Any) -> DataFrame:
    """Fill nulls only on rows where ``condition`` holds."""
    hit = F.coalesce(condition, F.lit(False)) & col(column).isNull()
    return df.withColumn(column, F.when(hit, F.lit(value)).otherwise(col(column)))


def fill_by_type(df: DataFrame, number: Any = 0, text: str = "Unknown") -> DataFrame:
    """Numeric nulls become ``number``, string nulls ``text``; empty strings and
    other types are unchanged."""
    fills = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.NumericType):
            fills[f.name] = F.coalesce(col(f.name), F.lit(number).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType):
            fills[f.name] = F.coalesce(col(f.name), F.lit(text))
    return df.withColumns(fills) if fills else df
