"""Text and column helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    """Reference a column by its exact name, even with spaces, dots or hyphens."""
    return F.col("`" + name.replace("`", "``") + "`")


def borough(location: Column) -> Column:
    """The borough of a ``Borough,Zone`` text: everything before the first comma."""
    return F.substring_index(location, ",", 1)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, so that one spelling of
    "missing" remains."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({c: F.nanvl(col(c), F.lit(None).cast("double")) for c in doubles})


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or for text columns the empty string."""
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def is_null_or_nan(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()
