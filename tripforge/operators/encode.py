"""Categorical encoding and the lookup table that makes it auditable.

Vocabularies are built from the distinct values only (a partial aggregation),
never by ranking the fact table, and are joined back on the value.  Ranking a
vocabulary runs one window per encoded column over its distinct values, whose
number is bounded by the category count, not by the rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.operators.joins import is_small, join_dimension
from tripforge.sources.tables import LOOKUP

def snake(text: str) -> str:
    """``VeriFone Inc.`` -> ``verifone_inc``: the column-name form of a category."""
    return re.sub(r"[^0-9a-z]+", "_", text.lower()).strip("_")


def one_hot_vocabulary(df: DataFrame, column: str) -> list[str]:
    """The sorted distinct non-null values of a column.  Each becomes a column of
    the encoded table, so a column of free text should not be encoded this way."""
    values = df.select(col(column).alias("v")).filter(F.col("v").isNotNull()).distinct()
    return sorted(r["v"] for r in values.collect())


def encode_one_hot(df: DataFrame, column: str, categories: Sequence[str] | None = None,
                   drop_first: bool = True, names: str = "snake") -> DataFrame:
    """Replace ``column`` by 0.0/1.0 flags, one per sorted category, the first
    dropped.  Flags are ``{column}_{category}`` with the category in snake case
    (``names="snake"``) or verbatim (``names="raw"``).  Categories whose flags
    have the same name share it.  Null and unseen values give all zeros."""
    cats = sorted(categories) if categories is not None else one_hot_vocabulary(df, column)
    kept = cats[1:] if drop_first else cats
    c = col(column)
    flags: dict[str, list[str]] = {}
    for cat in kept:
        flags.setdefault(f"{column}_{snake(cat) if names == 'snake' else cat}", []).append(cat)
    cols = [col(x) for x in df.columns if x != column] + [
        F.coalesce(c.isin(same), F.lit(False)).cast("double").alias(name) for name, same in flags.items()]
    return df.select(*cols)


def decode_one_hot(flags: Sequence[tuple[str, str]], default: str) -> Column:
    """The first category whose flag equals 1, else the dropped ``default``."""
    expr = None
    for flag, label in flags:
        cond = col(flag) == F.lit(1.0)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def label_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, its distinct non-null values sorted by code point with codes
    0, 1, 2, ... as lookup rows ``(column_name, original_value, new_value)``."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("original_value"))
        for c in columns
    ])).alias("p")).select("p.*").filter(F.col("original_value").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy("original_value")
    return pairs.select(
        "column_name", "original_value",
        (F.row_number().over(w) - 1).cast("string").alias("new_value"),
    )


def encode_with_vocabulary(df: DataFrame, vocabulary: DataFrame, columns: Sequence[str],
                           suffix: str = "", code_type: str = "int", key: str = "column_name",
                           value: str = "original_value", code: str = "new_value") -> DataFrame:
    """Replace each column's values by their codes from ``vocabulary`` (left
    join: a value without a code gets null).  With a ``suffix`` the code goes
    to ``{column}{suffix}`` and the source column is dropped."""
    out = df
    small = is_small(vocabulary)
    for c in columns:
        slice_ = vocabulary.filter(F.col(key) == F.lit(c)).select(
            F.col(value).alias("__value"), F.col(code).cast(code_type).alias("__code"))
        out = join_dimension(out, slice_, col(c).cast("string") == F.col("__value"), small=small)
        target = f"{c}{suffix}"
        names = [x for x in out.columns if x not in ("__value", "__code")]
        if suffix:
            out = out.select(*[col(x) for x in names if x != c], F.col("__code").alias(target))
        else:
            out = out.select(*[F.col("__code").alias(x) if x == c else col(x) for x in names])
    return out


def frequency_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column, every distinct value (nulls excluded) ranked by descending
    row count, ties by value: lookup rows ``(feature, old_value, new_value)``."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), col(c).cast("string").alias("old_value"))
        for c in columns
    ])).alias("p")).select("p.*").filter(F.col("old_value").isNotNull())
    counts = pairs.groupBy("feature", "old_value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("old_value").asc())
    return counts.select("feature", "old_value", (F.row_number().over(w) - 1).cast("string").alias("new_value"))


def encode_frequency(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Frequency-rank encode ``columns`` into double ``{column}_encoded`` columns
    (sources dropped) and return the code lookup.  Nulls must be filled first."""
    vocab = frequency_vocabulary(df, columns)
    encoded = encode_with_vocabulary(df, vocab, columns, suffix="_encoded", code_type="double",
                                     key="feature", value="old_value", code="new_value")
    return encoded, vocab


def lookup_view(lookup: DataFrame, column_name: str, with_city: bool = False) -> DataFrame:
    """One column's slice of the lookup with integer codes; rows whose code is
    not an integer are ignored.  Optionally adds the borough as ``city_name``."""
    rows = lookup.filter(F.col("column_name") == F.lit(column_name)).select(
        F.col("new_value").try_cast("int").alias("encoded_value"), F.col("original_value"))
    rows = rows.filter(F.col("encoded_value").isNotNull())
    if with_city:
        rows = rows.withColumn("city_name", F.substring_index(F.col("original_value"), ",", 1))
    return rows


def lookup_frame(spark: SparkSession, rows: Iterable[tuple[str, str, str]], *frames: DataFrame) -> DataFrame:
    """Collect logged imputations and replacements (scalar rows) and code
    vocabularies (frames) into one long lookup table.  Every entry is kept."""
    out = spark.createDataFrame(list(rows), LOOKUP)
    for f in frames:
        out = out.unionByName(f.select(*[F.col(c).cast("string") for c in LOOKUP.fieldNames()]))
    return out
