"""Column profiles as long tables.

Each profile is a single aggregate over the table, however many columns it
covers (one scan), turned into one row per column with ``inline``.  Partial
aggregation keeps the shuffle to one small buffer per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.functions.columns import col, is_missing, is_null_or_nan
from tripforge.functions.stats import skewness_corrected, total_mismatch
from tripforge.operators.quantiles import fit_quantiles

# Sketch size for approximate distinct counts: 2^14 registers, about 0.8% error.
HLL_LG_K = 14


def _long_table(agg_row: DataFrame, specs: list[tuple[str, list[tuple[str, str]]]],
                schema: list[tuple[str, str]]) -> DataFrame:
    """Rearrange a one-row aggregate into one row per label.

    ``specs`` holds, per output row, its label and the aggregate column names
    of its fields; ``schema`` names and types the fields (label first)."""
    structs = []
    for label, fields in specs:
        members = [F.lit(label).cast(schema[0][1]).alias(schema[0][0])]
        for (name, dtype), src in zip(schema[1:], fields):
            members.append(F.col(src).cast(dtype).alias(name) if src is not None else F.lit(None).cast(dtype).alias(name))
        structs.append(F.struct(*members))
    return agg_row.select(F.inline(F.array(*structs)))


def profile_counts(df: DataFrame) -> DataFrame:
    """Rows and non-null values per column (empty text counts as present)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    specs = [(c, ["__rows", f"c{i}"]) for i, c in enumerate(df.columns)]
    return _long_table(df.agg(*aggs), specs, [("column_name", "string"), ("row_count", "long"), ("non_null_count", "long")])


def _normalized(df: DataFrame, name: str) -> Column:
    """Values compared by value: -0.0 and 0.0 are one number."""
    c = col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return c + F.lit(0.0)
    return c


def profile_distinct(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values per column, in one scan.

    Each row is unpivoted into (column index, value as text) pairs; the pairs
    are made distinct with a partially aggregated hash aggregate and counted
    per column.  This hashes one narrow key per value, instead of the wide
    one-column-per-aggregate rows that many ``count(DISTINCT ...)`` produce.
    Numbers are compared by value (``-0.0`` equals ``0.0``); the text form of
    a double is exact."""
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), _normalized(df, c).cast("string").alias("v")) for i, c in enumerate(df.columns)
    ])).alias("p")).select("p.*").filter(F.col("v").isNotNull())
    counts = pairs.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "i int, column_name string")
    # counts has at most one row per column
    return names.join(F.broadcast(counts), "i", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("distinct_count"))


def _sketch_input(df: DataFrame, name: str) -> Column:
    """What a distinct-count sketch sees for one column: text tagged so that
    the empty string counts as a value; other types as a 64-bit hash of the
    value (numbers compared by value), which keeps the sketch's input cheap."""
    c = col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        return F.concat(F.lit("#"), c)
    return F.when(c.isNotNull(), F.xxhash64(_normalized(df, name)))


def approx_distinct_profile(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null values per column from mergeable HLL sketches.

    Small sets stay exact because the sketch keeps individual hashed coupons
    until it fills up (64-bit hashes of distinct values practically never
    collide)."""
    aggs = [F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)), F.lit(0)).alias(f"c{i}")
            for i, c in enumerate(df.columns)]
    specs = [(c, [f"c{i}"]) for i, c in enumerate(df.columns)]
    return _long_table(df.agg(*aggs), specs, [("column_name", "string"), ("approx_distinct", "long")])


def profile_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    aggs, quartiles = [], fit_quantiles(df, columns, [0.25, 0.5, 0.75])
    for i, c in enumerate(columns):
        x = col(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    row = df.agg(*aggs).withColumns({f"q{i}_{j}": F.lit(q) for i, c in enumerate(columns) for j, q in enumerate(quartiles[c] or [None] * 3)})
    specs = [(c, [f"n{i}", f"mean{i}", f"std{i}", f"min{i}", f"q{i}_0", f"q{i}_1", f"q{i}_2", f"max{i}"])
             for i, c in enumerate(columns)]
    schema = [("column_name", "string"), ("count", "long"), ("mean", "double"), ("std", "double"),
              ("min", "double"), ("q25", "double"), ("q50", "double"), ("q75", "double"), ("max", "double")]
    return _long_table(row, specs, schema)


def column_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """Interpolated quantiles per column and probability, one scan."""
    found = fit_quantiles(df, columns, probabilities)
    rows = [(c, float(p), q) for c in columns for p, q in zip(probabilities, found[c] or [None] * len(probabilities))]
    return df.sparkSession.createDataFrame(rows, "column_name string, probability double, value double")


def skewness_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    row = df.agg(*[skewness_corrected(col(c)).alias(f"s{i}") for i, c in enumerate(columns)])
    specs = [(c, [f"s{i}"]) for i, c in enumerate(columns)]
    return _long_table(row, specs, [("column_name", "string"), ("skewness", "double")])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over the rows where both are
    present; null for fewer than two such rows or a constant column on them.

    Pairwise-complete statistics are assembled from per-null-pattern sums:
    rows are grouped by which columns are null (at most 2^k patterns for k
    columns, in practice a handful) and each group keeps count, sums, sums of
    squares and cross products of the values shifted by the column means,
    plus minima and maxima.  A pair's statistics are the sum over the
    patterns where both columns are present.  Two scans, about k^2/2 plain
    sums instead of one streaming-moment aggregate per pair, and a small
    pattern table is all that reaches the driver."""
    k = len(columns)
    spark = df.sparkSession
    schema = "column_a string, column_b string, correlation double"
    means = df.agg(*[F.avg(col(c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    shifted = [(col(c) - F.lit(float(means[f"m{i}"] or 0.0))) for i, c in enumerate(columns)]
    mask = sum((F.when(col(c).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(columns)),
               F.lit(0)).alias("mask")
    x = [F.coalesce(e, F.lit(0.0)) for e in shifted]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i]).alias(f"s{i}") for i in range(k)]
    aggs += [F.min(col(c)).alias(f"lo{i}") for i, c in enumerate(columns)]
    aggs += [F.max(col(c)).alias(f"hi{i}") for i, c in enumerate(columns)]
    aggs += [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
    patterns = df.groupBy(mask).agg(*aggs).collect()

    n = np.zeros((k, k))
    sa = np.zeros((k, k))
    cross = np.zeros((k, k))
    sq_a = np.zeros((k, k))
    lo = np.full((k, k), np.inf)
    hi = np.full((k, k), -np.inf)
    for r in patterns:
        present = [i for i in range(k) if r["mask"] >> i & 1]
        for a in present:
            for b in present:
                n[a, b] += r["n"]
                sa[a, b] += r[f"s{a}"]
                cross[a, b] += r[f"p{min(a, b)}_{max(a, b)}"]
                sq_a[a, b] += r[f"p{a}_{a}"]
                lo[a, b] = min(lo[a, b], r[f"lo{a}"])
                hi[a, b] = max(hi[a, b], r[f"hi{a}"])
    out = []
    for a in range(k):
        for b in range(k):
            value = None
            if n[a, b] >= 2 and lo[a, b] < hi[a, b] and lo[b, a] < hi[b, a]:
                m = n[a, b]
                cov = cross[a, b] - sa[a, b] * sa[b, a] / m
                var_a = sq_a[a, b] - sa[a, b] ** 2 / m
                var_b = sq_a[b, a] - sa[b, a] ** 2 / m
                if var_a > 0 and var_b > 0:
                    value = float(max(-1.0, min(1.0, cov / np.sqrt(var_a * var_b))))
            out.append((columns[a], columns[b], value))
    return spark.createDataFrame(out, schema)


def key_candidates(df: DataFrame) -> DataFrame:
    """Columns never null and never repeated: as many distinct values as rows."""
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    # one row each: the row count, and a count per column
    return profile_distinct(df).join(F.broadcast(rows), F.col("distinct_count") == F.col("rows")).filter("rows > 0").select("column_name")


def null_percentage(df: DataFrame) -> DataFrame:
    """Percent null (NaN included) for the columns that have any nulls."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_null_or_nan(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("nulls"),
                 F.try_divide(F.lit(100.0) * F.col(f"c{i}"), F.col("__rows")).alias("null_percentage"))
        for i, c in enumerate(df.columns)
    ]
    return row.select(F.inline(F.array(*structs))).filter(F.col("nulls") > 0).select("column_name", "null_percentage")


def missing_percentage(df: DataFrame) -> DataFrame:
    """Percent of rows null or, for text, empty; null everywhere for an empty table."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"),
                 F.try_divide(F.lit(100.0) * F.col(f"c{i}"), F.col("__rows")).alias("missing_percentage"))
        for i, c in enumerate(df.columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value, most frequent first."""
    return (
        df.filter(col(column).isNotNull()).groupBy(col(column)).agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), col(column))
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values per column, null included, as ``(column_name, value)`` text."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*").distinct()


def column_modes(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Most frequent non-null value of each column (smallest on a tie), in one
    row named by ``columns`` (source -> output name)."""
    return df.agg(*[F.mode(col(c), True).alias(out) for c, out in columns.items()])


def rule_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows breaking each rule, all rules in one scan; a null test does not count."""
    row = df.agg(*[F.count_if(F.coalesce(r, F.lit(False))).alias(f"r{i}") for i, r in enumerate(rules.values())])
    specs = [(name, [f"r{i}"]) for i, name in enumerate(rules)]
    return _long_table(row, specs, [("rule", "string"), ("row_count", "long")])


def total_mismatch_count(df: DataFrame, parts: Sequence[str], total: str, tolerance: float = 1e-6,
                         name: str = "mismatch_count") -> DataFrame:
    mismatch = total_mismatch([col(p) for p in parts], col(total), tolerance)
    return df.agg(F.count_if(mismatch).cast("long").alias(name))
