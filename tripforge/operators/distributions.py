"""Chart-ready distribution tables: histograms, grid counts, kernel density
and box-plot numbers, computed as aggregations instead of drawn points.

The range of a column is fitted in one aggregate; bins are then assigned per
row with literal edges and counted with a partially aggregated group-by, so
the shuffle carries one counter per bin and task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.functions.columns import col
from tripforge.operators.quantiles import fit_quantiles


def left_closed_bin(v: Column, lo: float, hi: float, k: int) -> Column:
    """Bin 1..k of equal width on [lo, hi]: bin c holds lo+(c-1)w <= v < lo+cw,
    and bin k also holds hi.  Every value is in bin 1 when hi == lo.

    The bin is estimated by division and then corrected against the exact
    edges ``lo + i*w`` so that values on an edge land where the edge says."""
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    w = (hi - lo) / k
    est = F.floor((v - F.lit(lo)) / F.lit(w)).cast("int") + 1
    est = F.least(F.greatest(est, F.lit(1)), F.lit(k))
    lower_edge = F.lit(lo) + (est - 1).cast("double") * F.lit(w)
    upper_edge = F.lit(lo) + est.cast("double") * F.lit(w)
    fixed = (
        F.when((est > 1) & (v < lower_edge), est - 1)
        .when((est < k) & (v >= upper_edge), est + 1)
        .otherwise(est)
    )
    return F.when(v.isNotNull(), fixed)


def _no_bins(spark: SparkSession, count_name: str) -> DataFrame:
    return spark.createDataFrame([], f"bin int, bin_start double, bin_end double, {count_name} bigint")


def _bins_frame(spark: SparkSession, lo: float, hi: float, k: int) -> DataFrame:
    """One row per bin with its edges, generated on the cluster."""
    w = (hi - lo) / k
    return spark.range(1, k + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + (F.col("id") - 1).cast("double") * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + F.col("id").cast("double") * F.lit(w)).alias("bin_end"),
    )


def _counts_on_bins(df: DataFrame, column: str, lo: float, hi: float, k: int, count_name: str) -> DataFrame:
    counts = (
        df.select(left_closed_bin(col(column), lo, hi, k).alias("bin"))
        .filter(F.col("bin").isNotNull())
        .groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    )
    bins = _bins_frame(df.sparkSession, lo, hi, k)
    return (
        bins.join(counts, "bin", "left")
        .select("bin", "bin_start", "bin_end", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))
    )


def value_ranges(df: DataFrame, columns: Sequence[str]) -> dict:
    """Minimum and maximum of several columns in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(col(c)).alias(f"lo{i}"), F.max(col(c)).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def histogram(df: DataFrame, column: str, bins: int, count_name: str = "count",
              value_range: tuple | None = None) -> DataFrame:
    """All ``bins`` equal-width bins between the minimum and maximum, empty bins
    with count 0.  A ``value_range`` (min, max) fitted beforehand saves a pass."""
    lo, hi = value_range if value_range is not None else value_ranges(df, [column])[column]
    if lo is None:
        return _no_bins(df.sparkSession, count_name)
    return _counts_on_bins(df, column, float(lo), float(hi), bins, count_name)


def histogram_edges(df: DataFrame, column: str, edges: Sequence[float], count_name: str = "count") -> DataFrame:
    """Counts per bin for explicit, increasing ``edges``: bin b holds
    edges[b-1] <= v < edges[b], the last bin also holds its upper edge, and
    values outside the edges are not counted.  Empty bins have count 0."""
    edges = [float(e) for e in edges]
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("edges must hold at least two increasing values")
    v = col(column)
    index = F.lit(0)
    for e in edges[1:-1]:
        index = index + (v >= F.lit(e)).cast("int")
    inside = (v >= F.lit(edges[0])) & (v <= F.lit(edges[-1]))
    counts = (df.select(F.when(inside, index + 1).alias("bin")).filter(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias(count_name)))
    bins = df.sparkSession.createDataFrame(
        [(i + 1, edges[i], edges[i + 1]) for i in range(len(edges) - 1)], "bin int, bin_start double, bin_end double")
    return bins.join(counts, "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def auto_bin_count(n: int, lo: float, hi: float, q1: float, q3: float) -> int:
    """Bin count for the narrower of the Sturges and Freedman-Diaconis widths
    (Sturges alone when the interquartile range is 0)."""
    r = hi - lo
    if r <= 0 or n == 0:
        return 1
    width = r / (math.log2(n) + 1)
    iqr = q3 - q1
    if iqr > 0:
        width = min(width, 2 * iqr * n ** (-1 / 3))
    return max(1, math.ceil(r / width))


def histogram_auto(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Histogram with an automatically chosen bin width."""
    x = col(column)
    row = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if not row["n"]:
        return _no_bins(df.sparkSession, count_name)
    lo, hi = float(row["lo"]), float(row["hi"])
    k = auto_bin_count(row["n"], lo, hi, *fit_quantiles(df, [column], [0.25, 0.75])[column])
    return _counts_on_bins(df, column, lo, hi, k, count_name)


def scatter_grid(df: DataFrame, x: str, y: str, k: int = 50, count_name: str = "count",
                 ranges: dict | None = None) -> DataFrame:
    """Joint distribution as counts of non-empty ``k`` x ``k`` grid cells.
    ``ranges`` ({column: (min, max)}) fitted beforehand saves a pass."""
    ranges = ranges if ranges is not None else value_ranges(df, [x, y])
    (xlo, xhi), (ylo, yhi) = ranges[x], ranges[y]
    if xlo is None or ylo is None:
        return df.sparkSession.createDataFrame(
            [], f"x_cell int, y_cell int, x_start double, y_start double, {count_name} bigint")
    xlo, xhi, ylo, yhi = float(xlo), float(xhi), float(ylo), float(yhi)
    xw = (xhi - xlo) / k
    yw = (yhi - ylo) / k
    cells = (
        df.select(left_closed_bin(col(x), xlo, xhi, k).alias("x_cell"),
                  left_closed_bin(col(y), ylo, yhi, k).alias("y_cell"))
        .filter(F.col("x_cell").isNotNull() & F.col("y_cell").isNotNull())
        .groupBy("x_cell", "y_cell").agg(F.count(F.lit(1)).alias(count_name))
    )
    return cells.select(
        "x_cell", "y_cell",
        (F.lit(xlo) + (F.col("x_cell") - 1).cast("double") * F.lit(xw)).alias("x_start"),
        (F.lit(ylo) + (F.col("y_cell") - 1).cast("double") * F.lit(yw)).alias("y_start"),
        F.col(count_name).cast("long").alias(count_name),
    )


def density_curve(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth ``s * n^(-1/5)`` on
    ``points`` evenly spaced grid points from min - 3h to max + 3h.

    Values are first reduced to (value, multiplicity) with a partial
    aggregation; each distinct value then adds its weighted kernel to every
    grid point of a literal grid array, and the contributions are summed per
    point (again partially aggregated).  The work grows with the number of
    distinct values times the grid size, not with the rows.  Returns no rows
    when there are fewer than two values or no spread."""
    x = col(column)
    row = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, s = row["n"], row["s"]
    spark = df.sparkSession
    if not n or n < 2 or s is None or s == 0:
        return spark.createDataFrame([], "point int, x double, density double")
    h = s * n ** (-1 / 5)
    start, stop = float(row["lo"]) - 3 * h, float(row["hi"]) + 3 * h
    step = (stop - start) / (points - 1)
    grid = [start + i * step for i in range(points)]
    grid[-1] = stop
    weights = df.filter(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    kernel = F.col("w") * F.exp(-((F.col("g") - F.col("v")) ** 2) / F.lit(2 * h * h))
    contributions = weights.select(F.posexplode(F.array(*[F.lit(g) for g in grid])).alias("i", "g"), "v", "w")
    norm = n * h * math.sqrt(2 * math.pi)
    return contributions.groupBy("i", "g").agg(F.sum(kernel).alias("k")).select(
        (F.col("i") + 1).cast("int").alias("point"), F.col("g").alias("x"),
        (F.col("k") / F.lit(norm)).alias("density"))


def box_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (the extreme values inside the 1.5*IQR fences) and
    the count of values strictly outside, per column: two scans in total."""
    quartiles = fit_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs, meta = [], []
    for i, c in enumerate(columns):
        q = quartiles[c]
        if q is None:
            meta.append((c, None, None, None, None, None))
            aggs += [F.lit(None).cast("double").alias(f"lo{i}"), F.lit(None).cast("double").alias(f"hi{i}"),
                     F.lit(0).cast("long").alias(f"out{i}")]
            continue
        q1, med, q3 = q
        lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        x = col(c)
        meta.append((c, q1, med, q3, lo_f, hi_f))
        aggs += [F.min(F.when(x >= F.lit(lo_f), x)).alias(f"lo{i}"), F.max(F.when(x <= F.lit(hi_f), x)).alias(f"hi{i}"),
                 F.count_if((x < F.lit(lo_f)) | (x > F.lit(hi_f))).alias(f"out{i}")]
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"),
                 F.lit(med).cast("double").alias("median"), F.lit(q3).cast("double").alias("q3"),
                 F.col(f"lo{i}").cast("double").alias("whisker_low"), F.col(f"hi{i}").cast("double").alias("whisker_high"),
                 F.col(f"out{i}").cast("long").alias("outlier_count"))
        for i, (c, q1, med, q3, _lo, _hi) in enumerate(meta)
    ]
    return row.select(F.inline(F.array(*structs)))
