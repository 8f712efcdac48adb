"""Loading finished tables into the warehouse exactly once.

A warehouse table is a Parquet folder under the warehouse root, registered
in the session catalog as an external table when a database is named.  An
existing committed table is neither replaced nor appended to and raises no
error, so rerunning a job is harmless; a table is recorded complete only by
the committer's marker written after its load succeeded, so a failed load
is retried on the next run instead of being skipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.sources.files import is_complete, parquet_sink


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def load_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                database: str | None = None) -> DataFrame:
    """Create each table once under ``root``; report ``(table_name, row_count)``
    of what the tables hold after the load."""
    counts = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if not is_complete(spark, path):
            parquet_sink(df, path)
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{_quote(name)} USING parquet LOCATION '{path}'")
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), F.col("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
