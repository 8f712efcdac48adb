"""Intermediate tables of one run, written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripforge.session import scratch_dir


class Scratch:
    """Keeps the intermediate tables of one run of ``job`` under the shared folder.

    Writing a table and reading it back cuts its lineage and computes it once;
    the copy outlives any executor.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._count = spark, scratch_dir(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table."""
        self._count += 1
        path = f"{self._folder}/{self._count}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
