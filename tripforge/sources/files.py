"""File scans, sinks and write-once stage tables.

Paths are URIs on whatever file system the cluster uses; existence checks go
through Hadoop's FileSystem so that they work for HDFS and object stores
alike.  A table counts as complete only when the output committer has
written its ``_SUCCESS`` marker, i.e. after the whole write job committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripforge.functions.columns import col, nan_to_null
from tripforge.sources.tables import ZONE_COORDINATES


# How CSV files are written and read: quotes inside text are doubled, spaces and line breaks stay as they are.
_CSV = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Stands for null while a file is read, where null is an empty field and empty text is ``""``.
_CSV_NULL = "\\N"
# Starts text that no CSV reader keeps as it is, followed by its UTF-8 bytes in base64.
_CSV_CODED = _CSV_NULL + ":"

# Rows of one exported file.  A file with line breaks in its text is read by one task.
CSV_FILE_ROWS = 1_000_000


def _text_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True,
             by_position: bool = False) -> DataFrame:
    """CSV with a header row, which has to name the columns of ``schema`` unless
    they are taken ``by_position``; types are inferred when no schema is given.

    An empty field is null and ``""`` is empty text.  What :func:`csv_sink`
    wrote comes back unchanged.  ``multi_line=False`` lets Spark split very
    large files whose text holds no line breaks."""
    reader = spark.read.options(**_CSV, multiLine=multi_line, nullValue=_CSV_NULL, mode="FAILFAST")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", by_position)
    df = reader.csv(path)
    return df.withColumns({
        c: F.when(col(c).startswith(_CSV_CODED), F.decode(F.unbase64(F.substr(col(c), F.lit(len(_CSV_CODED) + 1))), "UTF-8")).otherwise(col(c))
        for c in _text_columns(df.schema)})


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def dimension_scan(spark: SparkSession, path: str, schema: T.StructType = ZONE_COORDINATES) -> DataFrame:
    """A keyed CSV whose first header cell is blank: columns are taken by
    position from ``schema``, and empty coordinates read as null."""
    return csv_scan(spark, path, schema, by_position=True)


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header row, losing nothing but NaN, which
    becomes null.

    Text is written as it is, with quotes where CSV needs them.  The one
    exception is text with a NUL character or a leading ``\\N``, which readers
    drop or take for null: it is written as ``\\N:`` and its bytes in base64."""
    df = nan_to_null(df)
    coded = {c: F.when(col(c).contains("\x00") | (col(c) == _CSV_NULL) | col(c).startswith(_CSV_CODED),
                       F.concat(F.lit(_CSV_CODED), F.base64(F.encode(col(c), "UTF-8")))).otherwise(col(c))
             for c in _text_columns(df.schema)}
    # A line that holds nothing at all would be skipped by readers.
    null = {"nullValue": _CSV_NULL} if len(df.columns) == 1 else {}
    (df.withColumns(coded).write.mode("overwrite").options(**_CSV, **null, timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
                                                           maxRecordsPerFile=CSV_FILE_ROWS).csv(path))


def dimension_sink(df: DataFrame, path: str) -> None:
    """Overwrite a keyed CSV: the first column is the key, and its header cell is blank."""
    csv_sink(df.withColumnRenamed(df.columns[0], " "), path)


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] | None = None, mode: str = "overwrite") -> None:
    """Write Snappy Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and continue from the written table.

    Unlike an RDD checkpoint, the Parquet copy keeps column pruning and
    filter pushdown for every later pass, and its lineage starts at the
    files, so a lost executor never recomputes what came before."""
    parquet_sink(df, path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a committed table (its ``_SUCCESS`` marker) exists at ``path``."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_once(spark: SparkSession, path: str, build: Callable[[], DataFrame],
               partition_by: Sequence[str] | None = None) -> tuple[DataFrame, bool]:
    """Reuse the committed table at ``path`` if there is one; otherwise build it,
    write it (replacing any uncommitted leftovers of a failed attempt) and read
    it back.  Returns the table and whether it was reused.

    Reading the written table back also cuts the lineage, so a lost executor
    later on never recomputes the stages before the write."""
    if is_complete(spark, path):
        return spark.read.parquet(path), True
    parquet_sink(build(), path, partition_by)
    return spark.read.parquet(path), False


class VersionedTable:
    """A table replaced by writing a new version beside the old ones.

    Versions are folders ``v000001``, ``v000002``, ... under ``root``; the
    latest committed one is current.  Nothing is deleted, so a reader of the
    previous version is never disturbed and a failed write leaves the
    current version in place."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        return [d for d in list_dirs(self.spark, self.root)
                if d.startswith("v") and is_complete(self.spark, f"{self.root}/{d}")]

    def current_path(self) -> str | None:
        versions = self.versions()
        return f"{self.root}/{versions[-1]}" if versions else None

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return self.spark.read.parquet(path) if path else None

    def replace(self, df: DataFrame) -> DataFrame:
        existing = [d for d in list_dirs(self.spark, self.root) if d.startswith("v")]
        number = max((int(d[1:]) for d in existing if d[1:].isdigit()), default=0) + 1
        path = f"{self.root}/v{number:06d}"
        parquet_sink(df, path)
        return self.spark.read.parquet(path)
