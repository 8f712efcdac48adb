"""Streaming jobs over yellow trip files as they arrive.

* ``ingest``: a deduplicated trips table.  A key may be re-sent however late,
  so no watermark can expire it; instead of keeping every key ever seen in
  streaming state, each micro-batch anti-joins its keys against the keys
  already stored for the same pickup dates (reads of five columns from those
  dates' folders only) and writes its new trips into its own
  ``pickup_date/batch_id`` partitions.  Replaying a batch after a restart
  overwrites exactly those partitions, so trips are neither lost nor
  repeated.
* ``hourly_borough_counts``: running trip counts per pickup hour and borough.
  Rows outside the month are clock errors and are filtered out before any
  event-time logic.  No watermark either: the result must be final however
  late a row arrives, and the state is bounded by hours x boroughs, not by
  rows.  Each micro-batch publishes the complete (small) result as a new
  version under its batch id, which makes a replayed batch harmless.
* ``late_arrival_audit``: flags trips whose pickup lies well before the
  latest pickup that arrived earlier in the feed, in arrival order (file
  time, file name, row position).  The running maximum is a parallel prefix
  scan: per-chunk maxima are scanned in order (one small row per chunk of
  rows), then rows within a chunk.  Per-batch outputs are written under the
  batch id, so a replayed batch overwrites itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripforge.functions.columns import borough
from tripforge.functions.dates import epoch_micros
from tripforge.plans.yellow_trips import BUSINESS_KEY
from tripforge.session import job_dir
from tripforge.sources.files import is_complete, list_dirs, path_exists
from tripforge.sources.tables import YELLOW_RAW

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# The month whose trips are counted; pickups outside it are clock errors.
MONTH_START = "2016-01-01 00:00:00"
MONTH_END = "2016-02-01 00:00:00"

# Rows per chunk of the arrival-order prefix scan.
CHUNK_ROWS = 1_000_000

# A trip is late when it arrives this many minutes behind the feed's latest pickup.
LATE_MINUTES = 60.0


def read_trip_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Yellow trip files arriving in ``source_dir`` (optionally only names
    matching ``file_glob``), read with the declared schema."""
    reader = spark.readStream.schema(YELLOW_RAW)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def table_glob(data_dir: str, table: str) -> str:
    """A path that matches only the stored table, be it one file or a folder of
    files: a file stream takes a single file only by pattern."""
    return f"{data_dir}/{table}.parque[t]"


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _in_month(ts):
    return (ts >= F.to_timestamp_ntz(F.lit(MONTH_START))) & (ts < F.to_timestamp_ntz(F.lit(MONTH_END)))


def _run(query: StreamingQuery, until_done: bool) -> StreamingQuery:
    if until_done:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- deduplicated ingest

# Layout of the ingested table: pickup_date=D/batch_id=N folders.
INGESTED_SCHEMA = T.StructType(YELLOW_RAW.fields + [
    T.StructField("pickup_date", T.DateType(), True), T.StructField("batch_id", T.LongType(), True)])

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _committed_keys(spark: SparkSession, table_path: str, batch_id: int, dates: list) -> DataFrame | None:
    """Business keys written by earlier batches on the given pickup dates.

    Only the folders of those dates are listed and read (five key columns),
    so the cost follows the days a batch touches, not the table's history."""
    folders = [f"{table_path}/pickup_date={NULL_PARTITION if d is None else d.isoformat()}" for d in dates]
    folders = [f for f in folders if path_exists(spark, f)]
    if not folders:
        return None
    stored = spark.read.schema(INGESTED_SCHEMA).option("basePath", table_path).parquet(*folders)
    return stored.filter(F.col("batch_id") < batch_id).select(*BUSINESS_KEY)


def merge_new_trips(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Append the batch's trips whose business key is new.

    Keys are deduplicated within the batch, then anti-joined (nulls equal)
    against the keys already stored for the same pickup dates.  The batch
    writes only its own ``batch_id`` partitions (dynamic overwrite), so a
    replay after a restart replaces exactly what the failed attempt wrote and
    no trip is stored twice; the state is the table itself, not an
    ever-growing in-memory key set.  The rebalance hint groups rows by date
    before the write (few files per date) while adaptive execution splits a
    date that holds a large share of the batch."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(BUSINESS_KEY).withColumns({
        "pickup_date": F.to_date("tpep_pickup_datetime"), "batch_id": F.lit(batch_id).cast("long")})
    dates = [r[0] for r in fresh.select("pickup_date").distinct().collect()]
    if not dates:
        return
    stored = _committed_keys(spark, table_path, batch_id, dates)
    if stored is not None:
        on = [fresh[k].eqNullSafe(stored[k]) for k in BUSINESS_KEY]
        fresh = fresh.join(stored, on, "left_anti")
    (fresh.hint("rebalance", "pickup_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pickup_date", "batch_id").parquet(table_path))


def ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None) -> StreamingQuery:
    """Keep one row per business key in ``table_path`` as trip files arrive."""
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: merge_new_trips(batch, batch_id, table_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return _run(writer.start(), available_now)


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested trips with their original columns; none before a trip has arrived."""
    if not list_dirs(spark, table_path):
        return spark.createDataFrame([], YELLOW_RAW)
    return spark.read.schema(INGESTED_SCHEMA).parquet(table_path).select(*YELLOW_RAW.fieldNames())


def yellow_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated trips table after the yellow files have streamed in."""
    root = job_dir(spark, "yellow_stream_ingest")
    ingest(read_trip_stream(spark, table_glob(data_dir, "yellow_trips")), f"{root}/trips", f"{root}/checkpoint")
    return read_ingested(spark, f"{root}/trips")


# ---------------------------------------------------------------- hourly counts per borough

def hourly_borough_counts(stream: DataFrame) -> DataFrame:
    kept = stream.filter(_in_month(F.col("tpep_pickup_datetime")))
    return kept.groupBy(F.window("tpep_pickup_datetime", "1 hour").alias("w"),
                        borough(F.col("pu_location")).alias("borough")).agg(F.count(F.lit(1)).alias("trip_count"))


def maintain_hourly_borough_counts(stream: DataFrame, table_path: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """After every micro-batch, publish the complete running counts as a new
    version ``table_path/batch_id=N``; :func:`read_hourly_counts` reads the
    latest committed one.  A replayed batch rewrites only its own version."""
    _use_rocksdb(stream.sparkSession)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), "borough", "trip_count")
         .write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}"))

    writer = (hourly_borough_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)


def read_hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest published running counts."""
    versions = [d for d in list_dirs(spark, table_path) if d.startswith("batch_id=")
                and is_complete(spark, f"{table_path}/{d}")]
    if not versions:
        return spark.createDataFrame([], "window_start timestamp_ntz, borough string, trip_count bigint")
    latest = max(versions, key=lambda d: int(d.split("=")[1]))
    return spark.read.parquet(f"{table_path}/{latest}")


def stream_hourly_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour and borough once all yellow files have arrived."""
    root = job_dir(spark, "stream_hourly_borough_counts")
    maintain_hourly_borough_counts(read_trip_stream(spark, table_glob(data_dir, "yellow_trips")),
                                   f"{root}/counts", f"{root}/checkpoint")
    return read_hourly_counts(spark, f"{root}/counts")


# ---------------------------------------------------------------- late arrival audit

def _arrival(stream: DataFrame) -> DataFrame:
    return stream.select(
        "*",
        F.col("_metadata.file_modification_time").alias("arrival_file_time"),
        F.col("_metadata.file_name").alias("arrival_file"),
        F.col("_metadata.row_index").alias("arrival_row"),
    )


def _latest_state(spark: SparkSession, state_root: str, batch_id: int) -> float | None:
    """The feed's latest pickup (epoch seconds) after the batches before ``batch_id``."""
    done = [d for d in list_dirs(spark, state_root) if d.startswith("batch_id=")]
    earlier = sorted(int(d.split("=")[1]) for d in done if int(d.split("=")[1]) < batch_id)
    if not earlier:
        return None
    row = spark.read.parquet(f"{state_root}/batch_id={earlier[-1]}").first()
    return None if row is None else row["latest"]


def flag_late(batch: DataFrame, prior_latest: float | None, late_minutes: float = LATE_MINUTES,
              chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Lateness of each trip behind the latest pickup that arrived before it
    (earlier batches included via ``prior_latest``).

    Pickups outside the month are clock errors: they stay in the result, but
    neither set the latest pickup nor count as late."""
    t = F.when(_in_month(F.col("tpep_pickup_datetime")), epoch_micros(F.col("tpep_pickup_datetime")) / F.lit(1e6))
    valid = batch.withColumns({
        "__t": t, "__chunk": F.floor(F.col("arrival_row") / F.lit(chunk_rows))})
    order = ["arrival_file_time", "arrival_file", "__chunk"]
    chunks = valid.groupBy(*order).agg(F.max("__t").alias("__chunk_max"))
    before_chunk = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(*order, F.max("__chunk_max").over(before_chunk).alias("__prev_chunks"))
    in_chunk = Window.partitionBy(*order).orderBy("arrival_row").rowsBetween(Window.unboundedPreceding, -1)
    rows = valid.withColumn("__prev_rows", F.max("__t").over(in_chunk)).join(chunks, order, "left")
    latest = F.greatest(F.col("__prev_rows"), F.col("__prev_chunks"),
                        F.lit(prior_latest).cast("double"))
    lateness = (latest - F.col("__t")) / F.lit(60.0)
    return rows.select(
        *[c for c in YELLOW_RAW.fieldNames()], "arrival_file", "arrival_row",
        F.when(F.col("__t").isNotNull(), F.greatest(lateness, F.lit(0.0))).alias("lateness_minutes"),
        F.coalesce(lateness > F.lit(late_minutes), F.lit(False)).alias("is_late"),
    )


def audit_late_arrivals(stream: DataFrame, out_root: str, checkpoint: str, late_minutes: float = LATE_MINUTES,
                        available_now: bool = True) -> StreamingQuery:
    """Write per batch the late trips and the per-vendor counts under
    ``out_root/late`` and ``out_root/vendor_counts``, and carry the feed's
    latest pickup in ``out_root/state``."""
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        prior = _latest_state(spark, f"{out_root}/state", batch_id)
        flagged = flag_late(batch, prior, late_minutes).persist()
        try:
            flagged.filter("is_late").write.mode("overwrite").parquet(f"{out_root}/late/batch_id={batch_id}")
            (flagged.groupBy("vendor").agg(
                F.count(F.lit(1)).alias("trips"), F.count_if("is_late").alias("late_trips"),
                F.count_if(F.col("lateness_minutes").isNull()).alias("misdated_trips"),
                F.max(F.when(F.col("is_late"), F.col("lateness_minutes"))).alias("max_lateness_minutes"))
             .write.mode("overwrite").parquet(f"{out_root}/vendor_counts/batch_id={batch_id}"))
            t = F.when(_in_month(F.col("tpep_pickup_datetime")), epoch_micros(F.col("tpep_pickup_datetime")) / F.lit(1e6))
            latest = flagged.agg(F.max(t).alias("m")).first()["m"]
            known = [v for v in (prior, latest) if v is not None]
            merged = max(known) if known else None
            spark.createDataFrame([(merged,)], "latest double").write.mode("overwrite").parquet(
                f"{out_root}/state/batch_id={batch_id}")
        finally:
            flagged.unpersist()

    writer = _arrival(stream).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return _run(writer.start(), available_now)


def late_arrival_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Per vendor over all batches: trips, late trips, late share, worst lateness."""
    counts = spark.read.parquet(f"{out_root}/vendor_counts")
    return counts.groupBy("vendor").agg(
        F.sum("trips").alias("trips"), F.sum("late_trips").alias("late_trips"),
        F.sum("misdated_trips").alias("misdated_trips"),
        F.max("max_lateness_minutes").alias("max_lateness_minutes"),
    ).withColumn("late_share", F.col("late_trips") / F.col("trips"))


def stream_late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vendor lateness of the yellow feed after all files have arrived."""
    root = job_dir(spark, "stream_late_arrival_audit")
    audit_late_arrivals(read_trip_stream(spark, table_glob(data_dir, "yellow_trips")), f"{root}/out",
                        f"{root}/checkpoint")
    return late_arrival_summary(spark, f"{root}/out")


YELLOW_STREAM_INGEST_KEYS_SQL = f"SELECT DISTINCT {', '.join(BUSINESS_KEY)} FROM yellow_trips"

STREAM_HOURLY_BOROUGH_COUNTS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start, split_part(pu_location, ',', 1) AS borough,
       count(*) AS trip_count
FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2016-01-01' AND tpep_pickup_datetime < TIMESTAMP '2016-02-01'
GROUP BY 1, 2
"""
