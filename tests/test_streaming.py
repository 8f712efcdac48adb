"""Streaming jobs across several arriving files, stops and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from tripforge.plans.yellow_trips import BUSINESS_KEY
from tripforge.sources.tables import YELLOW_RAW, yellow_trips
from tripforge.streaming import yellow_stream as ys


def _split_into_files(spark, data_dir, parts):
    """Write the yellow trips as ``parts`` files in arrival (table) order."""
    trips = yellow_trips(spark, data_dir).withColumn("__pos", F.monotonically_increasing_id())
    bounds = trips.agg(F.min("__pos"), F.max("__pos")).first()
    step = (bounds[1] - bounds[0]) / parts + 1
    chunks = []
    for i in range(parts):
        lo, hi = bounds[0] + i * step, bounds[0] + (i + 1) * step
        chunks.append(trips.filter((F.col("__pos") >= lo) & (F.col("__pos") < hi)).drop("__pos"))
    return chunks


def _publish(chunk, folder, i):
    chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part_{i}")


def test_ingest_restarts_without_loss_or_repeats(spark, sf001):
    root = tempfile.mkdtemp(prefix="ingest-")
    source = f"{root}/in"
    os.makedirs(source)
    chunks = _split_into_files(spark, sf001, 3)
    # The last file also re-sends every row of the first file: late repeats of known keys.
    chunks[2] = chunks[2].unionByName(chunks[0])
    table, checkpoint = f"{root}/trips", f"{root}/cp"
    for i, chunk in enumerate(chunks):
        _publish(chunk, f"{source}", i)
        stream = spark.readStream.schema(YELLOW_RAW).parquet(f"{source}/*")
        ys.ingest(stream, table, checkpoint)
    out = ys.read_ingested(spark, table)
    raw = yellow_trips(spark, sf001)
    assert out.count() == raw.select(*BUSINESS_KEY).distinct().count()
    assert out.groupBy(*BUSINESS_KEY).count().filter("count > 1").count() == 0
    assert out.exceptAll(raw).count() == 0


def test_hourly_counts_survive_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="hourly-")
    source = f"{root}/in"
    os.makedirs(source)
    chunks = _split_into_files(spark, sf001, 2)
    table, checkpoint = f"{root}/counts", f"{root}/cp"
    for i, chunk in enumerate(chunks):
        _publish(chunk, source, i)
        stream = spark.readStream.schema(YELLOW_RAW).parquet(f"{source}/*")
        ys.maintain_hourly_borough_counts(stream, table, checkpoint)
    got = {(r[0], r[1]): r[2] for r in ys.read_hourly_counts(spark, table).collect()}
    trips = yellow_trips(spark, sf001).filter(ys._in_month(F.col("tpep_pickup_datetime")))
    expected = trips.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("w"),
                             F.substring_index("pu_location", ",", 1).alias("b")).count()
    assert got == {(r[0], r[1]): r[2] for r in expected.collect()}
    assert sum(got.values()) == trips.count()


def test_late_arrivals_are_flagged_in_arrival_order(spark):
    # Made-up feed: the third row arrives three hours behind the second.
    rows = [("V", "2016-01-10 10:00:00"), ("V", "2016-01-10 12:00:00"), ("V", "2016-01-10 09:00:00"),
            ("W", "2016-01-10 12:30:00"), ("W", "2015-01-01 00:00:00")]
    base = spark.createDataFrame(rows, "vendor string, t string").select(
        "vendor", F.to_timestamp_ntz("t").alias("tpep_pickup_datetime"))
    full = base.select(*[F.col(c) if c in base.columns else F.lit(None).cast(f.dataType).alias(c)
                         for c, f in zip(YELLOW_RAW.fieldNames(), YELLOW_RAW.fields)])
    root = tempfile.mkdtemp(prefix="late-")
    full.coalesce(1).write.parquet(f"{root}/in")
    stream = spark.readStream.schema(YELLOW_RAW).parquet(f"{root}/in")
    ys.audit_late_arrivals(stream, f"{root}/out", f"{root}/cp", late_minutes=60)
    summary = {r["vendor"]: r for r in ys.late_arrival_summary(spark, f"{root}/out").collect()}
    assert summary["V"]["late_trips"] == 1 and summary["V"]["max_lateness_minutes"] == 180.0
    assert summary["W"]["late_trips"] == 0 and (summary["W"]["trips"], summary["W"]["misdated_trips"]) == (2, 1)


def test_replayed_batch_replaces_its_own_output(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="replay-"), "trips")
    first, second = _split_into_files(spark, sf001, 2)
    ys.merge_new_trips(first, 0, table)
    ys.merge_new_trips(second.unionByName(first), 1, table)
    before = ys.read_ingested(spark, table).count()
    # a restart replays batch 1 with the same input
    ys.merge_new_trips(second.unionByName(first), 1, table)
    after = ys.read_ingested(spark, table)
    assert after.count() == before
    assert after.groupBy(*BUSINESS_KEY).count().filter("count > 1").count() == 0


def test_late_arrivals_across_batches(spark):
    # Made-up feed in two files: the second file's first trip is two hours
    # behind the latest pickup of the first file.
    def trips(rows):
        base = spark.createDataFrame(rows, "vendor string, t string").select(
            "vendor", F.to_timestamp_ntz("t").alias("tpep_pickup_datetime"))
        return base.select(*[F.col(c) if c in base.columns else F.lit(None).cast(f.dataType).alias(c)
                             for c, f in zip(YELLOW_RAW.fieldNames(), YELLOW_RAW.fields)])

    root = tempfile.mkdtemp(prefix="late2-")
    out, checkpoint = f"{root}/out", f"{root}/cp"
    trips([("V", "2016-01-10 10:00:00"), ("V", "2016-01-10 12:00:00")]).coalesce(1).write.parquet(f"{root}/in/a")
    ys.audit_late_arrivals(spark.readStream.schema(YELLOW_RAW).parquet(f"{root}/in/*"), out, checkpoint)
    trips([("V", "2016-01-10 10:00:00"), ("V", "2016-01-10 12:30:00")]).coalesce(1).write.parquet(f"{root}/in/b")
    ys.audit_late_arrivals(spark.readStream.schema(YELLOW_RAW).parquet(f"{root}/in/*"), out, checkpoint)
    summary = ys.late_arrival_summary(spark, out).first()
    assert (summary["trips"], summary["late_trips"], summary["max_lateness_minutes"]) == (4, 1, 120.0)


def test_stream_ingest_keeps_every_key_once(spark, sf01):
    from tests.sql_compare import compare
    out = ys.yellow_stream_ingest(spark, sf01)
    assert out.columns == YELLOW_RAW.fieldNames()
    compare(out.select(*BUSINESS_KEY), ys.YELLOW_STREAM_INGEST_KEYS_SQL, sf01)
