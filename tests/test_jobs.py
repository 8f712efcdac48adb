"""Invariants of the green and yellow jobs and their resumable stages."""

import os
import tempfile

from pyspark.sql import functions as F

from tripforge.operators import dedup, profile
from tripforge.plans import green_job, yellow_job
from tripforge.plans.green_profile import AMOUNT_PARTS
from tripforge.plans.yellow_trips import prepared_trips
from tripforge.sources.files import is_complete
from tripforge.sources.tables import gazetteer, green_trips, zone_coordinates


def _run_staged(spark, data_dir, root):
    raw = green_trips(spark, data_dir)
    return green_job.run_staged(spark, raw, gazetteer(spark, data_dir), root, zone_coordinates(spark, data_dir))


def test_green_job_invariants(spark, sf01):
    root = tempfile.mkdtemp(prefix="green-")
    summary = {r["table_name"]: r["row_count"] for r in _run_staged(spark, sf01, root).collect()}
    paths = green_job.StagePaths(root)
    pre = spark.read.parquet(paths.pre_encoding)
    clean = spark.read.parquet(paths.clean)
    assert summary["pre_encoding"] == pre.count() == clean.count()
    assert summary[green_job.TRIPS_TABLE] == clean.count()
    # imputed columns hold no nulls; the cleaning keeps whole rows distinct
    for c in ["passenger_count", "extra", "payment_type"]:
        assert pre.filter(F.col(c).isNull()).count() == 0
    assert dedup.duplicate_row_count(pre).first()[0] == 0
    # domains hold and the parts still add up after every repair
    assert pre.filter(~F.col("extra").isin([0.0, 0.5, -0.5, 1.0, -1.0])).count() == 0
    assert pre.filter(~F.col("mta_tax").isin([0.0, 0.5, -0.5])).count() == 0
    assert pre.filter(F.col("trip_type") == "Unknown").count() == 0
    assert pre.filter(F.col("passenger_count") == 666).count() == 0
    assert pre.filter(F.col("trip_distance") == 0).count() == 0
    assert profile.total_mismatch_count(pre, AMOUNT_PARTS, "total_amount").first()[0] == 0
    month = (F.col("pickup_datetime") >= F.lit("2016-01-01").cast("timestamp_ntz")) & \
            (F.col("pickup_datetime") < F.lit("2016-02-01").cast("timestamp_ntz"))
    assert pre.filter(~month).count() == 0
    assert set(r[0] for r in pre.select("week_number").distinct().collect()) <= {1, 2, 3, 4, 5}
    # every location has a code in each role, and the codes decode back
    lookup = spark.read.parquet(paths.lookup)
    for role in ["pickup_location", "dropoff_location"]:
        codes = lookup.filter(F.col("column_name") == role).select(
            F.col("new_value").cast("int").alias("code"), F.col("original_value").alias("name"))
        restored = clean.select(F.col(role).alias("code")).join(codes, "code", "left")
        assert restored.filter(F.col("name").isNull()).count() == 0
    assert lookup.filter((F.col("column_name") == "passenger_count") & (F.col("original_value") == "null/nan")).count() == 1
    # coordinates are null only where the location did not resolve
    coords = spark.read.parquet(paths.coordinates)
    assert coords.filter(F.col("latitude").isNull() != F.col("longitude").isNull()).count() == 0


def test_staged_run_resumes_from_stored_outputs(spark, sf001):
    root = tempfile.mkdtemp(prefix="staged-")
    first = sorted(tuple(r) for r in _run_staged(spark, sf001, root).collect())
    marker = os.path.join(root, "pre_encoding", "_SUCCESS")
    stamp = os.path.getmtime(marker)
    second = sorted(tuple(r) for r in _run_staged(spark, sf001, root).collect())
    assert first == second and os.path.getmtime(marker) == stamp


def test_warehouse_load_is_created_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="wh-")
    trips = green_trips(spark, sf001)
    from tripforge.sources.warehouse import load_tables
    first = sorted(tuple(r) for r in load_tables(spark, {"t": trips}, root).collect())
    bigger = trips.unionByName(trips)
    second = sorted(tuple(r) for r in load_tables(spark, {"t": bigger}, root).collect())
    assert first == second == [("t", trips.count())]
    assert is_complete(spark, f"{root}/t")


def test_location_dimension_rerun_is_stable(spark, sf001):
    root = tempfile.mkdtemp(prefix="dim-")
    trips, places = green_trips(spark, sf001), gazetteer(spark, sf001)
    first = green_job.update_coordinates(spark, trips, places, root, zone_coordinates(spark, sf001))
    second = green_job.update_coordinates(spark, trips, places, root)
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, second.collect()), key=str)


def test_yellow_codes_decode_back(spark, sf01):
    root = tempfile.mkdtemp(prefix="yellow-")
    trips = prepared_trips(spark, sf01)
    encoded, lookup = yellow_job.run(spark, trips, root)
    assert encoded.count() == trips.count()
    for c in yellow_job.ENCODED_COLUMNS:
        codes = lookup.filter(F.col("feature") == c)
        n = codes.count()
        assert sorted(int(r[0]) for r in codes.select("new_value").collect()) == list(range(n))
        assert encoded.filter(F.col(f"{c}_encoded").isNull()).count() == 0


def test_warehouse_tables_are_registered_in_the_catalog(spark, sf001):
    from tripforge.sources.warehouse import load_tables
    root = tempfile.mkdtemp(prefix="catalog-")
    trips = green_trips(spark, sf001)
    load_tables(spark, {"green_taxi_test": trips}, root, database="warehouse_test").collect()
    assert spark.table("warehouse_test.green_taxi_test").count() == trips.count()


def test_encoded_trips_decode_back_to_the_clean_trips(spark, sf01):
    from tripforge.operators import encode
    root = tempfile.mkdtemp(prefix="roundtrip-")
    _run_staged(spark, sf01, root)
    paths = green_job.StagePaths(root)
    pre = spark.read.parquet(paths.pre_encoding)
    clean = spark.read.parquet(paths.clean)
    lookup = spark.read.parquet(paths.lookup)
    decoded = clean
    for c in green_job.ONE_HOT_CATEGORIES:
        values = sorted(r[0] for r in pre.select(c).distinct().collect() if r[0] is not None)
        flags = [(f"{c}_{encode.snake(v)}", v) for v in values[1:]]
        decoded = decoded.withColumn(c, encode.decode_one_hot(flags, values[0]))
    for role in green_job.LABEL_COLUMNS:
        codes = lookup.filter(F.col("column_name") == role).select(
            F.col("new_value").cast("int").alias("__code"), F.col("original_value").alias("__name"))
        decoded = decoded.join(codes, F.col(role) == F.col("__code"), "left").drop(role, "__code") \
            .withColumnRenamed("__name", role)
    columns = pre.columns
    assert decoded.select(*columns).exceptAll(pre).count() == 0
    assert pre.exceptAll(decoded.select(*columns)).count() == 0
