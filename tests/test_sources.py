"""File scans and sinks, write-once stage tables and versioned tables."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tripforge.sources import files
from tripforge.sources.tables import GREEN_RAW, green_trips


def test_csv_round_trip_keeps_quoted_commas(spark, sf001):
    trips = green_trips(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "trips")
    files.csv_sink(trips, path)
    back = files.csv_scan(spark, path, GREEN_RAW)
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0
    assert back.filter(F.col("vendor") == "Creative Mobile Technologies, LLC").count() > 0


def test_csv_keeps_every_text_and_type(spark):
    # Made-up texts of everything that CSV readers and writers treat specially.
    rng = random.Random(5)
    marks = ['"', "\\", "\n", "\r", ",", " ", "a", "N", "\t", "#", "\x00", "\ufeff", "\u2028", "é", "😀", ":"]
    texts = [None, "", " ", "\\N", "\\N:", "\\N:XE4=", "\\\\N", '"', "\n", "\r\n", "NaN", "null", "\x00", "#x"]
    texts += ["".join(rng.choices(marks, k=rng.randint(1, 6))) for _ in range(2000)]
    rows = [(i, t, rng.choice(texts), None if i % 5 == 0 else i / 7, dt.datetime(2016, 1, 1, 2, 3, 4, i) if i % 3 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "i long, a string, `b,c` string, x double, t timestamp_ntz")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "texts")
    files.csv_sink(df, path)
    assert sorted(map(tuple, files.csv_scan(spark, path, df.schema).collect())) == rows
    alone = df.select("a")
    files.csv_sink(alone, path)
    assert sorted(r.a or "" for r in files.csv_scan(spark, path, alone.schema).collect()) == sorted(t or "" for t in texts)


def test_csv_header_must_name_the_columns(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "ids")
    files.csv_sink(spark.range(3), path)
    with pytest.raises(Exception, match="(?i)header"):
        files.csv_scan(spark, path, spark.range(1).withColumnRenamed("id", "other").schema).collect()


def test_dimension_scan_reads_blank_first_header(spark):
    folder = tempfile.mkdtemp(prefix="dim-")
    path = os.path.join(folder, "coords.csv")
    with open(path, "w") as fh:
        # Made-up coordinates in the stored layout: blank first header cell.
        fh.write(',Latitude,Longitude\n"Bronx,Allerton",40.86,-73.86\n"Unknown,Unknown",,\n')
    rows = {r["location"]: (r["latitude"], r["longitude"]) for r in files.dimension_scan(spark, path).collect()}
    assert rows == {"Bronx,Allerton": (40.86, -73.86), "Unknown,Unknown": (None, None)}


def test_write_once_reuses_committed_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="once-"), "t")
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    first, reused_first = files.write_once(spark, path, build)
    second, reused_second = files.write_once(spark, path, build)
    assert (reused_first, reused_second) == (False, True) and len(calls) == 1
    assert second.count() == 5


def test_versioned_table_keeps_old_versions(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ver-"), "dim")
    table = files.VersionedTable(spark, root)
    assert table.read() is None
    table.replace(spark.range(3))
    table.replace(spark.range(7))
    assert table.read().count() == 7
    assert table.versions() == ["v000001", "v000002"]


def test_command_line_runner_writes_a_result(spark, sf001):
    from tripforge.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "busiest")
    main(["plans.yellow_questions.busiest_day", "--data-dir", sf001, "--output", out])
    assert spark.read.parquet(out).columns == ["date", "trip_count"]
