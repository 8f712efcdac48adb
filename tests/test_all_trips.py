"""The stored table of all trips: resumption by month, later deliveries and the quarantine."""

import os
import tempfile

import pytest

from tripforge.plans import all_trips
from tripforge.sources.tables import green_trips, yellow_trips


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def written(root):
    """Change times of all stored files of trips."""
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(f"{root}/trips") for f in files if f.startswith("part-")}


def test_a_stopped_run_goes_on_with_the_first_unfinished_month(spark, sf001, monkeypatch):
    green, yellow = green_trips(spark, sf001), yellow_trips(spark, sf001)
    whole = rows(all_trips.store_all_trips(spark, green, yellow, tempfile.mkdtemp(prefix="trips-")).read())
    root, calls, prepare = tempfile.mkdtemp(prefix="trips-"), [], all_trips.yellow_month

    def stop_at_second(trips):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return prepare(trips)

    monkeypatch.setattr(all_trips, "yellow_month", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        all_trips.store_all_trips(spark, green, yellow, root, job_rows=1)
    before = written(root)
    assert 0 < len({os.path.dirname(f) for f in before}) < len(all_trips.MonthlyTrips(spark, root).finished()) + 1

    monkeypatch.setattr(all_trips, "yellow_month", prepare)
    table = all_trips.store_all_trips(spark, green, yellow, root, job_rows=1)
    after = written(root)
    assert rows(table.read()) == whole
    assert len(after) > len(before) and all(after[f] == time for f, time in before.items())

    assert rows(all_trips.store_all_trips(spark, green, yellow, root).read()) == whole
    assert written(root) == after


def test_a_month_with_more_trips_is_written_again(spark, sf001):
    green, yellow, root = green_trips(spark, sf001), yellow_trips(spark, sf001), tempfile.mkdtemp(prefix="trips-")
    january = yellow.where("tpep_pickup_datetime >= '2016-01-01' and tpep_pickup_datetime < '2016-02-01'")
    all_trips.store_all_trips(spark, green.limit(0), january.where("payment_type = 'Cash'"), root)
    table = all_trips.store_all_trips(spark, green, yellow, root)
    assert rows(table.read()) == rows(all_trips.store_all_trips(spark, green, yellow, tempfile.mkdtemp(prefix="trips-")).read())


def test_invalid_times_are_quarantined_as_they_came(spark, sf001):
    green = green_trips(spark, sf001)
    first = green.first().asDict()
    # Made-up times that no calendar has or that are written in another way.
    bad = [first | {"lpep_pickup_datetime": t} for t in (None, "", "2016-02-30 10:00:00", "2016-01-05T10:00:00")]
    bad.append(first | {"lpep_dropoff_datetime": "soon"})
    green = spark.createDataFrame([first | {"lpep_dropoff_datetime": None}, *bad], green.schema)
    table = all_trips.store_all_trips(spark, green, yellow_trips(spark, sf001).limit(0), tempfile.mkdtemp(prefix="trips-"))
    assert table.read().count() == 1
    assert rows(spark.read.parquet(table.quarantine)) == rows(spark.createDataFrame(bad, green.schema))


def test_empty_inputs(spark, sf001):
    table = all_trips.store_all_trips(spark, green_trips(spark, sf001).limit(0), yellow_trips(spark, sf001).limit(0), tempfile.mkdtemp(prefix="trips-"))
    assert table.read().collect() == []
