"""Answers, audits, estimates and statements over a whole month."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripforge.plans import fare_estimates, green_audit, green_job, month_answers, yellow_revenue
from tripforge.plans.yellow_trips import deduplicated
from tripforge.sources.tables import green_trips, yellow_trips


def test_green_questions_are_answered_from_the_jobs_own_tables(spark, sf01):
    trips, lookup = green_job.clean_month(spark, sf01, tempfile.mkdtemp(prefix="month-"))
    answers = {}
    for r in month_answers.answer_green_month(trips, lookup).collect():
        answers.setdefault(r.question, []).append((r.label, r.value))
    assert {q: len(a) for q, a in answers.items() if q != "fare_by_payment"} == {
        "longest_trips": 20, "top_tipping_borough": 1, "bottom_tipping_borough": 1, "top_weekend_destination": 1, "longer_trip_type": 1, "rush_hour_fare": 1}
    # The same questions in plain Python, over names decoded by hand.
    names = {role: {r.new_value: r.original_value for r in lookup.where(F.col("column_name") == role).collect()} for role in green_job.LABEL_COLUMNS}
    rows = [r.asDict() | {role: codes[str(r[role])] for role, codes in names.items()} for r in trips.collect()]
    tips, ends, fares = {}, {}, {}
    for r in rows:
        tips.setdefault(r["pickup_location"].split(",")[0], []).append(r["tip_amount"])
        if r["dropoff_datetime"] and r["dropoff_datetime"].weekday() >= 5:
            ends[r["dropoff_location"]] = ends.get(r["dropoff_location"], 0) + 1
        payment = [n for c, n in (("credit_card", "Credit Card"), ("dispute", "Dispute"), ("no_charge", "No Charge")) if r[f"payment_type_{c}"]]
        fares.setdefault(payment[0] if payment else "Cash", []).append(r["fare_amount"])
    means = sorted((np.mean(v), k) for k, v in tips.items())
    assert answers["top_tipping_borough"] == [(means[-1][1], pytest.approx(means[-1][0]))]
    assert answers["bottom_tipping_borough"] == [(means[0][1], pytest.approx(means[0][0]))]
    assert answers["top_weekend_destination"] == [min(ends.items(), key=lambda e: (-e[1], e[0]))]
    assert dict(answers["fare_by_payment"]) == {k: pytest.approx(np.mean(v)) for k, v in fares.items()}
    assert sorted(v for _, v in answers["longest_trips"]) == sorted(r["trip_distance"] for r in rows)[-20:]


def test_yellow_answers_scan_the_stored_trips_once(spark, sf001):
    answers = month_answers.yellow_month_answers(spark, sf001)
    assert answers._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert all("yellow_month_answers" in file for file in answers.inputFiles())


def test_losses_reconcile_with_the_clean_table(spark, sf01):
    raw = green_trips(spark, sf01)
    losses = green_audit.cleaning_losses(raw).orderBy("step_number").collect()
    left = raw.count()
    for row in losses:
        assert row.rows_before == left
        left -= row.rows_removed
    paths = green_job.StagePaths(tempfile.mkdtemp(prefix="losses-"))
    assert green_job.clean_stage(spark, raw, paths, green_job.GreenJobConfig()).count() == left


def test_losses_of_an_empty_month(spark, sf001):
    losses = green_audit.cleaning_losses(green_trips(spark, sf001).limit(0)).collect()
    assert sorted((r.step_number, r.rows_before, r.rows_removed) for r in losses) == [(n, 0, 0) for n in range(1, 8)]


def test_revenue_adds_up_and_keeps_missing_vendors_apart(spark, sf001):
    trips = deduplicated(yellow_trips(spark, sf001))
    # Made-up gaps: every third trip lacks its vendor.
    trips = trips.withColumn("vendor", F.when(F.pmod(F.hash("pu_location"), F.lit(3)) > 0, F.col("vendor")))
    rows = {(r.vendor, r.payment_type): r for r in yellow_revenue.revenue_statement(trips).collect()}
    cells = {k: r for k, r in rows.items() if None not in k}
    assert any(vendor == "Unknown" for vendor, _ in cells)
    for (vendor, payment), total in rows.items():
        parts = [r for k, r in cells.items() if vendor in (None, k[0]) and payment in (None, k[1])]
        for name in ("trip_count", "charged", "refunded", "net"):
            assert round(sum(r[name] for r in parts), 2) == total[name]


@pytest.fixture(scope="module")
def weeks(spark, sf01):
    month = deduplicated(yellow_trips(spark, sf01))
    return [month.where(f"tpep_pickup_datetime >= '2016-01-{a}' and tpep_pickup_datetime < '{b}'") for a, b in (("01", "2016-01-25"), ("25", "2016-02-01"))]


def test_fare_estimates_beat_the_median_guess(weeks):
    learned, later = weeks
    median = learned.agg(F.percentile("fare_amount", 0.5)).first()[0]
    found = fare_estimates.estimate_fares(learned, later)
    error, guess, missing, rows = found.agg(F.avg(F.abs(F.col("fare_amount") - F.col("estimated_fare"))), F.avg(F.abs(F.col("fare_amount") - median)),
                                            F.count_if(F.col("estimated_fare").isNull()), F.count("*")).first()
    assert error <= guess / 2 and missing == 0 and rows == later.count()


def test_fare_estimates_ignore_later_amounts(weeks):
    learned, later = weeks
    changed = later.withColumns({"fare_amount": F.lit(1e6), "total_amount": F.lit(None).cast("double"), "payment_type": F.lit("Cash")})
    key = ["tpep_pickup_datetime", "pu_location", "tpep_dropoff_datetime", "do_location", "trip_distance", "estimated_fare"]
    a, b = (fare_estimates.estimate_fares(learned, trips).select(*key) for trips in (later, changed))
    assert a.exceptAll(b).isEmpty()


def test_fare_estimates_of_new_and_incomplete_trips(spark, weeks):
    learned, later = weeks
    odd = later.limit(3).withColumns({"pu_location": F.lit("Nowhere,New"), "trip_distance": F.lit(None).cast("double"), "rate_type": F.lit(None).cast("string")})
    assert all(r.estimated_fare > 0 for r in fare_estimates.estimate_fares(learned, odd).collect())
    assert [r.estimated_fare for r in fare_estimates.estimate_fares(learned.limit(0), odd).collect()] == [0.0] * 3


def test_load_check_finds_every_fault(spark, sf001):
    from tripforge.sources.tables import green_lookup, green_warehouse
    first = green_warehouse(spark, sf001).where("pickup_lat is not null and dropoff_lat is not null").limit(1)
    lookup = green_lookup(spark, sf001)
    assert {r.failed_trips for r in green_audit.load_check(first, lookup).collect()} == {0}
    # One made-up fault for each check.
    faults = {"pickup_location": -7, "dropoff_location": None, "dropoff_long": None, "extra": 0.25, "payment_type_dispute": 1.0,
              "payment_type_no_charge": 1.0, "pickup_datetime": "2016-02-30 10:00:00", "total_amount": 1e6}
    kinds = dict(first.dtypes)
    broken = first.withColumns({c: F.lit(v).cast(kinds[c]) for c, v in faults.items()})
    assert {r.failed_trips for r in green_audit.load_check(broken, lookup).collect()} == {1}
