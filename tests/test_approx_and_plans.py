"""Error bounds of the approximate profiles, and plan shapes that matter at scale."""


import duckdb
import pytest
from pyspark.sql import functions as F

from tripforge.plans import green_repairs, warehouse_questions, yellow_questions
from tripforge.sources.tables import table_path, yellow_trips


def _within(estimate, exact):
    return estimate == exact if exact <= 100 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_profile_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r[0]: r[1] for r in yellow_questions.approx_distinct_profile(spark, data_dir).collect()}
    trips = yellow_trips(spark, data_dir)
    exact = trips.agg(*[F.count_distinct(c).alias(c) for c in trips.columns]).first().asDict()
    assert set(got) == set(trips.columns)
    for c in trips.columns:
        assert _within(got[c], exact[c]), (c, got[c], exact[c])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_destination_spread_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r[0]: (r[1], r[2]) for r in yellow_questions.approx_destination_spread(spark, data_dir).collect()}
    exact = yellow_trips(spark, data_dir).groupBy("pu_location").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("do_location").alias("d")).collect()
    assert len(got) == len(exact)
    for r in exact:
        n, d = got[r["pu_location"]]
        assert n == r["n"] and _within(d, r["d"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_fare_quantiles_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    path = table_path(data_dir, "yellow_trips")
    fares = duckdb.sql(
        f"SELECT split_part(pu_location, ',', 1) AS b, list(fare_amount ORDER BY fare_amount) AS f "
        f"FROM '{path}' GROUP BY 1").fetchall()
    sorted_fares = {b: f for b, f in fares}
    for r in yellow_questions.approx_fare_quantiles(spark, data_dir).collect():
        values = sorted_fares[r["borough"]]
        n = len(values)
        assert r["trip_count"] == n
        for p, q in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            assert q in values
            lo, hi = values.index(q), n - 1 - values[::-1].index(q)
            tol = max(1, 0.01 * n)
            assert lo - tol <= p * n <= hi + 1 + tol


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sf001):
    for fn in [green_repairs.match_refunds, warehouse_questions.longest_trips, yellow_questions.zone_fare_quartiles]:
        plan = _plan(fn(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_january_filter_reaches_the_scan(spark, sf001):
    plan = _plan(green_repairs.january_pickups(spark, sf001))
    assert "PushedFilters" in plan and "GreaterThanOrEqual(lpep_pickup_datetime" in plan


def test_lookup_decode_is_broadcast(spark, sf001):
    plan = _plan(warehouse_questions.decode_locations(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scans_prune_columns(spark, sf001):
    plan = _plan(yellow_questions.zone_fare_quartiles(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<pu_location:string,fare_amount:double>" in scan


def test_deduplication_reads_no_column_behind_the_last_one_asked_for(spark, sf001):
    plan = _plan(yellow_questions.fare_per_mile_by_borough_pair(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "fare_amount" in scan and "payment_type" in scan
    assert "tip_amount" not in scan and "total_amount" not in scan
