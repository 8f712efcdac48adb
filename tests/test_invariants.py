"""Invariants that each cleaning step must leave behind, on the regular
tables and on the odd copy with nulls and repeats."""

import os

import pytest
from pyspark.sql import functions as F

from tripforge.operators import dedup, profile
from tripforge.plans import green_profile, green_repairs, yellow_questions
from tripforge.sources.tables import green_trips, yellow_trips

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_repairs_keep_every_row(spark, data_dir):
    n = green_trips(spark, data_dir).count()
    for repair in [green_repairs.extra_domain_repair, green_repairs.tip_outlier_repair,
                   green_repairs.tolls_threshold_repair, green_repairs.passenger_mode_impute,
                   green_repairs.payment_type_imputation, green_repairs.payment_one_hot,
                   green_repairs.refund_amounts_positive, green_repairs.attach_coordinates]:
        assert repair(spark, data_dir).count() == n, repair.__name__


def test_domains_hold_after_repair(spark, data_dir):
    out = green_repairs.extra_domain_repair(spark, data_dir)
    assert out.filter(~F.col("extra").isin([0.0, 0.5, -0.5, 1.0, -1.0, 83.0])).count() == 0


def test_imputed_columns_have_no_nulls(spark, data_dir):
    assert green_repairs.passenger_mode_impute(spark, data_dir).filter("passenger_count IS NULL").count() == 0
    repaired = green_repairs.payment_type_imputation(spark, data_dir)
    assert repaired.filter("payment_type IS NULL OR payment_type IN ('Uknown', 'unknown')").count() == 0


def test_skew_falls_after_outlier_repair(spark, data_dir):
    before = profile.skewness_profile(green_trips(spark, data_dir), ["tip_amount"]).first()["skewness"]
    after = profile.skewness_profile(green_repairs.tip_outlier_repair(spark, data_dir), ["tip_amount"]).first()["skewness"]
    assert abs(after) < abs(before)


def test_outliers_gone_after_repair(spark, data_dir):
    report = green_profile.iqr_outlier_report(spark, data_dir).filter("column_name = 'tip_amount'").first()
    repaired = green_repairs.tip_outlier_repair(spark, data_dir)
    outside = repaired.filter((F.col("tip_amount") < report["lower_fence"]) | (F.col("tip_amount") > report["upper_fence"]))
    assert outside.count() == 0


def test_duplicates_gone(spark, data_dir):
    assert dedup.duplicate_row_count(green_repairs.dedup_rows(spark, data_dir)).first()[0] == 0
    deduped = yellow_questions.yellow_dedup_by_key(spark, data_dir)
    assert dedup.duplicate_keys(deduped, ["tpep_pickup_datetime", "pu_location", "tpep_dropoff_datetime",
                                          "do_location", "trip_distance"]).count() == 0
    dupes = green_profile.duplicate_row_count(spark, data_dir).first()[0]
    assert green_repairs.dedup_rows(spark, data_dir).count() == green_trips(spark, data_dir).count() - dupes


def test_mismatch_laws(spark, data_dir):
    n = green_trips(spark, data_dir).count()
    mismatches = green_profile.total_mismatch_count(spark, data_dir).first()[0]
    kept = green_repairs.drop_total_mismatch(spark, data_dir)
    assert kept.count() + mismatches == n
    assert profile.total_mismatch_count(kept, green_profile.AMOUNT_PARTS, "total_amount").first()[0] == 0


def test_count_tables_sum_to_rows(spark, data_dir):
    trips = yellow_trips(spark, data_dir)
    keys = trips.select("tpep_pickup_datetime", "pu_location", "tpep_dropoff_datetime", "do_location",
                        "trip_distance").distinct().count()
    assert yellow_questions.daily_trip_counts(spark, data_dir).agg(F.sum("trip_count")).first()[0] == keys
    assert yellow_questions.borough_daily_demand(spark, data_dir).agg(F.sum("trip_count")).first()[0] == keys
