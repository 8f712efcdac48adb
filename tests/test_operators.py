"""Hand-built edge cases for the operators, including nulls and ties."""

import datetime as dt
import math
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripforge.operators import binning, clean, dedup, distributions, encode, features, impute, outliers, profile
from tripforge.functions.dates import week_of_month
from tripforge.plans.green_repairs import match_refund_originals, refund_rows


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_mode_smallest_on_tie(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (3.0,), (1.0,), (None,)], "v double")
    out, log = impute.impute_statistic(df, "v", "mode")
    assert sorted(r[0] for r in rows(out, "v")) == [1.0, 1.0, 1.0, 3.0, 3.0]
    assert log == [("v", "null/nan", "1")]


def test_mode_of_empty_column_leaves_it(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    out, log = impute.impute_statistic(df, "v", "mode")
    assert rows(out, "v") == [(None,), (None,)] and log == []


def test_drop_value_keeps_nulls(spark):
    df = spark.createDataFrame([("a",), ("Unknown",), (None,)], "t string")
    assert sorted(rows(clean.drop_value(df, "t", "Unknown"), "t"), key=str) == [("a",), (None,)]


def test_drop_total_mismatch_null_rules(spark):
    df = spark.createDataFrame([(1.0, None, 1.0), (1.0, 1.0, None), (1.0, 1.0, 3.0)], "a double, b double, t double")
    kept = rows(clean.drop_total_mismatch(df, ["a", "b"], "t"), "a", "b", "t")
    assert sorted(kept, key=str) == sorted([(1.0, None, 1.0), (1.0, 1.0, None)], key=str)


def test_enforce_domain_reads_old_values(spark):
    df = spark.createDataFrame([(0.25, 10.25), (None, 10.0), (0.5, 3.0)], "extra double, total double")
    out = rows(clean.enforce_domain(df, "extra", "total", [0.0, 0.5]), "extra", "total")
    assert sorted(out, key=str) == sorted([(0.0, 10.0), (0.0, None), (0.5, 3.0)], key=str)


def test_iqr_outlier_repair(spark):
    df = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0), (10.0, 20.0), (None, 5.0)], "v double, t double")
    fences = outliers.fit_fences(df, ["v"])["v"]
    assert (fences.lower, fences.upper) == (-2.75, 9.25)
    out = dict(rows(outliers.impute_outliers_iqr(df, "v", "t"), "t", "v"))
    assert out[12.0] == 2.0 and out[20.0 - 8.0] == 2.0 and out[5.0] is None


def test_threshold_repair(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 4.0, 6.0, 10.0, 900.0, -11.0]], "v double")
    out = [r[0] for r in outliers.impute_outliers_threshold(df, "v", None, 10).collect()]
    assert out == [0.0, 4.0, 6.0, 10.0, 5.0, 5.0]


def test_threshold_repair_without_inliers_changes_nothing(spark):
    df = spark.createDataFrame([(0.0,), (50.0,)], "v double")
    assert [r[0] for r in outliers.impute_outliers_threshold(df, "v").collect()] == [0.0, 50.0]


def test_skewness_matches_pandas(spark):
    values = [1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = profile.skewness_profile(df, ["v"]).first()["skewness"]
    assert math.isclose(got, pd.Series(values).skew(), rel_tol=1e-12)
    assert math.isclose(got, 1.763633, rel_tol=1e-6)


def test_skewness_small_and_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (None, 2.0)], "a double, b double")
    out = dict(rows(profile.skewness_profile(df, ["a", "b"]), "column_name", "skewness"))
    assert out == {"a": None, "b": 0.0}


def test_equal_width_bins_right_closed(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (2.01,), (10.0,), (None,)], "v double")
    out = [r[0] for r in binning.bin_equal_width(df, "v", 5, "b").select("b").collect()]
    assert out == [1, 1, 2, 5, None]
    expected = pd.cut(pd.Series([0.0, 2.0, 2.01, 10.0, None]), 5, labels=False)
    assert out == [None if pd.isna(x) else int(x) + 1 for x in expected]


def test_equal_width_constant_column_is_middle(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    out = binning.bin_equal_width(df, "v", 5, "b", ["low", "medium-low", "medium", "medium-high", "high"])
    assert [r["b"] for r in out.collect()] == ["medium", "medium"]


def test_seven_day_bins(spark):
    t0 = dt.datetime(2016, 1, 1, 0, 6)
    times = [t0, t0 + dt.timedelta(days=7), t0 + dt.timedelta(days=7, seconds=1), t0 + dt.timedelta(days=35, seconds=1)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
    out = binning.bin_seven_day(df, "ts", 5, "w", "label").orderBy("ts")
    assert [r["w"] for r in out.collect()] == [1, 1, 2, None]
    assert out.first()["label"] == "2016-01-01 / 2016-01-07"


def test_average_speed_rules(spark):
    df = spark.createDataFrame([(2.0, 0.0), (-1.0, 0.0), (3.0, 1.5)], "trip_distance double, duration_hours double")
    assert [r[0] for r in features.average_speed(df).select("avg_speed_mph").collect()] == [None, -1.0, 2.0]


def test_week_of_month(spark):
    days = [dt.date(2016, 1, 1), dt.date(2016, 1, 3), dt.date(2016, 1, 4), dt.date(2016, 1, 31)]
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time(12)),) for d in days], "ts timestamp_ntz")
    assert [r[0] for r in df.select(week_of_month(F.col("ts"))).collect()] == [1, 1, 2, 5]


def test_frequency_codes_ties_by_value(spark):
    df = spark.createDataFrame([(v,) for v in ["z", "z", "z", "a", "a", "b", "b", "c"]], "c string")
    vocab = dict(rows(encode.frequency_vocabulary(df, ["c"]), "old_value", "new_value"))
    assert vocab == {"z": "0", "a": "1", "b": "2", "c": "3"}


def test_label_codes_round_trip(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,), ("a",)], "loc string")
    vocab = encode.label_vocabulary(df, ["loc"])
    coded = encode.encode_with_vocabulary(df, vocab, ["loc"])
    assert sorted(rows(vocab, "original_value", "new_value")) == [("a", "0"), ("b", "1"), ("c", "2")]
    decoded = coded.join(vocab.withColumn("code", F.col("new_value").cast("int")), F.col("loc") == F.col("code"), "left")
    assert sorted(r["original_value"] or "" for r in decoded.collect()) == ["", "a", "a", "b", "c"]


def test_one_hot_pinned_and_decode(spark):
    df = spark.createDataFrame([("Cash",), ("Credit card",), ("Uknown",), (None,), ("No charge",)], "p string")
    cats = ["Cash", "Credit card", "Dispute", "No charge"]
    out = encode.encode_one_hot(df, "p", cats)
    assert out.columns == ["p_credit_card", "p_dispute", "p_no_charge"]
    back = out.select(encode.decode_one_hot([("p_credit_card", "Credit card"), ("p_dispute", "Dispute"),
                                             ("p_no_charge", "No charge")], "Cash").alias("p"))
    assert [r[0] for r in back.collect()] == ["Cash", "Credit card", "Cash", "Cash", "No charge"]


def test_refund_matching_uses_independent_tests(spark):
    # Made-up trips: the original shares its times with one refund and its
    # locations with another.
    schema = ("lpep_pickup_datetime string, lpep_dropoff_datetime string, pu_location string, do_location string, "
              "total_amount double, fare_amount double, extra double, mta_tax double, tip_amount double, "
              "tolls_amount double, improvement_surcharge double")
    data = [
        ("t1", "t2", "A,x", "B,y", 10.0, 8.0, 0.5, 0.5, 1.0, 0.0, 0.3),
        ("t1", "t2", "C,z", "D,w", -10.0, -8.0, None, -0.5, 0.0, 0.0, -0.3),
        ("t8", "t9", "A,x", "B,y", -5.0, -4.0, -0.5, -0.5, 0.0, 0.0, 0.0),
        ("t5", "t6", "A,x", "B,y", 3.0, 2.0, 0.5, 0.5, 0.0, 0.0, 0.0),
    ]
    trips = spark.createDataFrame(data, schema)
    assert refund_rows(trips).count() == 2
    out = match_refund_originals(trips)
    assert sorted(r["total_amount"] for r in out.collect()) == [-10.0, -5.0, 10.0]


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 1.0, 2.0, 3.0, 9.0]], "v double")
    out = distributions.histogram(df, "v", 3, "n").orderBy("bin").collect()
    assert [r["n"] for r in out] == [3, 1, 1]
    assert [r["bin_start"] for r in out] == [0.0, 3.0, 6.0]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "v double")
    out = distributions.histogram(df, "v", 4, "n").orderBy("bin").collect()
    assert [r["n"] for r in out] == [2, 0, 0, 0]


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v % 17) * 0.37,) for v in range(500)], "v double")
    out = distributions.density_curve(df, "v").orderBy("point").collect()
    xs, ys = [r["x"] for r in out], [r["density"] for r in out]
    area = sum((xs[i + 1] - xs[i]) * (ys[i] + ys[i + 1]) / 2 for i in range(len(xs) - 1))
    assert len(out) == 200 and abs(area - 1.0) < 0.01


def test_density_undefined_for_constant(spark):
    df = spark.createDataFrame([(1.0,), (1.0,)], "v double")
    assert distributions.density_curve(df, "v").count() == 0


def test_dedup_by_key_survivor_and_null_keys(spark):
    df = spark.createDataFrame(
        [(None, 1, "b"), (None, 1, "a"), (1, None, None), (1, None, "x"), (2, 2, "y")], "k1 int, k2 int, v string")
    out = sorted(rows(dedup.dedup_by_key(df, ["k1", "k2"]), "k1", "k2", "v"), key=str)
    assert out == sorted([(None, 1, "a"), (1, None, None), (2, 2, "y")], key=str)


def test_duplicate_row_count_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (2, "b")], "a int, b string")
    assert dedup.duplicate_row_count(df).first()[0] == 2


def test_missing_percentage_empty_table(spark):
    df = spark.createDataFrame([], "a string, b double")
    assert [r["missing_percentage"] for r in profile.missing_percentage(df).collect()] == [None, None]


def test_correlation_undefined_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, None)], "a double, b double, c double")
    out = {(r[0], r[1]): r[2] for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert out[("a", "a")] == 1.0 and out[("a", "b")] is None and out[("a", "c")] is None


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Trip Distance` int, `store and fwd flag` int")
    assert clean.normalize_names(df, {"Store and Fwd Flag": "store_and_fwd"}).columns == ["trip_distance", "store_and_fwd"]
    with pytest.raises(ValueError):
        clean.normalize_names(spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int"))


def test_profiles_and_distributions_on_an_empty_table(spark):
    from tripforge.sources.tables import GREEN_NUMERIC, GREEN_RAW
    empty = spark.createDataFrame([], GREEN_RAW)
    assert [r["null_percentage"] for r in profile.null_percentage(empty).collect()] == []
    assert all(r["missing_percentage"] is None for r in profile.missing_percentage(empty).collect())
    assert all(r["count"] == 0 and r["mean"] is None for r in profile.profile_describe(empty, GREEN_NUMERIC).collect())
    assert distributions.histogram(empty, "fare_amount", 9).count() == 0
    assert distributions.histogram_auto(empty, "fare_amount").count() == 0
    assert distributions.scatter_grid(empty, "fare_amount", "tip_amount").count() == 0
    assert distributions.density_curve(empty, "fare_amount").count() == 0
    assert outliers.iqr_outlier_report(empty, ["fare_amount"]).first()["outlier_count"] == 0
    assert all(r["correlation"] is None for r in profile.correlation_matrix(empty, GREEN_NUMERIC).collect())


def test_histogram_with_explicit_edges(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 0.5, 1.0, 2.0, 3.0, None]], "v double")
    out = distributions.histogram_edges(df, "v", [0.0, 1.0, 3.0], "n").orderBy("bin").collect()
    assert [(r["bin"], r["n"]) for r in out] == [(1, 2), (2, 3)]
    with pytest.raises(ValueError):
        distributions.histogram_edges(df, "v", [1.0, 1.0])


def test_head_tail_and_extreme_group(spark):
    from tripforge.operators import ranking
    df = spark.createDataFrame([(3, "c"), (1, "a"), (None, "n"), (2, "b")], "k int, v string")
    assert [r["v"] for r in ranking.head_tail(df, 2, ["k"]).collect()] == ["n", "a"]
    assert [r["v"] for r in ranking.head_tail(df, 2, ["k"], last=True).collect()] == ["b", "c"]
    groups = spark.createDataFrame([("x", 5), ("a", 5), ("b", 1)], "g string, n int")
    assert ranking.extreme_group(groups, "n", True, ["g"]).first()["g"] == "a"
    assert ranking.extreme_group(groups, "n", False, ["g"]).first()["g"] == "b"


def test_quantiles_count_each_value_first(spark):
    import numpy as np
    from tripforge.operators import quantiles
    rng = np.random.default_rng(4)
    rows = [(int(z), float(v)) for z, v in zip(rng.integers(0, 3, 500), rng.integers(-40, 60, 500) / 4)] + [(0, None), (7, None)]
    df = spark.createDataFrame(rows, "zone int, `a b` double").withColumn("none", F.lit(None).cast("double"))
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    found = quantiles.fit_quantiles(df, ["a b", "none"], probabilities)
    assert found["none"] is None
    assert np.allclose(found["a b"], np.quantile([v for _, v in rows if v is not None], probabilities))
    by_zone = quantiles.quantiles_by(df, "zone", "a b", probabilities, "n")
    for r in by_zone.collect():
        values = [v for z, v in rows if z == r.zone and v is not None]
        assert r.n == sum(z == r.zone for z, _ in rows)
        assert r.quantiles is None if not values else np.allclose(r.quantiles, np.quantile(values, probabilities))
    # The first exchange deals counted values by value, not only by group.
    plan = by_zone._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(zone#\d+, [^0-9]", plan)
