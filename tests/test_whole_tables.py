"""Nothing is left out: tables of several files or none, many categories, lookalike names."""

from tripforge.operators import encode, profile
from tripforge.session import job_dir
from tripforge.streaming import yellow_stream


def test_streams_read_one_file_several_and_none(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    trips.repartition(3).write.parquet(f"{tmp_path}/several/yellow_trips.parquet")
    trips.limit(0).write.parquet(f"{tmp_path}/none/yellow_trips.parquet")
    one, several, none = (yellow_stream.stream_hourly_borough_counts(spark, d)
                          for d in (sf001, f"{tmp_path}/several", f"{tmp_path}/none"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, several.collect()))
    assert none.count() == 0
    assert yellow_stream.yellow_stream_ingest(spark, f"{tmp_path}/none").count() == 0


def test_one_hot_takes_many_categories_and_lookalikes(spark):
    df = spark.createDataFrame([(f"c{i:03}",) for i in range(65)], "kind string")
    assert len(encode.encode_one_hot(df, "kind").columns) == 64
    df = spark.createDataFrame([("Cash",), ("Credit card",), ("credit card",)], "pay string")
    assert [r[0] for r in encode.encode_one_hot(df, "pay").collect()] == [0.0, 1.0, 1.0]


def test_nan_is_not_missing_and_keys_are_exact(spark):
    df = spark.createDataFrame([(1, float("nan"), ""), (2, None, "a"), (3, 1.0, "a"), (4, 2.0, "b")], "id int, x double, t string")
    assert {r[0]: r[1] for r in profile.missing_percentage(df).collect()} == {"id": 0.0, "x": 25.0, "t": 25.0}
    assert [r[0] for r in profile.key_candidates(df).collect()] == ["id"]


def test_a_run_name_leads_to_the_same_folder(spark):
    assert job_dir(spark, "load") != job_dir(spark, "load")
    spark.conf.set("spark.tripforge.run.name", "january")
    try:
        assert job_dir(spark, "load") == job_dir(spark, "load")
    finally:
        spark.conf.unset("spark.tripforge.run.name")
