"""Where jobs put their stage tables and checkpoints."""

from tripforge.session import cut_lineage, job_dir, shared_dir


def test_job_folders_live_under_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    first, second = job_dir(spark, "x"), job_dir(spark, "x")
    assert first.startswith(base + "/tripforge/x-") and first != second


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(10).selectExpr("id * 2 AS v")
    out = cut_lineage(df)
    assert sorted(r[0] for r in out.collect()) == list(range(0, 20, 2))
