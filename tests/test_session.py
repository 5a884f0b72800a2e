"""The shared checkpoint folder and per-run folders under it."""

from __future__ import annotations

from tickframe.session import checkpoint_root, fresh_dir, materialize


def test_checkpoint_root_is_the_session_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    kept = materialize(df)
    assert sorted(kept.collect()) == sorted(df.collect())
    assert "Filter" not in kept._jdf.queryExecution().optimizedPlan().toString()
