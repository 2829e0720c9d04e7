"""The command-line runner finds every batch job of the plan modules."""

from __future__ import annotations

from nutriseg.__main__ import jobs, main


def test_job_table_lists_the_batch_jobs():
    table = jobs()
    for name in ("feature_mart", "model_load_score", "cluster_training_job", "label_latest", "product_ingest_job"):
        assert name in table
    assert not any(name.startswith("_") for name in table)


def test_runs_a_job_and_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["run_summary", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
