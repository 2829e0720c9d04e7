"""Model save and reload; physical-plan properties of the main jobs."""

from __future__ import annotations

import re

from nutriseg.operators.model_store import load_model, save_model
from nutriseg.operators.scoring import CentroidModel
from nutriseg.plans import features, scored


def test_save_twice_replaces_and_reload_is_exact(spark, tmp_path):
    path = str(tmp_path / "model")
    first = CentroidModel(1, (1.0, 2.0), ((0, (0.1, 0.2)), (1, (0.3, 0.4)), (2, (0.5, 0.6))))
    second = CentroidModel(2, (0.1 + 0.2, 3.0), ((0, (1e-300, -0.0)), (1, (7.0, 8.0))))
    save_model(spark, first, path, {"k": 3})
    save_model(spark, second, path, {"k": 2, "seed": 42})
    model, meta = load_model(spark, path)
    assert model.centres == second.centres and model.deviations == second.deviations
    assert meta["paramMap"]["k"] == 2 and model.params["seed"] == 42


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_feature_mart_prunes_the_scan_and_stays_in_the_jvm(spark, sf001):
    df = features.feature_mart(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = read_schemas(formatted_plan(df))
    assert schemas and all("prediction" not in s for s in schemas)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "WholeStageCodegen" in plan or "*(" in df._jdf.queryExecution().toString()


def test_label_report_reads_only_what_it_needs(spark, sf001):
    from nutriseg.plans.labels import label_orphans

    schemas = read_schemas(formatted_plan(label_orphans(spark, sf001)))
    assert any(s == "struct<code:bigint>" for s in schemas)
    assert all("product_name" not in s for s in schemas)


def test_top_rows_per_cluster_limit_before_the_shuffle(spark, sf001):
    df = scored.cluster_outliers(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_reloaded_run_scores_like_the_stored_run(spark, sf001, tmp_path):
    from nutriseg.operators.scoring import load_run, score_products
    from nutriseg.plans.clustering import model_save_reload
    from nutriseg.sources.tables import Tables

    path = str(tmp_path / "saved")
    saved = {r["cluster"]: r for r in model_save_reload(spark, sf001, path=path).collect()}
    t = Tables(spark, sf001)
    stored = load_run(t.model_runs, t.run_centres)
    assert {k: tuple(c) for k, c in stored.centres} == {k: tuple(r["centre"]) for k, r in saved.items()}
    assert all(tuple(r["scaler_std"]) == stored.deviations for r in saved.values())
    reloaded, meta = load_model(spark, path)
    assert reloaded.params["k"] == stored.k
    a = score_products(t.food_products, t.roles, stored).select("code", "prediction", "distance")
    b = score_products(t.food_products, t.roles, reloaded).select("code", "prediction", "distance")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_validation_split_and_scoring_report(spark, sf001, tmp_path):
    from nutriseg.plans.quality import clean_products, nutrient_validation, nutrient_violations
    from nutriseg.sources.tables import Tables

    t = Tables(spark, sf001)
    path = str(tmp_path / "validation")
    found = nutrient_validation(spark, sf001, out_path=path)
    lazy = nutrient_violations(t.food_products)
    assert found.exceptAll(lazy).count() == 0 and lazy.exceptAll(found).count() == 0
    clean = clean_products(spark, path)
    quarantined = spark.read.parquet(path).filter("CAST(quarantined AS BOOLEAN)").count()
    assert clean.count() + quarantined == t.food_products.count()
    assert clean.columns == t.food_products.columns
    report = scored.scoring_report(spark, sf001).first()
    assert report["scored"] == scored.model_load_score(spark, sf001).count()
    assert report["scored"] + report["unlabelled"] == t.food_products.count()


def test_current_label_is_a_hash_aggregate(spark, sf001):
    from nutriseg.operators.label_order import winning_labels
    from nutriseg.sources.tables import Tables

    t = Tables(spark, sf001)
    plan = formatted_plan(winning_labels(t.label_history, t.model_runs))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_scoring_counts_incomplete_rows_and_prunes_the_scan(spark, odd_dir):
    from pyspark.sql import Observation

    counts = Observation()
    df = scored.model_load_score(spark, odd_dir, counts=counts)
    rows = df.collect()
    report = scored.scoring_report(spark, odd_dir).first().asDict()
    assert counts.get == report and report["scored"] == len(rows) and report["unlabelled"] > 0
    assert all("product_name" not in s for s in read_schemas(formatted_plan(df)))
