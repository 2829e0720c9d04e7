"""CSV export files, catalog DDL and a saved training pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

from nutriseg.operators.features import complete_rows
from nutriseg.operators.mllib import score_with_saved_pipeline
from nutriseg.plans.clustering import cluster_training_job, train_clusters
from nutriseg.plans.features import prepare_features
from nutriseg.plans.labels import attach_labels
from nutriseg.schema import DEFAULT_ROLES, EXPORT_HEADER, LOADED_COLUMNS
from nutriseg.sources.catalog import add_label_column, append_rows, create_product_table
from nutriseg.sources.csv_files import CORRUPT, read_export_csv, with_label_column
from nutriseg.sources.tables import Tables


def line(code, name, value):
    return ",".join([code, name] + [value] * 15 + ["Snacks"])


def test_csv_file_load_and_catalog(spark, tmp_path):
    text = "\n".join([EXPORT_HEADER, line("007", "plain", "1.5"), line("2", '"q, r"', "2.5"), line("3", "", "")]) + "\n"
    path = tmp_path / "food_export_000001.csv"
    path.write_text(text)
    rows = read_export_csv(spark, str(path)).collect()
    assert [(r["code"], r["product_name"], r["fat_100g"]) for r in rows] == [(7, "plain", 1.5), (2, "q, r", 2.5), (3, None, None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("\n".join([EXPORT_HEADER, line("4", "bad", "abc")]) + "\n")
    with pytest.raises(Exception):
        read_export_csv(spark, str(bad)).collect()
    (kept,) = read_export_csv(spark, str(bad), strict=False).collect()
    assert kept[CORRUPT] is not None

    name = create_product_table(spark, "catalogue_test", "food_products", str(tmp_path / "db"))
    assert create_product_table(spark, "catalogue_test", "food_products", str(tmp_path / "db")) == name
    assert add_label_column(spark, name) is True
    assert add_label_column(spark, name) is False
    append_rows(with_label_column(read_export_csv(spark, str(path))), name)
    table = spark.table(name)
    assert table.columns == list(LOADED_COLUMNS) + ["prediction"]
    assert table.count() == 3 and table.filter("prediction IS NULL").count() == 3


def test_saved_pipeline_gives_the_same_labels(spark, sf0001, tmp_path):
    labels_path, model_path = str(tmp_path / "labels"), str(tmp_path / "model")
    job = cluster_training_job(spark, sf0001, model_path=model_path, labels_path=labels_path)
    t = Tables(spark, sf0001)
    again = score_with_saved_pipeline(model_path, complete_rows(t.food_products, t.roles))
    first = Counter((r["code"], r["prediction"]) for r in job.collect())
    second = Counter((r["code"], r["prediction"]) for r in again.select("code", "prediction").collect())
    assert first == second
    assert job.first()["silhouette"] is not None


def test_catalog_table_is_prepared_trained_on_and_labelled(spark, tmp_path):
    values = {0: "1", 1: "1.5", 2: "2", 3: "90", 4: "91", 5: ""}
    path = tmp_path / "food_export_000002.csv"
    path.write_text("\n".join([EXPORT_HEADER, *(line(str(c), f"food {c}", v) for c, v in values.items())]) + "\n")
    name = create_product_table(spark, "training_test", "food_products", str(tmp_path / "db"))
    add_label_column(spark, name)
    append_rows(read_export_csv(spark, str(path)), name)

    assert prepare_features(spark.table(name), DEFAULT_ROLES).count() == 5
    labels = train_clusters(spark.table(name), DEFAULT_ROLES, str(tmp_path / "model"), str(tmp_path / "labels"))
    found = {r["code"]: r["prediction"] for r in labels.collect()}
    assert found[0] == found[1] == found[2] != found[3] == found[4] and 5 not in found

    merged = attach_labels(spark.table(name), labels.select("code", labels["prediction"].alias("label")))
    assert {r["code"]: r["prediction"] for r in merged.collect()} == {**found, 5: None}
    append_rows(labels.select("code", "prediction"), name)
    assert spark.table(name).count() == 11 and spark.table(name).filter("prediction IS NOT NULL").count() == 5


def test_labels_reach_repeated_and_zero_codes_but_not_null_ones(spark):
    nulls = [f"cast(null as {'double' if c.endswith('_100g') else 'string'}) as {c}" for c in LOADED_COLUMNS if c != "code"]
    products = spark.createDataFrame([(c,) for c in (0, 0, 1, 1, 2, None)], "code long").selectExpr("code", *nulls)
    labels = spark.createDataFrame([(0, 7), (1, 3), (9, 4)], "code long, label int")
    got = Counter((r["code"], r["prediction"]) for r in attach_labels(products, labels).collect())
    assert got == {(0, 7): 2, (1, 3): 2, (2, None): 1, (None, None): 1}
