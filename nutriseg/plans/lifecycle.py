"""Whole jobs that load, train, label and deploy, and can be repeated after a stop at any step."""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.functions.geometry import scaled
from nutriseg.operators.features import complete_rows, complete_stats, scaled_names
from nutriseg.operators.lloyd import MAX_ITER, TOL, lloyd
from nutriseg.operators.model_store import deploy_model
from nutriseg.operators.scoring import CentroidModel, assign, load_run
from nutriseg.operators.silhouette import cluster_moments, fused_silhouettes, silhouette_summary
from nutriseg.plans.clustering import first_distinct_vectors
from nutriseg.plans.ingest import ingest_exports
from nutriseg.schema import LABEL_COLUMN, PRODUCT_COLUMNS, FeatureRoles
from nutriseg.session import scratch_path, staged
from nutriseg.sources.catalog import replace_load
from nutriseg.sources.commits import commit_state, latest_state
from nutriseg.sources.tables import Tables

log = logging.getLogger(__name__)

LABEL_LOAD = "labels"  # the part of the product table that holds its label rows


SUMMARY = "rows long, excluded_rows long, k int, iterations int, cost double, silhouette double"


def train(products: DataFrame, roles: FeatureRoles, model_folder: str, k: int = 2, max_iter: int = MAX_ITER, tol: float = TOL, strict: bool = False) -> tuple[DataFrame, tuple | None]:
    """Fit k-means from the first ``k`` distinct vectors and deploy the model.

    Returns the labels ``code, prediction`` and a row of ``SUMMARY``. Without complete rows there
    is no model, no label and no summary. A ``strict`` run fails before it writes anything when
    there are fewer than ``k`` distinct vectors.
    """
    spark = products.sparkSession
    rows = complete_rows(products, roles).select("code", *roles.numeric).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.isEmpty() and not strict:
            return spark.createDataFrame([], "code long, prediction int"), None
        stats = complete_stats(rows, roles, products.count())
        names = scaled_names(len(roles.numeric))
        vectors = rows.select("code", *[x.alias(n) for x, n in zip(scaled(roles.numeric, stats.deviations), names)])
        starts = first_distinct_vectors(vectors, names, k)
        if strict and len(starts) < k:
            raise ValueError(f"{len(starts)} distinct vectors are too few for {k} clusters")
        found = lloyd(vectors, names, list(enumerate(starts)), max_iter, tol)
        silhouette = fused_silhouettes(vectors, {0: (names, found.centres, found.moments)})[0]
        log.info("trained on %d products in %d updates: silhouette %s", stats.n, found.iterations, silhouette)
        labels = staged(assign(vectors, names, found.centres).select("code", F.col("prediction").cast("int")), "labels")
        deploy_model(spark, CentroidModel(None, stats.deviations, found.centres), model_folder, {"k": k, "maxIter": max_iter, "tol": tol, "silhouette": silhouette})
    finally:
        rows.unpersist()
    return labels, (stats.n, stats.excluded, len(starts), found.iterations, float(sum(found.costs.values())), silhouette)


def cluster_training_job_summary(spark: SparkSession, tables_dir: str, location: str | None = None, k: int = 2) -> DataFrame:
    """Train on today's products from a defined start and sum the run up in one row.

    The model is deployed in ``location/model``. The labels are a new table, which a commit
    record then makes the current one (``current_labels``).
    """
    t = Tables(spark, tables_dir)
    location = location or scratch_path(spark, "training_summary")
    labels, summary = train(t.food_products, t.roles, f"{location}/model", k, strict=True)
    path = f"{location}/labels/{uuid.uuid4().hex}"
    labels.write.mode("errorifexists").parquet(path)
    commit_state(spark, location, {"labels": path})
    return spark.createDataFrame([summary], SUMMARY)


def current_labels(spark: SparkSession, location: str) -> DataFrame:
    """``code, prediction`` as the latest complete training run at ``location`` wrote them."""
    return spark.read.parquet(latest_state(spark, location)[1]["labels"])


def export_to_labels_job(spark: SparkSession, tables_dir: str, location: str | None = None, database: str | None = None) -> DataFrame:
    """Load the export files into a product table, cluster it and append the labels to it; returns the table.

    Repeating the job at the same ``location`` and ``database`` loads only new files, and
    replaces the model and the label rows. By default both are new.
    """
    t = Tables(spark, tables_dir)
    location = location or scratch_path(spark, "export_to_labels")
    database = database or f"products_{uuid.uuid4().hex[:8]}"
    ingest_exports(spark, t.product_csv_lines, t.export_files, database, location)
    name = f"`{database}`.`food_products`"
    loaded = spark.table(name).filter(F.col("load_id") != LABEL_LOAD)
    labels, _ = train(loaded, t.roles, f"{location}/model")
    replace_load(labels, name, LABEL_LOAD)
    return spark.table(name).select(*PRODUCT_COLUMNS)


def retrain_promotion_job(spark: SparkSession, tables_dir: str, run_id: int | None = None, deployed: str | None = None) -> DataFrame:
    """Retrain a stored run on today's products and deploy the result only if it separates them better.

    The stored run labels the products in its own scaled space, the new model in today's;
    both labelings are judged by their silhouette in today's. The folder ``deployed`` keeps
    its model unless the new one wins.
    """
    t = Tables(spark, tables_dir)
    roles, champion = t.roles, load_run(t.model_runs, t.run_centres, run_id)
    rows = complete_rows(t.food_products, roles).select(*roles.numeric).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = complete_stats(rows, roles, t.food_products.count())
        names = scaled_names(len(roles.numeric))
        old = [f"_old{j}" for j in range(len(names))]
        columns = zip([*names, *old], [*scaled(roles.numeric, stats.deviations), *scaled(roles.numeric, champion.deviations)])
        vectors = rows.select(*[x.alias(n) for n, x in columns])
        labelled = assign(vectors, old, champion.centres).select(*names, LABEL_COLUMN)
        before = silhouette_summary(labelled, names).first()["silhouette"] if len(cluster_moments(labelled, names)) > 1 else None
        found = lloyd(vectors, names, champion.centres)
        after = fused_silhouettes(vectors, {0: (names, found.centres, found.moments)})[0]
    finally:
        rows.unpersist()
    promoted = after is not None and (before is None or after > before)
    if promoted:
        model = CentroidModel(champion.run_id, stats.deviations, found.centres)
        deploy_model(spark, model, deployed or scratch_path(spark, "deployed"), {"k": model.k, "initMode": f"run:{champion.run_id}"})
    row = [(champion.run_id, stats.n, before, after, promoted)]
    return spark.createDataFrame(row, "run_id long, rows long, champion_silhouette double, challenger_silhouette double, promoted boolean")
