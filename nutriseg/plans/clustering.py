"""Clustering jobs in the current data's own scaled space.

Rows and vectors are the feature mart's: complete rows, each value divided by
its sample deviation over those rows (0 where the deviation is 0).  The prepared
rows are persisted once per job and every pass (each Lloyd update, the final
assignment, the silhouette) reads the cache; the cache is released before the
job returns.
"""

from __future__ import annotations

import json
import logging

from pyspark import StorageLevel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.functions.nutrients import any_of
from nutriseg.functions.geometry import scaled
from nutriseg.operators.features import complete_rows, complete_stats, scaled_names, scaled_rows, scaler_stats
from nutriseg.operators.lloyd import MAX_ITER, TOL, lloyd, lloyd_many
from nutriseg.operators.mllib import fit_pipeline
from nutriseg.operators.model_store import load_model, model_rows, save_model
from nutriseg.operators.scoring import CentroidModel, assign, latest_run, load_run, run_centres_of
from nutriseg.operators.silhouette import fused_silhouettes
from nutriseg.schema import FeatureRoles
from nutriseg.session import scratch_path
from nutriseg.plans.sql_text import scored_cte
from nutriseg.sources.tables import Tables

log = logging.getLogger(__name__)


def _prepared(t: Tables):
    roles = t.roles
    stats = scaler_stats(t.food_products, roles)
    rows = scaled_rows(t.food_products, roles, stats.deviations)
    return rows, stats, scaled_names(len(roles.numeric))


def _cached_prepared(t: Tables, keep: tuple[str, ...] = ()):
    """Complete rows cached once, their scaler statistics and a scaled view over the cache.

    The statistics aggregate is the pass that fills the cache, so the source is
    read once; every later pass divides the cached values by the deviations.
    Returns ``(cache, scaled, stats, xcols)``; the caller unpersists ``cache``.
    """
    roles = t.roles
    products = t.food_products
    cache = complete_rows(products, roles).select(*keep, *roles.numeric).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stats = complete_stats(cache, roles, products.count())
    except Exception:
        cache.unpersist()
        raise
    xcols = scaled_names(len(roles.numeric))
    view = cache.select(*keep, *[x.alias(n) for x, n in zip(scaled(roles.numeric, stats.deviations), xcols)])
    return cache, view, stats, xcols


def _default_centre_run(t: Tables, run_id: int | None) -> int:
    return latest_run(t.model_runs, require_scaler=False) if run_id is None else run_id


def kmeans_assign_given_centres(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Label each prepared row with the nearest of run ``run_id``'s stored centres."""
    t = Tables(spark, tables_dir)
    rows, _, xcols = _prepared(t)
    centres = run_centres_of(t.run_centres, _default_centre_run(t, run_id))
    return assign(rows, xcols, centres).select("code", F.col("prediction").cast("int"), "distance")


def kmeans_from_centres(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, max_iter: int = MAX_ITER, tol: float = TOL
) -> DataFrame:
    """Lloyd iterations from a stored run's centres: final centres, sizes, updates done."""
    t = Tables(spark, tables_dir)
    start = run_centres_of(t.run_centres, _default_centre_run(t, run_id))
    cache, rows, _, xcols = _cached_prepared(t)
    try:
        res = lloyd(rows, xcols, start, max_iter, tol)
    finally:
        cache.unpersist()
    data = [(k, res.iterations, res.sizes.get(k, 0), list(c)) for k, c in res.centres]
    return spark.createDataFrame(data, "cluster int, iterations int, size long, centre array<double>")


def cluster_job_warm_start(
    spark: SparkSession,
    tables_dir: str,
    run_id: int | None = None,
    model_path: str | None = None,
    labels_path: str | None = None,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> DataFrame:
    """Whole training run started from an earlier run's centres.

    Prepares and caches the rows, iterates k-means, saves deviations, centres and
    parameters as one model (replacing an earlier save), scores the silhouette
    of the final labels, and writes ``(code, prediction)`` to a label table,
    which is returned.
    """
    t = Tables(spark, tables_dir)
    source_run = _default_centre_run(t, run_id)
    start = run_centres_of(t.run_centres, source_run)
    base = scratch_path(spark, "warm_start")
    model_path = model_path or f"{base}/model"
    labels_path = labels_path or f"{base}/labels"
    cache, cached, stats, xcols = _cached_prepared(t, ("code",))
    try:
        res = lloyd(cached, xcols, start, max_iter, tol)
        model = CentroidModel(None, stats.deviations, res.centres)
        save_model(
            spark, model, model_path,
            {"k": model.k, "maxIter": max_iter, "tol": tol, "initMode": f"run:{source_run}"},
        )
        labelled = assign(cached, xcols, res.centres)
        s = fused_silhouettes(cached, {0: (xcols, res.centres, res.moments)})[0]
        log.info("warm start from run %s: silhouette %s after %d updates", source_run, s, res.iterations)
        labelled.select("code", F.col("prediction").cast("int")).write.mode("errorifexists").parquet(labels_path)
    finally:
        cache.unpersist()
    return spark.read.parquet(labels_path)


def first_distinct_vectors(rows: DataFrame, xcols: list[str], m: int) -> list[tuple[float, ...]]:
    """The first ``m`` distinct vectors in order of code (nulls last), then vector.

    Each round is a bounded top-n (per-task heaps, no full sort) over the rows
    whose vector is not yet found; every round finds at least one new vector, so
    there are at most ``m`` rounds, usually one.
    """
    vec = F.array(*[F.col(x) for x in xcols])
    found: list[tuple[float, ...]] = []
    while len(found) < m:
        cand = rows
        if found:
            cand = cand.filter(~any_of([vec == F.array(*[F.lit(v) for v in f]) for f in found]))
        got = (
            cand.orderBy(F.col("code").asc_nulls_last(), vec.asc())
            .select(vec.alias("v"))
            .limit(m - len(found))
            .collect()
        )
        if not got:
            break
        for r in got:
            v = tuple(float(x) for x in r["v"])
            if v not in found and len(found) < m:
                found.append(v)
    return found


def k_selection_sweep(spark: SparkSession, tables_dir: str, ks=range(2, 9), max_iter: int = MAX_ITER, tol: float = TOL) -> DataFrame:
    """Cost and silhouette for each k, each fitted deterministically by Lloyd updates.

    Start centres for k are the first k distinct scaled vectors in order of code
    (nulls last), then vector; k is skipped when fewer exist.  All k iterate
    together (one scan per update), and one more scan scores every k's silhouette.
    """
    t = Tables(spark, tables_dir)
    cache, cached, _, xcols = _cached_prepared(t, ("code",))
    out = []
    try:
        ks = sorted(ks)
        starts = first_distinct_vectors(cached, xcols, max(ks))
        todo = {k: list(enumerate(starts[:k])) for k in ks if len(starts) >= k}
        results = lloyd_many(cached, xcols, todo, max_iter, tol) if todo else {}
        sil = fused_silhouettes(cached, {k: (xcols, r.centres, r.moments) for k, r in results.items()})
        for k in sorted(results):
            r = results[k]
            out.append((k, r.iterations, float(sum(r.costs.values())), sil.get(k)))
    finally:
        cache.unpersist()
    return spark.createDataFrame(out, "k int, iterations int, cost double, silhouette double")


def kmeans_fit(
    spark: SparkSession, tables_dir: str, k: int = 2, max_iter: int = MAX_ITER, tol: float = TOL, seed: int = 42
) -> DataFrame:
    """Fit MLlib k-means (k-means|| seeding) on the prepared scaled vectors; return centres."""
    t = Tables(spark, tables_dir)
    rows = complete_rows(t.food_products, t.roles).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_pipeline(rows, t.roles, k=k, max_iter=max_iter, tol=tol, seed=seed)
        centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.stages[-1].clusterCenters())]
    finally:
        rows.unpersist()
    return spark.createDataFrame(centres, "cluster int, centre array<double>")


def train_clusters(
    products: DataFrame,
    roles: FeatureRoles,
    model_path: str,
    labels_path: str,
    k: int = 2,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
    seed: int = 42,
) -> DataFrame:
    """Fit, label, score and save over any product frame: a catalog table, JDBC or files.

    Complete rows are cached once for the fit, the labelling, the silhouette and
    the write.  The whole fitted pipeline (assembler, scaler and k-means) is
    saved, so the saved model applies to raw rows.  Labels ``(code, prediction)``
    are written to ``labels_path`` and returned with the silhouette in a column.
    ``catalog.append_rows`` appends them to a product table, and
    ``labels.attach_labels`` puts them on the product rows by code.
    """
    rows = complete_rows(products, roles).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_pipeline(rows, roles, k=k, max_iter=max_iter, tol=tol, seed=seed)
        labelled = model.transform(rows)
        silhouette = ClusteringEvaluator(
            predictionCol="prediction", featuresCol="scaled_features",
            metricName="silhouette", distanceMeasure="squaredEuclidean",
        ).evaluate(labelled) if len(model.stages[-1].clusterCenters()) > 1 else None
        model.write().overwrite().save(model_path)
        labelled.select("code", F.col("prediction").cast("int")).write.mode("errorifexists").parquet(labels_path)
    finally:
        rows.unpersist()
    log.info("training run: silhouette %s, model saved to %s", silhouette, model_path)
    return products.sparkSession.read.parquet(labels_path).withColumn("silhouette", F.lit(silhouette).cast("double"))


def cluster_training_job(
    spark: SparkSession,
    tables_dir: str,
    k: int = 2,
    max_iter: int = MAX_ITER,
    tol: float = TOL,
    seed: int = 42,
    model_path: str | None = None,
    labels_path: str | None = None,
) -> DataFrame:
    """The whole training run (:func:`train_clusters`) over the stored product table.

    The model and the labels go to new folders below the checkpoint folder unless given paths.
    """
    t = Tables(spark, tables_dir)
    base = scratch_path(spark, "training")
    return train_clusters(
        t.food_products, t.roles, model_path or f"{base}/model", labels_path or f"{base}/labels", k, max_iter, tol, seed
    )


def model_save_reload(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, path: str | None = None
) -> DataFrame:
    """Save a stored run's model to a folder (overwriting), reload it, return the reloaded rows."""
    t = Tables(spark, tables_dir)
    model = load_run(t.model_runs, t.run_centres, run_id)
    meta_row = t.model_runs.filter(F.col("run_id") == F.lit(model.run_id)).select("metadata_json").first()
    params = {}
    if meta_row is not None and meta_row["metadata_json"]:
        meta = json.loads(meta_row["metadata_json"])
        params = {**meta.get("defaultParamMap", {}), **meta.get("paramMap", {})}
    path = path or scratch_path(spark, "model_save")
    save_model(spark, model, path, params)
    reloaded, _ = load_model(spark, path)
    if reloaded.centres != model.centres or reloaded.deviations != model.deviations:
        raise RuntimeError("reloaded model differs from the saved one")
    return model_rows(spark, path, model.run_id)


KMEANS_ASSIGN_GIVEN_CENTRES_SQL = f"""
WITH {scored_cte(own_space=True)}
SELECT code, CAST(prediction AS INTEGER) AS prediction, distance FROM scored
"""
