"""Reports on product rows scored with a stored run.

A run's saved deviations scale the complete rows (value / deviation, 0 where the
deviation is 0) and each row takes the nearest of the run's centres by squared
Euclidean distance, ties to the lower cluster.  The default run is the
latest-started succeeded run with a saved scaler.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from nutriseg.functions.nutrients import all_of, as_float, is_finite
from nutriseg.functions.tags import top_tag
from nutriseg.functions.geometry import scaled
from nutriseg.operators.features import COMPLETE, cast_rows, complete_rows, scaled_names
from nutriseg.operators.scoring import CentroidModel, load_run, score_products
from nutriseg.operators.centres import attracted_moments
from nutriseg.operators.silhouette import fused_silhouettes, silhouette_by_cluster, silhouette_summary
from nutriseg.schema import LABEL_COLUMN, PRODUCT_COLUMNS
from nutriseg.session import scratch_path
from nutriseg.plans.quality import TAG_LIST_SQL
from nutriseg.plans.sql_text import X, scored_cte, silhouette_cte
from nutriseg.sources.tables import Tables



def _scored_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> tuple[DataFrame, CentroidModel, Tables]:
    """Complete rows scored with run ``run_id``, the run's model and the table handles."""
    t = Tables(spark, tables_dir)
    model = load_run(t.model_runs, t.run_centres, run_id)
    return score_products(t.food_products, t.roles, model), model, t


def model_load_score(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, counts: Observation | str = "scored_products"
) -> DataFrame:
    """``(code, prediction, distance)`` for every complete row, repeats included.

    While the result is computed, ``counts`` observes how many product rows were
    ``scored`` and how many incomplete ones were left ``unlabelled``.
    """
    t = Tables(spark, tables_dir)
    model = load_run(t.model_runs, t.run_centres, run_id)
    complete = all_of([is_finite(as_float(c)) for c in t.roles.numeric])
    products = t.food_products.observe(
        counts, F.count_if(complete).alias("scored"), F.count_if(~complete).alias("unlabelled")
    )
    rows = score_products(products, t.roles, model)
    return rows.select("code", F.col("prediction").cast("int"), "distance")


def scoring_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: product rows scored (complete) and rows left unlabelled (incomplete)."""
    t = Tables(spark, tables_dir)
    flag = cast_rows(t.food_products, t.roles).select(COMPLETE)
    return flag.agg(F.count_if(F.col(COMPLETE)).alias("scored"), F.count_if(~F.col(COMPLETE)).alias("unlabelled"))


def labelled_preview(spark: SparkSession, tables_dir: str, run_id: int | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` scored rows by code (nulls last), then distance, then cluster."""
    return (
        model_load_score(spark, tables_dir, run_id)
        .orderBy(F.col("code").asc_nulls_last(), "distance", "prediction")
        .limit(n)
    )


def clustering_cost(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per cluster with rows: row count and the sum of squared distances to its centre."""
    rows, _, _ = _scored_run(spark, tables_dir, run_id)
    return rows.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("distance").alias("cost")
    )


def cluster_nutrient_profile(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per cluster: row count and the mean float-cast (unscaled) value of each nutrient."""
    rows, _, t = _scored_run(spark, tables_dir, run_id)
    return rows.groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(f"mean_{c}") for c in t.roles.numeric]
    )


def cluster_category_mix(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per (cluster, top-level tag): rows and their share of the cluster's rows.

    The grouped counts are small (clusters x tags), so the share is a window
    over the aggregate, not over the rows.
    """
    rows, _, _ = _scored_run(spark, tables_dir, run_id)
    counts = rows.groupBy(
        F.col("prediction").cast("int").alias("cluster"), top_tag(F.col("categories_en")).alias("tag")
    ).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(W.partitionBy("cluster"))
    return counts.select("cluster", "tag", "rows", (F.col("rows") / total).alias("share"))


RANK_PARTS = 64


def _ranked(rows: DataFrame, order, n: int, extra: list[str]) -> DataFrame:
    """Top ``n`` rows per cluster, found first in each of ``RANK_PARTS`` parts of a cluster.

    Spark inserts a partial per-task group limit before each shuffle, so at most
    ``n`` rows per part and task move, and no task ranks what all tasks found."""
    place = lambda *keys: F.row_number().over(W.partitionBy(*keys).orderBy(*order))
    return (
        rows.select(F.col("prediction").cast("int").alias("cluster"), "code", *extra, "distance")
        .withColumn("_part", F.pmod(F.xxhash64("code", "distance"), F.lit(RANK_PARTS)))
        .withColumn("_place", place("cluster", "_part"))
        .filter(F.col("_place") <= n)
        .withColumn("rank", place("cluster"))
        .filter(F.col("rank") <= n)
        .select("cluster", "rank", "code", *extra, "distance")
    )


def cluster_outliers(spark: SparkSession, tables_dir: str, run_id: int | None = None, n: int = 100) -> DataFrame:
    """The ``n`` rows farthest from their own centre in each cluster."""
    rows, _, _ = _scored_run(spark, tables_dir, run_id)
    return _ranked(rows, [F.col("distance").desc(), F.col("code").asc_nulls_last()], n, [])


def cluster_representatives(spark: SparkSession, tables_dir: str, run_id: int | None = None, n: int = 5) -> DataFrame:
    """The ``n`` rows nearest to each centre, with their product names."""
    rows, _, _ = _scored_run(spark, tables_dir, run_id)
    return _ranked(rows, [F.col("distance").asc(), F.col("code").asc_nulls_last()], n, ["product_name"])


def silhouette_score(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One row: the run, scored rows, non-empty clusters and the mean silhouette."""
    rows, model, t = _scored_run(spark, tables_dir, run_id)
    xcols = scaled_names(len(t.roles.numeric))
    summary = silhouette_summary(rows, xcols)
    return summary.select(F.lit(model.run_id).cast("long").alias("run_id"), "rows", "clusters", "silhouette")


def silhouette_per_cluster(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per non-empty cluster: rows and the mean silhouette of its rows."""
    rows, _, t = _scored_run(spark, tables_dir, run_id)
    return silhouette_by_cluster(rows, scaled_names(len(t.roles.numeric)))


def run_silhouette_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every succeeded run with a saved scaler by its silhouette on today's rows.

    The complete rows are cached once.  All runs are evaluated together: one
    pass labels the rows under every run and aggregates each run's cluster
    moments, one more pass scores every run's silhouette.  Runs whose model
    leaves fewer than two non-empty clusters get no row.
    """
    t = Tables(spark, tables_dir)
    runs = (
        t.model_runs.filter((F.col("status") == "succeeded") & F.col("scaler_std").isNotNull())
        .join(t.run_centres, "run_id", "left_semi")
        .select("run_id")
        .collect()
    )
    roles = t.roles
    models = {}
    cols = []
    for i, r in enumerate(runs):
        model = load_run(t.model_runs, t.run_centres, int(r["run_id"]))
        xcols = [f"_r{i}_{n}" for n in scaled_names(len(roles.numeric))]
        cols += [x.alias(n) for x, n in zip(scaled(roles.numeric, model.deviations), xcols)]
        models[i] = (model, xcols)
    base = complete_rows(t.food_products, roles).select(*roles.numeric).persist()
    try:
        rows = base.select(*cols)
        runs_scored = {i: (xcols, model.centres) for i, (model, xcols) in models.items()}
        moments = attracted_moments(rows, runs_scored) if models else {}
        sil = fused_silhouettes(rows, {i: (*runs_scored[i], moments[i]) for i in models})
        results = [(models[i][0].run_id, len(moments[i]), s) for i, s in sil.items() if s is not None]
    finally:
        base.unpersist()
    out = spark.createDataFrame(results, "run_id long, clusters int, silhouette double")
    return out.withColumn("rank", F.rank().over(W.orderBy(F.col("silhouette").desc())).cast("int"))


def append_labels(spark: SparkSession, labels: DataFrame, table_path: str, staging_path: str) -> DataFrame:
    """Append ``(code, prediction)`` rows to the Parquet product table at ``table_path``.

    The labels are written to ``staging_path`` first, so they are fixed before
    the append: a plan that reads the table it appends to would otherwise label
    its own new rows.  The other 17 columns of the appended rows are null.
    """
    labels.select("code", F.col("prediction").cast("int").alias(LABEL_COLUMN)).write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    target = spark.read.parquet(table_path)
    staged.unionByName(target.limit(0), allowMissingColumns=True).select(*target.columns).write.mode("append").parquet(
        table_path
    )
    return spark.read.parquet(table_path)


def prediction_writeback_append(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, table_path: str | None = None
) -> DataFrame:
    """Write labels back as new rows of the product table, as the original job does.

    With ``table_path`` (the writable product table) the labels are appended
    there.  Without it the stored table is treated as read-only: it is copied to
    a new folder below the checkpoint folder and the labels appended to the copy.
    Returns the product table after the append.
    """
    rows, _, t = _scored_run(spark, tables_dir, run_id)
    base = scratch_path(spark, "writeback")
    if table_path is None:
        table_path = f"{base}/food_products"
        t.food_products.select(*PRODUCT_COLUMNS).write.mode("errorifexists").parquet(table_path)
    return append_labels(spark, rows.select("code", "prediction"), table_path, f"{base}/labels")


_SCORED = scored_cte(own_space=False)

MODEL_LOAD_SCORE_SQL = f"""
WITH {_SCORED}
SELECT code, CAST(prediction AS INTEGER) AS prediction, distance FROM scored
"""

LABELLED_PREVIEW_SQL = MODEL_LOAD_SCORE_SQL + "ORDER BY code NULLS LAST, distance, prediction LIMIT 20\n"

CLUSTERING_COST_SQL = f"""
WITH {_SCORED}
SELECT CAST(prediction AS INTEGER) AS cluster, count(*) AS rows, sum(distance) AS cost FROM scored GROUP BY prediction
"""

CLUSTER_NUTRIENT_PROFILE_SQL = f"""
WITH {_SCORED}
SELECT CAST(prediction AS INTEGER) AS cluster, count(*) AS rows, {', '.join(f'avg({x}) AS mean_{x}' for x in X)}
FROM scored GROUP BY prediction
"""

CLUSTER_CATEGORY_MIX_SQL = f"""
WITH {_SCORED},
t AS (SELECT CAST(prediction AS INTEGER) AS cluster, ({TAG_LIST_SQL})[1] AS tag FROM scored),
g AS (SELECT cluster, tag, count(*) AS rows FROM t GROUP BY cluster, tag)
SELECT cluster, tag, rows, rows / sum(rows) OVER (PARTITION BY cluster) AS share FROM g
"""

CLUSTER_OUTLIERS_SQL = f"""
WITH {_SCORED},
k AS (SELECT CAST(prediction AS INTEGER) AS cluster,
             CAST(row_number() OVER (PARTITION BY prediction ORDER BY distance DESC, code ASC NULLS LAST) AS INTEGER) AS rank,
             code, distance FROM scored)
SELECT cluster, rank, code, distance FROM k WHERE rank <= 100
"""

CLUSTER_REPRESENTATIVES_SQL = f"""
WITH {_SCORED},
k AS (SELECT CAST(prediction AS INTEGER) AS cluster,
             CAST(row_number() OVER (PARTITION BY prediction ORDER BY distance ASC, code ASC NULLS LAST) AS INTEGER) AS rank,
             code, product_name, distance FROM scored)
SELECT cluster, rank, code, product_name, distance FROM k WHERE rank <= 5
"""

SILHOUETTE_SCORE_SQL = f"""
WITH {_SCORED},
{silhouette_cte()}
SELECT (SELECT run_id FROM r) AS run_id, count(*) AS rows, CAST((SELECT count(*) FROM cs) AS INTEGER) AS clusters,
       avg(s) AS silhouette
FROM sil
"""

SILHOUETTE_PER_CLUSTER_SQL = f"""
WITH {_SCORED},
{silhouette_cte()}
SELECT CAST(c AS INTEGER) AS cluster, count(*) AS rows, avg(s) AS silhouette FROM sil GROUP BY c
"""
