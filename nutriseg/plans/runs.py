"""Reports on stored training runs: saved metadata, centre separation and drift.

These read ``model_runs`` (one row per run) and ``run_centres`` (k rows per
run): model state, not product data, so their size is bounded by the number of
runs times k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.operators.centres import nearest_centre
from nutriseg.operators.scoring import run_centres_of
from nutriseg.sources.tables import Tables

# Effective model parameters read from saved metadata: (output column, JSON key, type).
METADATA_PARAMS = (
    ("k", "k", "int"),
    ("max_iter", "maxIter", "int"),
    ("tol", "tol", "double"),
    ("seed", "seed", "bigint"),
    ("init_mode", "initMode", "string"),
    ("distance_measure", "distanceMeasure", "string"),
    ("features_col", "featuresCol", "string"),
)


def parse_model_metadata(runs: DataFrame) -> DataFrame:
    """Typed effective parameters from ``metadata_json``: explicit settings win over defaults."""
    j = F.col("metadata_json")

    def path(p: str):
        return F.get_json_object(j, f"$.{p}")

    params = [
        F.coalesce(path(f"paramMap.{key}"), path(f"defaultParamMap.{key}")).try_cast(typ).alias(name)
        for name, key, typ in METADATA_PARAMS
    ]
    explicit = F.array_sort(F.map_keys(F.from_json(path("paramMap"), "map<string,string>")))
    return runs.select(
        "run_id",
        path("sparkVersion").alias("spark_version"),
        path("uid").alias("uid"),
        F.timestamp_millis(path("timestamp").try_cast("bigint")).alias("saved_at"),
        *params,
        explicit.alias("explicit_params"),
    )


def model_metadata_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run with its saved model's version, uid, save time and parameters."""
    return parse_model_metadata(Tables(spark, tables_dir).model_runs)


def _euclidean_sql(a: str, b: str) -> str:
    return f"sqrt(aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (acc, v) -> acc + v))"


CENTRE_SEPARATION_SQL = """
SELECT a.run_id, a.cluster AS cluster_a, b.cluster AS cluster_b,
       sqrt(list_sum(list_transform(list_zip(a.centre, b.centre), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance
FROM run_centres a JOIN run_centres b ON a.run_id = b.run_id AND a.cluster < b.cluster
"""


def centre_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean distance between every two centres of each stored run.

    An equi-join of the centre table with itself on the run: each run
    contributes k(k-1)/2 rows, the size of the answer itself.
    """
    c = Tables(spark, tables_dir).run_centres
    a = c.select("run_id", F.col("cluster").alias("cluster_a"), F.col("centre").alias("ca"))
    b = c.select("run_id", F.col("cluster").alias("cluster_b"), F.col("centre").alias("cb"))
    return (
        a.join(b, "run_id")
        .filter(F.col("cluster_a") < F.col("cluster_b"))
        .select("run_id", "cluster_a", "cluster_b", F.expr(_euclidean_sql("ca", "cb")).alias("distance"))
    )


def _latest_two(t: Tables) -> tuple[int, int]:
    rows = (
        t.model_runs.filter(F.col("status") == "succeeded")
        .join(t.run_centres.select("run_id").distinct(), "run_id", "left_semi")
        .orderBy(F.col("started_at").desc(), F.col("run_id").desc())
        .select("run_id")
        .limit(2)
        .collect()
    )
    if len(rows) < 2:
        raise ValueError("fewer than two runs with centres")
    return int(rows[1]["run_id"]), int(rows[0]["run_id"])


CENTRE_DRIFT_SQL = """
WITH runs AS (
  SELECT run_id, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS rn
  FROM model_runs WHERE status = 'succeeded' AND run_id IN (SELECT run_id FROM run_centres)
),
a AS (SELECT cluster, centre FROM run_centres WHERE run_id = (SELECT run_id FROM runs WHERE rn = 2)),
b AS (SELECT cluster, centre FROM run_centres WHERE run_id = (SELECT run_id FROM runs WHERE rn = 1)),
d AS (
  SELECT b.cluster AS cluster_b, a.cluster AS cluster_a,
         list_sum(list_transform(list_zip(a.centre, b.centre), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS sq
  FROM b, a
)
SELECT cluster_b, arg_min(cluster_a, (sq, cluster_a)) AS nearest_a, sqrt(min(sq)) AS distance
FROM d GROUP BY cluster_b
"""


def centre_drift(spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None) -> DataFrame:
    """Match each centre of the later run B to the nearest centre of run A and report the distance.

    A's centres are model state (k rows) and travel with the tasks; B's centres are compared row by row, so there is no join.
    Defaults: B is the latest-started succeeded run, A the one before it.
    """
    t = Tables(spark, tables_dir)
    if run_a is None or run_b is None:
        da, db = _latest_two(t)
        run_a = da if run_a is None else run_a
        run_b = db if run_b is None else run_b
    a = run_centres_of(t.run_centres, run_a)
    dim = len(a[0][1])
    cols = [f"_c{j}" for j in range(dim)]
    b = t.run_centres.filter(F.col("run_id") == F.lit(run_b)).select(
        F.col("cluster").alias("cluster_b"), *[F.col("centre")[j].alias(c) for j, c in enumerate(cols)]
    )
    near = nearest_centre(cols, a)
    return b.select(
        "cluster_b",
        near.getField("cluster").cast("int").alias("nearest_a"),
        F.sqrt(near.getField("distance")).alias("distance"),
    )
