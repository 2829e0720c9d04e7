"""One label per product from all training runs, whose clusters are numbered differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.plans.labels import latest_labelled_runs
from nutriseg.session import staged
from nutriseg.sources.tables import Tables

CONSENSUS_LABELS_SQL = """
WITH ok AS (
  SELECT h.run_id, h.code, min(h.prediction) AS cluster
  FROM label_history h JOIN model_runs r ON r.run_id = h.run_id AND r.status = 'succeeded'
  WHERE h.code <> 0
  GROUP BY h.run_id, h.code
  HAVING count(DISTINCT h.prediction) = 1
),
reference AS (
  SELECT r.run_id FROM model_runs r
  WHERE r.status = 'succeeded' AND r.run_id IN (SELECT run_id FROM label_history)
  ORDER BY r.started_at DESC, r.run_id DESC LIMIT 1
),
shared AS (
  SELECT o.run_id, o.cluster, a.cluster AS target, count(*) AS n
  FROM ok o JOIN ok a ON a.code = o.code AND a.run_id = (SELECT run_id FROM reference)
  GROUP BY o.run_id, o.cluster, a.cluster
),
meaning AS (
  SELECT run_id, cluster, target FROM shared
  QUALIFY row_number() OVER (PARTITION BY run_id, cluster ORDER BY n DESC, target) = 1
),
votes AS (
  SELECT o.code, m.target AS prediction, count(*) AS votes
  FROM ok o JOIN meaning m ON m.run_id = o.run_id AND m.cluster = o.cluster
  GROUP BY o.code, m.target
)
SELECT code, prediction, CAST(votes AS INTEGER) AS votes,
       CAST(sum(votes) OVER (PARTITION BY code) AS INTEGER) AS runs
FROM votes
QUALIFY row_number() OVER (PARTITION BY code ORDER BY votes DESC, prediction) = 1
"""


def clear_labels(label_history: DataFrame, runs: DataFrame) -> DataFrame:
    """``run_id, code, cluster`` for every barcode to which a succeeded run gave one label only."""
    succeeded = runs.filter(F.col("status") == "succeeded").select("run_id")
    labels = label_history.filter(F.col("code") != 0).join(succeeded, "run_id", "left_semi")
    ends = labels.groupBy("run_id", "code").agg(F.min("prediction").alias("cluster"), F.max("prediction").alias("highest"))
    return ends.filter("cluster = highest").drop("highest")


def cluster_meanings(labels: DataFrame, reference: int) -> DataFrame:
    """For each run's cluster, the cluster ``target`` of the reference run that shares most codes with it.

    Ties go to the lower target. A cluster without a shared code has no row. The result has
    at most one row for each cluster of each run.
    """
    targets = labels.filter(F.col("run_id") == reference).select("code", F.col("cluster").alias("target"))
    shared = labels.join(targets, "code").groupBy("run_id", "cluster", "target").agg(F.count("*").alias("n"))
    best = F.max_by("target", F.struct("n", -F.col("target").cast("long")))
    return shared.groupBy("run_id", "cluster").agg(best.alias("target"))


def consensus(label_history: DataFrame, runs: DataFrame, reference: int) -> DataFrame:
    """``code, prediction, votes, runs``: the reference cluster that most runs put each barcode in.

    Each run with one clear label for a barcode casts one vote, translated by
    ``cluster_meanings``. Ties go to the lower cluster.
    """
    labels = staged(clear_labels(label_history, runs), "clear-labels")
    meanings = staged(cluster_meanings(labels, reference), "cluster-meanings")
    votes = labels.join(meanings, ["run_id", "cluster"]).groupBy("code", "target").agg(F.count("*").alias("votes"))
    best = F.max(F.struct("votes", (-F.col("target").cast("long")).alias("lower"))).alias("best")
    found = votes.groupBy("code").agg(best, F.sum("votes").cast("int").alias("runs"))
    return found.select("code", (-F.col("best.lower")).cast("int").alias("prediction"), F.col("best.votes").cast("int").alias("votes"), "runs")


def consensus_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine the labels of all succeeded runs into one per product, in the clusters of the latest run with labels."""
    t = Tables(spark, tables_dir)
    latest = latest_labelled_runs(t, 1)
    if not latest:
        return spark.createDataFrame([], "code long, prediction int, votes int, runs int")
    return consensus(t.label_history, t.model_runs, latest[0])
