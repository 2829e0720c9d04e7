"""A table with the current label of each product code, in buckets, so that a merge rewrites few of them."""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.operators.label_order import winning_labels
from nutriseg.session import staged
from nutriseg.sources.commits import commit_state, latest_state

LABELS = "code long, run_id long, prediction int, written_at timestamp"


def _rows(spark: SparkSession, folder: str, places: dict[str, str]) -> DataFrame:
    """The rows of the buckets in ``places``, which maps each to the merge that wrote it."""
    buckets = defaultdict(list)
    for bucket, merge in places.items():
        buckets[merge].append(f"{folder}/data/{merge}/bucket={bucket}")
    paths = [path for group in buckets.values() for path in group]
    return spark.read.schema(LABELS).parquet(*paths) if paths else spark.createDataFrame([], LABELS)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``code, run_id, prediction, written_at``: one row per code."""
    return _rows(spark, folder, latest_state(spark, folder)[1].get("places", {}))


def merge_labels(labels: DataFrame, runs: DataFrame, folder: str, buckets: int = 64) -> None:
    """Merge label writes into the table at ``folder``, which is created by the first merge.

    The label of the latest succeeded run stays, then the latest written, then the smaller,
    so merging rows twice, late or in another order changes nothing. ``runs`` must still list
    the runs of stored labels. Only buckets with a code among ``labels`` are rewritten, and
    one commit record switches to them. The first merge fixes the number of ``buckets``; one
    should hold no more codes than a task can sort.
    """
    spark = labels.sparkSession
    _, state = latest_state(spark, folder)
    buckets = state.get("buckets", buckets)
    columns = [c.split()[0] for c in LABELS.split(", ")]
    new = staged(winning_labels(labels, runs).select(*columns), "new-labels")
    bucket = F.pmod(F.xxhash64("code"), F.lit(buckets)).cast("int")
    touched = [str(r.bucket) for r in new.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return
    places = state.get("places", {})
    stored = _rows(spark, folder, {b: m for b, m in places.items() if b in touched})
    merge = uuid.uuid4().hex
    merged = winning_labels(stored.unionByName(new), runs).select(*columns, bucket.alias("bucket"))
    merged.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(f"{folder}/data/{merge}")
    commit_state(spark, folder, {"buckets": buckets, "places": {**places, **dict.fromkeys(touched, merge)}})
