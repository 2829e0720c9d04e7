"""Deal documents to a fixed number of shards of nearly equal bytes, equal texts together."""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutriseg.session import staged
from nutriseg.sources.tables import read_table

GROUPS = 16384


def longest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Longest-processing-time schedule: groups by falling size, each to the least-loaded shard."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for group, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        load, shard = loads[0]
        placed[group] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def number_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Add ``task`` and ``slot``: the row's place among its shard's rows in its own task."""
    schema = rows.select("*", F.lit(0).alias("task"), F.lit(0).cast("long").alias("slot")).schema

    def run(batches):
        seen = np.zeros(shards, np.int64)
        for batch in batches:
            mine = batch.column("shard").to_numpy()
            slot = np.empty(len(mine), np.int64)
            for shard in range(shards):
                at = np.flatnonzero(mine == shard)
                slot[at] = seen[shard] + np.arange(len(at))
                seen[shard] += len(at)
            task = pa.array(np.full(len(mine), TaskContext.get().partitionId(), np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, task, pa.array(slot)], schema.names)

    return rows.mapInArrow(run, schema)


def shard_documents(docs: DataFrame, shards: int, groups: int = GROUPS) -> DataFrame:
    """Assign every document to a shard so that the shards' sizes in bytes are nearly equal.

    Returns ``doc_id, size, text_crc32, shard, slot``, one row for each input row. A
    document's size is its text's UTF-8 bytes plus 1; a null text counts as empty.
    Documents with equal texts share a shard. They are gathered by a hash of the text
    into ``groups`` groups, whose sizes are the only thing the driver sees; the largest
    group bounds how far the shards can differ. Slots number each shard's rows from 0
    without gaps, in no defined order. No document is shuffled. Repeated and null ids
    keep their rows; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("text_group"),
    )
    slim = staged(slim, "document-sizes")
    sizes = {r.text_group: r.size for r in slim.groupBy("text_group").agg(F.sum("size").alias("size")).collect()}
    placed = longest_first(sizes, shards)
    spark = docs.sparkSession
    table = F.broadcast(spark.createDataFrame(list(placed.items()), "text_group int, shard int"))
    rows = staged(number_slots(slim.join(table, "text_group").drop("text_group"), shards), "shard-slots")
    # One count for each task and shard: a few numbers for each task.
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "task").agg(F.count("*").alias("n"))
    starts = counts.select("shard", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return rows.join(F.broadcast(starts), ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("first")).alias("slot")
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
