"""Session-level helpers: the shared work folder and tables kept in it."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession



def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, models or streaming checkpoints put
    them below this folder unless the caller passes a path. A session with a
    local master and no such setting gets a new temporary folder; a cluster must
    name one, because its executors do not share the driver's disk.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="nutriseg-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/nutriseg/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the checkpoint folder and return it as read back.

    The table cuts the lineage and survives lost executors; rows, their partition
    numbers and generated ids are then the same for every later reader.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
