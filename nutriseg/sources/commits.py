"""Numbered commit records: a folder's state changes all at once, or not at all.

A job first writes its data to new folders and then appends one small record that names
them. Readers follow the latest record, so data of a job that stopped earlier is never
seen. One job at a time may commit to a folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = "number long, state string"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    spark.createDataFrame([], RECORDS).write.mode("ignore").json(f"{folder}/commits")
    return spark.read.schema(RECORDS).json(f"{folder}/commits")


def latest_state(spark: SparkSession, folder: str) -> tuple[int, dict]:
    """Number and state of the latest commit; 0 and an empty state before the first."""
    last = _records(spark, folder).agg(F.max(F.struct("number", "state")).alias("last")).first()["last"]
    return (last["number"], json.loads(last["state"])) if last else (0, {})


def commit_state(spark: SparkSession, folder: str, state: dict) -> int:
    """Make ``state`` the folder's latest and return its number."""
    number = latest_state(spark, folder)[0] + 1
    spark.createDataFrame([(number, json.dumps(state))], RECORDS).coalesce(1).write.mode("append").json(f"{folder}/commits")
    return number
