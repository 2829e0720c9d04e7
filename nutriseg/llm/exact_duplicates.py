"""Find documents with equal texts by merging runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutriseg.llm.rows import join_groups
from nutriseg.session import staged
from nutriseg.sources.tables import read_table

# Runs merged at a time: four binomial rounds in one exchange.
FAN_IN = 16
DIGEST = ["text_sha256", "text_check"]


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 of the text with white space collapsed, a second hash to verify it, and the task's number."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.xxhash64("text", F.octet_length("text")).alias("text_check"),
        F.spark_partition_id().alias("run"),
    )


def merge_runs(rows: DataFrame, runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """One row for each digest: the smallest ``doc_id`` as ``keep_id`` and the number of rows as ``group_size``.

    Every task's digests form a run. Runs with neighbouring numbers are merged
    ``fan_in`` at a time until one is left: sorted together, equal digests meet, and the
    first keeps the smallest identifier and the sum of the sizes.
    """
    merged = rows.select(*DIGEST, "run", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    level = F.floor(F.col("run") / fan_in).cast("int")
    while True:
        same = Window.partitionBy("run", *DIGEST).orderBy(F.col("keep_id").asc_nulls_last())
        merged = (
            merged.withColumn("run", level)
            .withColumn("place", F.row_number().over(same))
            .withColumn("group_size", F.sum("group_size").over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .filter("place = 1")
            .drop("place")
        )
        runs = -(-runs // fan_in)
        if runs <= 1:
            return merged.drop("run")


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """For every document, the document that stays of all those with an equal text.

    Texts are equal when identical after replacing each run of ASCII white space by one
    space; null counts as empty. Returns ``doc_id, keep_id, group_size, kept,
    text_sha256``, one row for each input row. The smallest ``doc_id`` stays, and only
    null ids have a null ``keep_id``. When rows repeat an id, all rows with the smallest
    id count as kept. Other columns are not read.
    """
    rows = staged(digests(docs), "digests")
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    groups = staged(merge_runs(rows, runs, fan_in), "digest-groups")
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return join_groups(rows.drop("run"), groups, DIGEST, "group_size").select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256"
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts, over all documents."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
