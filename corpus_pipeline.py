"""Prepare a corpus for training: filter documents, drop copies and pack the rest into sequences.

``STAGES`` lists the steps. Each takes the session, the documents that the step before
kept and the folder of the tables. All but the last return documents with their columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm.exact_duplicates import exact_duplicates
from nutriseg.llm.language import MIN_MARGIN, accepted_texts, sample_text
from nutriseg.llm.near_duplicates import similar_rows
from nutriseg.llm.packing import pack_texts
from nutriseg.llm.quality import fit, good_texts
from nutriseg.session import staged
from nutriseg.sources.tables import read_table


def one_of_each(docs: DataFrame, find_groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One document of each group: that with the smallest id, and of rows with that id the first.

    ``find_groups`` takes ``row, text`` and gives the ``group`` of every ``row``. Ids may be
    repeated or null, so each row gets a number in place of its id, stored so that it stays the
    same. A document without an id stays only when its whole group has none.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "rows")
    groups = find_groups(rows.select("row", "document.text")).select("row", "group")
    ids = rows.select("row", F.col("document.doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first")
    kept = ids.join(groups, "row").groupBy("group").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return accepted_texts(docs, sample_text(docs), MIN_MARGIN)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality scorer does not take for junk."""
    return good_texts(docs, fit(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    equal = lambda rows: exact_duplicates(rows.withColumnRenamed("row", "doc_id")).select(F.col("doc_id").alias("row"), F.col("keep_id").alias("group"))
    return one_of_each(docs, equal)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by similar texts."""
    return one_of_each(docs, similar_rows)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return pack_texts(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
