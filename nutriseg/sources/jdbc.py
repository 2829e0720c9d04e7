"""Reading and writing the product table over JDBC.

Thin on purpose: Spark's JDBC source does the work.  The reader can split the
scan into parallel ranges of a numeric column (``partitionColumn``, bounds,
``numPartitions``); without them the table is read by one task.  The writer
exposes the save mode (append, overwrite, ignore, error) and batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """The whole table; with a partition column, read in ``num_partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write ``df`` to ``table`` in the given save mode."""
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode must be one of {SAVE_MODES}")
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
