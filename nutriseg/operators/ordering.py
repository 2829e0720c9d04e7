"""Places of rows in an order over a whole table, without one task that sorts them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutriseg.session import staged


PLACE = (1 << 33) - 1  # the bits of a generated id that count the rows of its task; those above number the task


def _ranges(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Rows sorted into ranges, one for each task, with a generated id that grows in ``order``.

    Rows that ``order`` does not tell apart follow one another in the order they are read,
    so any number of them can be spread over tasks.
    """
    found = rows.withColumn("row_read", F.monotonically_increasing_id())
    order = [*order, F.col("row_read")]
    ranged = found.repartitionByRange(*order).sortWithinPartitions(*order).drop("row_read")
    return staged(ranged.withColumn(name, F.monotonically_increasing_id()), "ranges")


def _with_earlier(ranges: DataFrame, name: str, weight: Column) -> DataFrame:
    """Add ``earlier``: the sum of ``weight`` over all ranges before a row's own."""
    part = F.shiftright(name, 33)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    sums = ranges.groupBy(part.alias("range")).agg(F.sum(weight).alias("weight"))
    return ranges.join(F.broadcast(sums.select("range", F.coalesce(F.sum("weight").over(before), F.lit(0)).alias("earlier"))), part == F.col("range"))


def numbered(rows: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """Add each row's place in ``order``, from 1, as the column ``name``.

    Tasks sort one range of rows each, and the sizes of the ranges before give the places.
    Stage ``rows`` when they are costly to compute, because finding the ranges reads them
    once more.
    """
    found = _with_earlier(_ranges(rows, order, name), name, F.lit(1))
    number = F.col("earlier") + F.col(name).bitwiseAND(F.lit(PLACE)) + 1
    return found.select(*(c for c in rows.columns if c != name), number.alias(name))


def running_total(rows: DataFrame, order: list[Column], weight: str, name: str) -> DataFrame:
    """Add, as the column ``name``, the sum of the column ``weight`` over all rows before a row in ``order``."""
    found = _with_earlier(_ranges(rows, order, name), name, F.col(weight))
    before = Window.partitionBy("range").orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("earlier") + F.coalesce(F.sum(weight).over(before), F.lit(0))
    return found.select(*(c for c in rows.columns if c != name), total.alias(name))
