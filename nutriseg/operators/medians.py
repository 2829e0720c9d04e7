"""Exact medians per group, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriseg.operators.ordering import running_total
from nutriseg.session import staged


def lower_medians(counts: DataFrame, group: list[str]) -> DataFrame:
    """``group`` columns and ``median``: of n values in ascending order, that at n / 2 rounded up.

    ``counts`` has the group, a ``value`` that is not null, and the number ``n`` of times it
    occurs; a value may have several rows. All values of all groups are put in one order,
    cut into ranges, and counted up. So a large group is spread over many tasks, and its
    median is the value at a known place.
    """
    counts = staged(counts.groupBy(*group, "value").agg(F.sum("n").alias("n")), "value-counts")
    placed = staged(running_total(counts, [*map(F.col, group), F.col("value")], "n", "before"), "value-places")
    middle = F.min("before") + F.floor((F.sum("n") + 1) / 2)
    groups = placed.groupBy(*group).agg(middle.alias("middle"))
    found = (F.col("before") < F.col("middle")) & (F.col("middle") <= F.col("before") + F.col("n"))
    return placed.join(groups, group).filter(found).select(*group, F.col("value").alias("median"))
