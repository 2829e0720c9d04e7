"""Helpers shared by the corpus jobs: bounded slices of Arrow batches and joins that survive hot keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriseg.operators.sieve import sieve

# A group is hot when it holds more than one row in so many; there are never more hot groups than this.
HOT_SHARE = 1000


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts, null as the empty text."""
    return [t or "" for t in column.to_pylist()]


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner-join ``rows`` with ``groups`` (one row per key), whatever the largest group's size.

    ``size`` is the group's number of rows. Groups with over one row in ``HOT_SHARE``
    are at most ``HOT_SHARE`` groups, so they are broadcast and their rows stay where
    they are; all others are shuffled, none of them large enough to fill a task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.filter(F.col(size) * HOT_SHARE > total))
    rest = groups.filter(F.col(size) * HOT_SHARE <= total)
    return rows.join(hot, keys).unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(rest, keys))
