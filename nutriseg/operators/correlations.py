"""Correlation of every pair of columns, by values and by ranks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriseg.operators.centres import columns_of
from nutriseg.operators.ordering import running_total
from nutriseg.session import staged


def average_ranks(rows: DataFrame, columns: list[str], total: int) -> tuple[DataFrame, list[str]]:
    """Add each value's ascending rank within its column; equal values share the mean of their ranks.

    ``rows`` has ``total`` rows without nulls. Only distinct values are sorted, all columns
    at once. Their ranks come back by joins on the values, which Spark broadcasts where a
    column has few of them and splits where one value is on many rows.
    """
    entries = F.inline(F.array(*[F.struct(F.lit(j).alias("place"), F.col(c).alias("value")) for j, c in enumerate(columns)]))
    counts = rows.select(entries).groupBy("place", "value").agg(F.count("*").alias("n"))
    before = running_total(counts, [F.col("place"), F.col("value")], "n", "before")
    rank = F.col("before") - F.col("place") * F.lit(total) + (F.col("n") + 1) / 2
    ranks = staged(before.select("place", "value", rank.alias("rank")), "ranks")
    names = [f"_r{j}" for j in range(len(columns))]
    for j, (c, name) in enumerate(zip(columns, names)):
        rows = rows.join(ranks.filter(F.col("place") == j).select(F.col("value").alias(c), F.col("rank").alias(name)), c)
    return rows, names


def correlation_matrix(rows: DataFrame, columns: list[str], means: list[float]) -> np.ndarray:
    """Linear correlations; each task sums the products of its rows' distances from the means."""
    k = len(columns)

    def add(batches):
        total = np.zeros((k, k))
        for batch in batches:
            offsets = np.array(columns_of(batch, columns)) - np.array(means)[:, None]
            total += offsets @ offsets.T
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["sums"])

    parts = rows.select(*columns).mapInArrow(add, "sums array<double>").select(F.posexplode("sums").alias("place", "value"))
    sums = np.zeros(k * k)
    for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():  # one row for each pair of columns
        sums[r.place] = r.value
    sums = sums.reshape(k, k)
    spread = np.sqrt(np.diag(sums))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.clip(sums / spread[:, None] / spread, -1, 1)


def pair_correlations(rows: DataFrame, columns: list[str]) -> list[tuple[str, str, float | None, float | None]]:
    """``(a, b, pearson, spearman)`` for every two columns of rows without nulls; null where a column is constant."""
    aggregates = [f(c).alias(f"{name}{j}") for j, c in enumerate(columns) for name, f in (("mean", F.avg), ("low", F.min), ("high", F.max))]
    seen = rows.agg(F.count("*").alias("total"), *aggregates).first()
    k, total = len(columns), seen["total"]
    varies = [total > 1 and seen[f"low{j}"] != seen[f"high{j}"] for j in range(k)]
    if not any(varies):
        return [(columns[i], columns[j], None, None) for i in range(k) for j in range(i + 1, k)]
    ranked, names = average_ranks(rows, columns, total)
    linear = correlation_matrix(rows, columns, [seen[f"mean{j}"] for j in range(k)])
    by_rank = correlation_matrix(ranked, names, [(total + 1) / 2] * k)
    value = lambda matrix, i, j: float(matrix[i, j]) if varies[i] and varies[j] else None
    return [(columns[i], columns[j], value(linear, i, j), value(by_rank, i, j)) for i in range(k) for j in range(i + 1, k)]
