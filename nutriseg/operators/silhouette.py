"""Silhouette under squared Euclidean distance, without any pairwise join.

For cluster ``k`` with ``n_k`` rows, feature means ``m_kj`` and population
variances ``v_kj``, the mean squared distance from a point ``x`` to the rows of
``k`` is ``D(x,k) = sum_j (x_j - m_kj)^2 + v_kj``.  For ``x`` in cluster ``c``::

    a = D(x,c) * n_c / (n_c - 1)
    b = min over other non-empty clusters k of D(x,k)
    s = 0 if n_c == 1 or a == b else (b - a) / max(a, b)

One pass yields the per-cluster moments (k rows, fetched to the driver), and one
more pass sums ``s`` per cluster within each task.  This is the quantity
``ClusteringEvaluator`` computes for ``distanceMeasure="squaredEuclidean"``, at
O(rows x k x features).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriseg.operators.centres import Centres, ClusterMoments, columns_of, nearest, ordered, squared_distances


def cluster_moments(labelled: DataFrame, xcols: list[str], label: str = "prediction") -> list[ClusterMoments]:
    """Row count, means and population variances of each non-empty cluster."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for j, x in enumerate(xcols):
        aggs += [F.avg(x).alias(f"_m{j}"), F.var_pop(x).alias(f"_v{j}")]
    rows = labelled.groupBy(label).agg(*aggs).collect()
    out = []
    for r in rows:
        out.append(
            ClusterMoments(
                int(r[label]),
                int(r["_n"]),
                tuple(float(r[f"_m{j}"]) for j in range(len(xcols))),
                tuple(float(r[f"_v{j}"]) for j in range(len(xcols))),
            )
        )
    return sorted(out, key=lambda m: m.cluster)


def row_silhouettes(xs: list[np.ndarray], clusters: np.ndarray, moments: list[ClusterMoments]) -> np.ndarray:
    """Each row's silhouette, given its cluster number."""
    own, other, size = np.zeros(len(clusters)), np.full(len(clusters), np.inf), np.ones(len(clusters))
    for m in moments:
        distance = squared_distances(xs, m.means) + sum(m.variances)
        mine = clusters == m.cluster
        own[mine], size[mine] = distance[mine], m.n
        np.minimum(other, distance, out=other, where=~mine)
    own *= size / np.maximum(size - 1, 1)
    zero = (size == 1) | (own == other)
    return np.where(zero, 0.0, (other - own) / np.where(zero, 1.0, np.maximum(own, other)))


def _sums(rows: DataFrame, columns: list[str], scorers: dict) -> DataFrame:
    """``model, cluster, rows, total`` of the silhouettes that each scorer finds in a batch.

    ``scorers`` maps a key to ``(xcols, label, moments)``; ``label`` gives a batch's
    cluster numbers.
    """

    def add(batches):
        sums = {(m, c.cluster): [0, 0.0] for m, (_, _, moments) in scorers.items() for c in moments}
        for batch in batches:
            for m, (xcols, label, moments) in scorers.items():
                xs = columns_of(batch, xcols)
                clusters = label(batch, xs)
                found, where = np.unique(clusters, return_inverse=True)
                totals = np.bincount(where, row_silhouettes(xs, clusters, moments), len(found))
                for c, n, total in zip(found.tolist(), np.bincount(where).tolist(), totals.tolist()):
                    sums[m, c][0] += n
                    sums[m, c][1] += total
        rows = [(*key, *value) for key, value in sums.items() if value[0]]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["model", "cluster", "rows", "total"])

    parts = rows.select(*columns).mapInArrow(add, "model long, cluster long, rows long, total double")
    return parts.groupBy("model", "cluster").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))


def _labelled_sums(labelled: DataFrame, xcols: list[str], label: str) -> tuple[DataFrame, int]:
    """Sums of the silhouettes of labelled rows per cluster, and the number of non-empty clusters."""
    moments = cluster_moments(labelled, xcols, label)
    if len(moments) < 2:
        raise ValueError("silhouette needs at least two non-empty clusters")
    given = lambda batch, xs: batch.column(label).to_numpy(zero_copy_only=False)
    return _sums(labelled, [label, *xcols], {0: (xcols, given, moments)}), len(moments)


def silhouette_summary(labelled: DataFrame, xcols: list[str], label: str = "prediction") -> DataFrame:
    """One row: ``rows``, ``clusters`` (non-empty) and mean ``silhouette``."""
    sums, clusters = _labelled_sums(labelled, xcols, label)
    return sums.agg(
        F.sum("rows").alias("rows"),
        F.lit(clusters).cast("int").alias("clusters"),
        (F.sum("total") / F.sum("rows")).alias("silhouette"),
    )


def silhouette_by_cluster(labelled: DataFrame, xcols: list[str], label: str = "prediction") -> DataFrame:
    """Per non-empty cluster: ``rows`` and mean ``silhouette`` of its rows."""
    sums, _ = _labelled_sums(labelled, xcols, label)
    return sums.select(F.col("cluster").cast("int").alias("cluster"), "rows", (F.col("total") / F.col("rows")).alias("silhouette"))


def _by_nearest(centres: Centres):
    """Cluster numbers of a batch by nearest centre."""
    numbers, places = ordered(centres)
    return lambda batch, xs: np.array(numbers)[nearest(xs, places)[0]]


def fused_silhouettes(rows: DataFrame, models: dict) -> dict:
    """Mean silhouette of several labelings of the same rows, in one pass.

    ``models`` maps a key to ``(xcols, centres, moments)``: each model labels a row by its
    nearest centre over its own feature columns.  Models with fewer than two non-empty
    clusters get ``None``.
    """
    usable = {m: (xcols, _by_nearest(c), moments) for m, (xcols, c, moments) in models.items() if len(moments) >= 2}
    result = {m: None for m in models}
    if usable:
        columns = list(dict.fromkeys(x for xcols, _, _ in usable.values() for x in xcols))
        means = _sums(rows, columns, usable).groupBy("model").agg((F.sum("total") / F.sum("rows")).alias("silhouette"))
        result.update({r.model: r.silhouette for r in means.collect()})
    return result
