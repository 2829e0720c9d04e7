"""Feature columns against fixed centres, in Arrow batches.

Centres are model state (k rows of a few coordinates) and travel with the task. A
batch is compared with one centre at a time, so the cost is rows x k x features and
the memory a few columns of the batch, whatever k is. What is summed per cluster
leaves a task as at most one row per model and cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = Sequence[tuple[int, Sequence[float]]]
# Feature columns and centres of each model; the keys are integers.
Models = dict[int, tuple[list[str], Centres]]


@dataclass(frozen=True)
class ClusterMoments:
    """Rows of one cluster: count, feature means and population variances.

    ``cost`` is the sum of squared distances to the centre that attracted the rows,
    where there is one.
    """

    cluster: int
    n: int
    means: tuple[float, ...]
    variances: tuple[float, ...]
    cost: float | None = None


def squared_distances(xs: list[np.ndarray], centre: Sequence[float]) -> np.ndarray:
    """Squared Euclidean distance of every row of the columns ``xs`` to one centre."""
    total = np.zeros(len(xs[0]))
    for x, c in zip(xs, centre, strict=True):
        total += np.square(x - c)
    return total


def nearest(xs: list[np.ndarray], centres: Sequence[Sequence[float]]) -> tuple[np.ndarray, np.ndarray]:
    """Position of each row's nearest centre and its squared distance; ties go to the first centre."""
    best = squared_distances(xs, centres[0])
    where = np.zeros(len(best), np.int64)
    for i, centre in enumerate(centres[1:], 1):
        distance = squared_distances(xs, centre)
        where[distance < best] = i
        np.minimum(best, distance, out=best)
    return where, best


def columns_of(batch: pa.RecordBatch, names: Iterable[str]) -> list[np.ndarray]:
    return [batch.column(n).to_numpy(zero_copy_only=False) for n in names]


def ordered(centres: Centres) -> tuple[list[int], list[tuple[float, ...]]]:
    """Cluster numbers in ascending order and their centres."""
    if not centres:
        raise ValueError("no centres given")
    numbers, places = zip(*sorted((int(k), tuple(map(float, c))) for k, c in centres))
    return list(numbers), list(places)


def nearest_centre(xcols: list[str], centres: Centres) -> Column:
    """``struct(distance, cluster)`` of each row's nearest centre; ties go to the lower cluster."""
    numbers, places = ordered(centres)
    if any(len(p) != len(xcols) for p in places):
        raise ValueError(f"centres have {len(places[0])} coordinates, rows have {len(xcols)}")

    def find(*xs: pa.Array) -> pa.Array:
        where, distance = nearest([x.to_numpy(zero_copy_only=False) for x in xs], places)
        clusters = np.array(numbers, np.int32)[where]
        return pa.StructArray.from_arrays([pa.array(distance), pa.array(clusters)], ["distance", "cluster"])

    return F.arrow_udf(find, "distance double, cluster int")(*xcols)


def attracted_moments(rows: DataFrame, models: Models) -> dict[int, list[ClusterMoments]]:
    """Moments of the rows nearest to each centre, for several models in one pass.

    Rows are summed as offsets from their centre, which keeps the variances exact where
    features are large. Clusters without rows are left out.
    """
    dim = len(next(iter(models.values()))[0])
    wanted = list(dict.fromkeys(x for xcols, _ in models.values() for x in xcols))
    state = {m: (xcols, *ordered(centres)) for m, (xcols, centres) in models.items()}

    def add(batches):
        sums = {m: np.zeros((1 + 2 * dim, len(numbers))) for m, (_, numbers, _) in state.items()}
        for batch in batches:
            for m, (xcols, numbers, places) in state.items():
                xs = columns_of(batch, xcols)
                where, _ = nearest(xs, places)
                total, k = sums[m], len(numbers)
                total[0] += np.bincount(where, minlength=k)
                for j, (x, c) in enumerate(zip(xs, np.array(places).T)):
                    offset = x - c[where]
                    total[1 + j] += np.bincount(where, offset, k)
                    total[1 + dim + j] += np.bincount(where, np.square(offset), k)
        found = [(m, i, s.tolist()) for m, total in sums.items() for i, s in enumerate(total.T) if s[0]]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["model", "place", "sums"])

    parts = rows.select(*wanted).mapInArrow(add, "model long, place long, sums array<double>")
    totals = parts.groupBy("model", "place").agg(F.array(*[F.sum(F.col("sums")[j]) for j in range(1 + 2 * dim)]).alias("sums"))
    out: dict[int, list[ClusterMoments]] = {m: [] for m in models}
    for r in sorted(totals.collect(), key=lambda r: r.place):
        _, numbers, places = state[r.model]
        n, offsets, squares = r.sums[0], np.array(r.sums[1 : 1 + dim]), np.array(r.sums[1 + dim :])
        means = np.array(places[r.place]) + offsets / n
        variances = np.maximum(squares / n - np.square(offsets / n), 0)
        out[r.model].append(
            ClusterMoments(numbers[r.place], int(n), tuple(means.tolist()), tuple(variances.tolist()), float(squares.sum()))
        )
    return out
