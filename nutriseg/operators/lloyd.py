"""Deterministic k-means (Lloyd iterations) from given start centres.

``pyspark.ml.clustering.KMeans`` takes no initial centres, so warm starts and
reproducible sweeps use this loop.  Each update is one pass over the (cached)
rows: every task sums its rows per nearest centre, so only ``k`` rows per task
cross the shuffle and only ``k`` centres reach the driver.

Several models (for example one per k of a sweep) iterate together: one pass
updates them all, so a sweep costs one scan per update instead of one per model
and update.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import dist

from pyspark.sql import DataFrame

from nutriseg.operators.centres import ClusterMoments, attracted_moments, ordered

MAX_ITER = 20
TOL = 1e-4


@dataclass(frozen=True)
class LloydResult:
    """Final centres, updates done, and what the final centres attract."""

    centres: tuple[tuple[int, tuple[float, ...]], ...]
    iterations: int
    moments: list[ClusterMoments]

    @property
    def sizes(self) -> dict[int, int]:
        return {m.cluster: m.n for m in self.moments}

    @property
    def costs(self) -> dict[int, float]:
        return {m.cluster: m.cost for m in self.moments}


def lloyd_many(
    rows: DataFrame, xcols: list[str], starts: dict[int, object], max_iter: int = MAX_ITER, tol: float = TOL
) -> dict[int, LloydResult]:
    """Iterate several models together; each stops on its own after ``max_iter``
    updates or once none of its centres moved more than ``tol`` (Euclidean).

    A centre without rows stays where it is.  ``rows`` should be persisted by the
    caller: every update reads it once.
    """
    current = {m: tuple(zip(*ordered(tuple(s)))) for m, s in starts.items()}
    iterations = dict.fromkeys(current, 0)
    active = set(current) if max_iter > 0 else set()
    while active:
        found = attracted_moments(rows, {m: (xcols, current[m]) for m in active})
        for m in sorted(active):
            means = {c.cluster: c.means for c in found[m]}
            new = tuple((k, means.get(k, c)) for k, c in current[m])
            moved = max(dist(a, b) for (_, a), (_, b) in zip(current[m], new))
            current[m] = new
            iterations[m] += 1
            if moved <= tol or iterations[m] >= max_iter:
                active.discard(m)
    moments = attracted_moments(rows, {m: (xcols, c) for m, c in current.items()})
    return {m: LloydResult(current[m], iterations[m], moments[m]) for m in current}


def lloyd(rows: DataFrame, xcols: list[str], start, max_iter: int = MAX_ITER, tol: float = TOL) -> LloydResult:
    """Lloyd updates of one model from ``start`` centres."""
    return lloyd_many(rows, xcols, {0: start}, max_iter, tol)[0]
