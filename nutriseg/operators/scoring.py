"""Scoring product rows with stored k-means runs.

A stored run is its saved scaler deviations (``model_runs.scaler_std``) and its
centres (``run_centres``).  Both are model state of ``k x features`` numbers, so
they are fetched to the driver once and sent with the tasks: no join, no shuffle.
Distances are computed in Arrow batches, whose cost grows in line with k.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriseg.functions.geometry import scaled
from nutriseg.operators.centres import nearest_centre
from nutriseg.operators.features import complete_rows, scaled_names
from nutriseg.schema import FeatureRoles


@dataclass(frozen=True)
class CentroidModel:
    """Fitted state of one run: deviations (``None`` = not saved) and centres."""

    run_id: int | None
    deviations: tuple[float, ...] | None
    centres: tuple[tuple[int, tuple[float, ...]], ...]
    params: dict = field(default_factory=dict)

    @property
    def k(self) -> int:
        return len(self.centres)


def latest_run(model_runs: DataFrame, require_scaler: bool = True) -> int:
    """The latest-started succeeded run (with a saved scaler unless told otherwise)."""
    runs = model_runs.filter(F.col("status") == "succeeded")
    if require_scaler:
        runs = runs.filter(F.col("scaler_std").isNotNull())
    row = runs.orderBy(F.col("started_at").desc(), F.col("run_id").desc()).select("run_id").first()
    if row is None:
        raise ValueError("no succeeded run" + (" with a saved scaler" if require_scaler else ""))
    return int(row["run_id"])


def run_centres_of(run_centres: DataFrame, run_id: int) -> tuple[tuple[int, tuple[float, ...]], ...]:
    """Centres of one run, in cluster order."""
    rows = (
        run_centres.filter(F.col("run_id") == F.lit(run_id))
        .select("cluster", "centre")
        .collect()
    )
    if not rows:
        raise ValueError(f"run {run_id} has no centres")
    return tuple(sorted((int(r["cluster"]), tuple(float(v) for v in r["centre"])) for r in rows))


def load_run(
    model_runs: DataFrame, run_centres: DataFrame, run_id: int | None = None
) -> CentroidModel:
    """The stored model of run ``run_id`` (default :func:`latest_run`)."""
    if run_id is None:
        run_id = latest_run(model_runs)
    row = model_runs.filter(F.col("run_id") == F.lit(run_id)).select("scaler_std").first()
    if row is None:
        raise ValueError(f"run {run_id} is not in the run table")
    std = None if row["scaler_std"] is None else tuple(float(v) for v in row["scaler_std"])
    return CentroidModel(run_id, std, run_centres_of(run_centres, run_id))


def assign(rows: DataFrame, xcols: list[str], centres) -> DataFrame:
    """Add ``prediction`` (nearest centre, ties to the lower cluster) and ``distance``."""
    near = nearest_centre(xcols, centres)
    return rows.withColumn("_near", near).select(
        *[c for c in rows.columns],
        F.col("_near.cluster").alias("prediction"),
        F.col("_near.distance").alias("distance"),
    )


def score_products(products: DataFrame, roles: FeatureRoles, model: CentroidModel) -> DataFrame:
    """Complete product rows scaled with the model's saved deviations and labelled.

    Returns the carried columns, the float-cast numerics, the scaled features
    ``_s0..`` and ``prediction`` / ``distance``.
    """
    if model.deviations is None:
        raise ValueError(f"run {model.run_id} has no saved scaler")
    rows = complete_rows(products, roles)
    names = scaled_names(len(roles.numeric))
    xs = scaled(roles.numeric, model.deviations)
    rows = rows.select("*", *[x.alias(n) for x, n in zip(xs, names)])
    return assign(rows, names, model.centres)
