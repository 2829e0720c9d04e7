"""Saving and loading a fitted centroid model: scaler deviations, centres, parameters.

Layout of a model folder (the same two-part layout as MLlib's writers)::

    <path>/metadata/   one JSON line: class, timestamp (epoch ms), sparkVersion,
                       uid, paramMap (explicit settings), defaultParamMap
    <path>/data/       Parquet rows (cluster int, centre array<double>,
                       scaler_std array<double>)

Both parts are written with Spark in overwrite mode, so saving twice to the same
folder replaces the first save.  The model is k rows, so building it on the
driver is bounded by the model size, not by the data.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.operators.scoring import CentroidModel
from nutriseg.sources.commits import commit_state, latest_state

MODEL_CLASS = "nutriseg.CentroidModel"
DEFAULT_PARAMS = {
    "k": 2,
    "maxIter": 20,
    "tol": 1e-4,
    "initMode": "k-means||",
    "initSteps": 2,
    "distanceMeasure": "euclidean",
    "featuresCol": "scaled_features",
    "predictionCol": "prediction",
    "seed": 42,
}

DATA_SCHEMA = "cluster int, centre array<double>, scaler_std array<double>"


def save_model(spark: SparkSession, model: CentroidModel, path: str, params: dict | None = None) -> None:
    """Write ``model`` to ``path``, replacing an earlier save."""
    explicit = dict(params or {})
    explicit.setdefault("k", model.k)
    meta = {
        "class": MODEL_CLASS,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"CentroidModel_{uuid.uuid4().hex[:12]}",
        "runId": model.run_id,
        "paramMap": explicit,
        "defaultParamMap": DEFAULT_PARAMS,
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{path}/metadata"
    )
    std = None if model.deviations is None else list(model.deviations)
    rows = [(int(k), list(c), std) for k, c in model.centres]
    spark.createDataFrame(rows, DATA_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/data")


def read_model_data(spark: SparkSession, path: str) -> DataFrame:
    """The saved rows ``(cluster, centre, scaler_std)`` as a DataFrame."""
    return spark.read.parquet(f"{path}/data")


def load_model(spark: SparkSession, path: str) -> tuple[CentroidModel, dict]:
    """Reload a saved model and its metadata."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
    rows = read_model_data(spark, path).collect()
    std = rows[0]["scaler_std"] if rows else None
    model = CentroidModel(
        meta.get("runId"),
        None if std is None else tuple(float(v) for v in std),
        tuple(sorted((int(r["cluster"]), tuple(float(v) for v in r["centre"])) for r in rows)),
        {**meta.get("defaultParamMap", {}), **meta.get("paramMap", {})},
    )
    return model, meta


def model_rows(spark: SparkSession, path: str, run_id: int | None) -> DataFrame:
    """Reloaded rows with the run id: ``(run_id, cluster, centre, scaler_std)``."""
    return read_model_data(spark, path).select(
        F.lit(run_id).cast("long").alias("run_id"), "cluster", "centre", "scaler_std"
    )


def deploy_model(spark: SparkSession, model: CentroidModel, folder: str, params: dict | None = None) -> str:
    """Save ``model`` as a new version below ``folder`` and switch to it with one commit record.

    Until then, and when the save stops on the way, the version deployed before stays in use.
    """
    path = f"{folder}/versions/{uuid.uuid4().hex}"
    save_model(spark, model, path, params)
    commit_state(spark, folder, {"model": path})
    return path


def deployed_model(spark: SparkSession, folder: str) -> tuple[CentroidModel, dict] | None:
    """The deployed model and its metadata, or nothing before the first one."""
    path = latest_state(spark, folder)[1].get("model")
    return load_model(spark, path) if path else None
