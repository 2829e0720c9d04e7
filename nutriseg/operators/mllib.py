"""The MLlib pipeline of the training job: assemble, scale (no centring), k-means."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from nutriseg.schema import FeatureRoles


def training_pipeline(
    roles: FeatureRoles, k: int = 2, max_iter: int = 20, tol: float = 1e-4, seed: int = 42,
    handle_invalid: str = "error",
) -> Pipeline:
    """Assembler -> scaler (sample deviation, not centred) -> k-means (k-means|| seeding).

    Every parameter is set explicitly, so the saved model records what was used.
    """
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(roles.numeric), outputCol="features", handleInvalid=handle_invalid),
            StandardScaler(inputCol="features", outputCol="scaled_features", withMean=False, withStd=True),
            KMeans(
                featuresCol="scaled_features", predictionCol="prediction", k=k, maxIter=max_iter,
                tol=tol, seed=seed, initMode="k-means||", initSteps=2, distanceMeasure="euclidean",
            ),
        ]
    )


def fit_pipeline(rows: DataFrame, roles: FeatureRoles, **params) -> PipelineModel:
    """Fit the training pipeline on complete rows (float-cast numerics)."""
    return training_pipeline(roles, **params).fit(rows)


def score_with_saved_pipeline(path: str, rows: DataFrame) -> DataFrame:
    """Apply a saved training pipeline (assembler, scaler, k-means) to complete raw rows."""
    return PipelineModel.load(path).transform(rows)
