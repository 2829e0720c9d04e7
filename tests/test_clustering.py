"""Silhouette, nearest-centre assignment and Lloyd iterations against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.linalg import Vectors

from nutriseg.operators.lloyd import lloyd, lloyd_many
from nutriseg.operators.scoring import assign
from nutriseg.operators.silhouette import cluster_moments, silhouette_by_cluster, silhouette_summary


def frame(spark, points, labels=None):
    dim = len(points[0])
    cols = [f"x{j}" for j in range(dim)]
    if labels is None:
        return spark.createDataFrame([tuple(map(float, p)) for p in points], ", ".join(f"{c} double" for c in cols)), cols
    rows = [(int(lab), *map(float, p)) for p, lab in zip(points, labels)]
    return spark.createDataFrame(rows, "prediction int, " + ", ".join(f"{c} double" for c in cols)), cols


def brute_silhouette(points, labels):
    pts = np.asarray(points, dtype=float)
    labs = np.asarray(labels)
    out = []
    for i, (x, c) in enumerate(zip(pts, labs)):
        d = ((pts - x) ** 2).sum(axis=1)
        same = labs == c
        if same.sum() == 1:
            out.append(0.0)
            continue
        a = d[same].sum() / (same.sum() - 1)
        b = min(d[labs == k].mean() for k in set(labs.tolist()) if k != c)
        out.append(0.0 if a == b else (b - a) / max(a, b))
    return float(np.mean(out))


def test_silhouette_small_cases(spark):
    df, cols = frame(spark, [[0], [1], [10]], [0, 0, 1])
    assert silhouette_summary(df, cols).first()["silhouette"] == pytest.approx(0.659218, abs=1e-6)
    df, cols = frame(spark, [[1], [1], [1], [1]], [0, 0, 1, 1])
    assert silhouette_summary(df, cols).first()["silhouette"] == 0.0
    df, cols = frame(spark, [[0], [1]], [0, 0])
    with pytest.raises(ValueError):
        silhouette_summary(df, cols)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-5, 5), st.integers(-5, 5)), min_size=4, max_size=25))
def test_silhouette_matches_brute_force(spark, rows):
    labels = [r[0] for r in rows]
    if len(set(labels)) < 2:
        return
    points = [[r[1], r[2]] for r in rows]
    df, cols = frame(spark, points, labels)
    got = silhouette_summary(df, cols).first()["silhouette"]
    assert got == pytest.approx(brute_silhouette(points, labels), abs=1e-9)


def test_silhouette_matches_clustering_evaluator(spark):
    rng = random.Random(7)
    points = [[rng.gauss(c * 4, 1), rng.gauss(0, 1)] for c in (0, 1, 2) for _ in range(30)]
    labels = [c for c in (0, 1, 2) for _ in range(30)]
    df, cols = frame(spark, points, labels)
    vec = spark.createDataFrame([(lab, Vectors.dense(p)) for p, lab in zip(points, labels)], ["prediction", "features"])
    expected = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(vec)
    assert silhouette_summary(df, cols).first()["silhouette"] == pytest.approx(expected, abs=1e-9)
    per = {r["cluster"]: r["rows"] for r in silhouette_by_cluster(df, cols).collect()}
    assert per == {0: 30, 1: 30, 2: 30}


def test_tie_goes_to_lower_cluster(spark):
    df, cols = frame(spark, [[1.0]])
    (row,) = assign(df, cols, [(0, (2.0,)), (1, (0.0,))]).collect()
    assert row["prediction"] == 0 and row["distance"] == 1.0


def numpy_lloyd(points, start, max_iter=20, tol=1e-4):
    x = np.asarray(points, dtype=float)
    c = np.asarray(start, dtype=float)
    it = 0
    while it < max_iter:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = np.array([x[lab == k].mean(axis=0) if (lab == k).any() else c[k] for k in range(len(c))])
        it += 1
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if moved <= tol:
            break
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return c, it, np.bincount(d.argmin(axis=1), minlength=len(c))


def test_lloyd_matches_numpy_and_empty_cluster_keeps_centre(spark):
    rng = random.Random(3)
    points = [[rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(40)] + [[rng.gauss(6, 1), rng.gauss(6, 1)] for _ in range(40)]
    start = [(0, (0.0, 0.0)), (1, (1.0, 1.0)), (2, (100.0, 100.0))]
    df, cols = frame(spark, points)
    res = lloyd(df, cols, start)
    centres, iterations, sizes = numpy_lloyd(points, [c for _, c in start])
    assert res.iterations == iterations
    for (_, got), want in zip(res.centres, centres):
        assert got == pytest.approx(tuple(want), abs=1e-9)
    assert res.centres[2][1] == (100.0, 100.0)
    assert [res.sizes.get(k, 0) for k in range(3)] == sizes.tolist()


def test_fused_models_equal_separate_runs(spark):
    rng = random.Random(5)
    points = [[rng.uniform(0, 10), rng.uniform(0, 10)] for _ in range(60)]
    df, cols = frame(spark, points)
    starts = {k: [(i, tuple(points[i])) for i in range(k)] for k in (2, 3, 4)}
    fused = lloyd_many(df, cols, starts)
    for k, s in starts.items():
        alone = lloyd(df, cols, s)
        assert fused[k].iterations == alone.iterations
        assert fused[k].sizes == alone.sizes
        moments = {m.cluster: m.n for m in cluster_moments(assign(df, cols, alone.centres), cols)}
        assert moments == alone.sizes


def test_many_centres_match_numpy(spark):
    rng = np.random.default_rng(8)
    points, centres = rng.normal(size=(500, 3)), rng.normal(size=(300, 3))
    df, cols = frame(spark, points.tolist())
    distances = ((points[:, None] - centres) ** 2).sum(2)
    got = assign(df, cols, [(k, tuple(c)) for k, c in enumerate(centres.tolist())]).toPandas()
    order = {tuple(p): i for i, p in enumerate(points.tolist())}
    rows = [order[tuple(p)] for p in got[cols].to_numpy().tolist()]
    assert got["prediction"].tolist() == distances.argmin(1)[rows].tolist()
    assert got["distance"].to_numpy() == pytest.approx(distances.min(1)[rows])
