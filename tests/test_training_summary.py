"""The summary of a training run against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from helpers import ROLES_SCHEMA, product, products_table, roles_rows

from nutriseg.operators.model_store import deployed_model
from nutriseg.plans.lifecycle import cluster_training_job_summary, current_labels


def plain_run(codes, values):
    """Iterations, cost, silhouette and labels of k-means with two clusters."""
    spread = values.std(0, ddof=1)
    x = np.divide(values, spread, out=np.zeros_like(values), where=spread > 0)
    order = sorted(range(len(x)), key=lambda i: (codes[i] is None, codes[i] or 0, tuple(x[i])))
    starts = list(dict.fromkeys(tuple(x[i]) for i in order))[:2]
    centres = np.array(starts)
    far = lambda: ((x[:, None] - centres) ** 2).sum(2)
    for iterations in range(1, 21):
        near = far().argmin(1)
        moved = np.array([x[near == c].mean(0) if (near == c).any() else centres[c] for c in (0, 1)])
        done = np.sqrt(((moved - centres) ** 2).sum(1)).max() <= 1e-4
        centres = moved
        if done:
            break
    near, pairs, scores = far().argmin(1), ((x[:, None] - x) ** 2).sum(2), []
    for i, c in enumerate(near):
        own = near == c
        a, b = pairs[i, own].sum() / max(own.sum() - 1, 1), pairs[i, ~own].mean()
        scores.append((b - a) / max(a, b) if own.sum() > 1 and a != b else 0.0)
    return iterations, far().min(1).sum(), np.mean(scores), near


def test_summary_labels_and_model(spark, tmp_path, make_tables):
    rng = np.random.default_rng(5)
    values = np.vstack([rng.normal(3, 2, (60, 4)), rng.normal(9, 2, (30, 4)), np.ones((5, 4))]).astype(np.float32).astype(float)
    codes = [None, 0, 0, *range(92, 0, -1)]
    rows = [product(c, v) for c, v in zip(codes, values)] + [product(500, [None]), product(501, [float("nan")]), product(502, [1e300])]
    tables = make_tables(food_products=products_table(rows), feature_roles=(roles_rows(), ROLES_SCHEMA))
    iterations, cost, silhouette, near = plain_run(codes, values)
    for _ in range(2):  # a repeated run replaces the model and the labels
        found = cluster_training_job_summary(spark, tables, str(tmp_path / "run")).first()
        assert tuple(found)[:4] == (95, 3, 2, iterations)
        assert (found.cost, found.silhouette) == pytest.approx((cost, silhouette))
        labels = current_labels(spark, str(tmp_path / "run")).collect()
        key = lambda pair: (pair[0] is None, pair[0] or 0, pair[1])
        assert sorted(map(tuple, labels), key=key) == sorted(zip(codes, near.tolist()), key=key)
    assert deployed_model(spark, str(tmp_path / "run" / "model"))[0].k == 2


@pytest.mark.parametrize("rows", [[], [product(1, [2.0]), product(2, [2.0])]])
def test_too_few_vectors_write_nothing(spark, tmp_path, make_tables, rows):
    tables = make_tables(food_products=products_table(rows), feature_roles=(roles_rows(), ROLES_SCHEMA))
    with pytest.raises(ValueError):
        cluster_training_job_summary(spark, tables, str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()
