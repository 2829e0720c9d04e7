"""Medians, unit repair, filled gaps and correlations against plain Python versions."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from helpers import ROLES_SCHEMA, product, products_table, roles_rows
from pyspark.sql import functions as F

from nutriseg.operators.medians import lower_medians
from nutriseg.plans.features import nutrient_correlations
from nutriseg.plans.gaps import label_incomplete_products, nutrient_unit_repair, repaired_products
from nutriseg.schema import LOADED_COLUMNS, NUTRIENT_COLUMNS
from nutriseg.sources.tables import read_table


def category(text: str | None) -> str:
    tags = []
    for piece in (text or "").split(","):
        piece = re.sub("^en:", "", piece.strip(), flags=re.I).replace("-", " ").lower()
        tags += [" ".join(piece.split())] if piece.split() else []
    return tags[-1] if tags else ""


def lower_median(values: list[float]) -> float:
    return sorted(values)[(len(values) + 1) // 2 - 1]


def rows_of(spark, tables_dir, name="food_products"):
    return [r.asDict() for r in read_table(spark, tables_dir, name).collect()]


def same(found, wanted):
    """Equal rows with equal counts; numbers to 12 digits."""
    key = lambda r: tuple(f"{v:.12g}" if isinstance(v, float) else v for v in r)
    assert Counter(map(key, found)) == Counter(map(key, wanted))


def test_lower_medians_of_one_large_and_many_small_groups(spark):
    rng = np.random.default_rng(1)
    rows = [("large", float(v)) for v in rng.integers(0, 900, 6000)] + [(f"g{i % 300}", float(v)) for i, v in enumerate(rng.normal(size=1000))] + [("large", 5.0)] * 3000
    values = spark.createDataFrame(rows, "place string, value double").withColumn("n", F.lit(1))
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    assert {r.place: r["median"] for r in lower_medians(values, ["place"]).collect()} == {g: lower_median(v) for g, v in groups.items()}
    assert lower_medians(values.limit(0), ["place"]).count() == 0


def plain_repairs(rows):
    judged = lambda v: v is not None and math.isfinite(v) and v != 0
    groups = defaultdict(list)
    for r in rows:
        for c in NUTRIENT_COLUMNS:
            if judged(r[c]):
                groups[category(r["categories_en"]), c].append(abs(r[c]))
    medians = {k: lower_median(v) for k, v in groups.items()}
    for i, r in enumerate(rows):
        for c in NUTRIENT_COLUMNS:
            v = r[c]
            if not judged(v):
                continue
            m = medians[category(r["categories_en"]), c]
            if c == "energy_kcal_100g" and v == r["energy_100g"]:
                yield i, r["code"], c, v, v / 4.184, "kj_as_kcal"
            elif c != "nutrition_score_fr_100g" and m * math.sqrt(1000) < abs(v) < m * 1000 * math.sqrt(1000):
                yield i, r["code"], c, v, v / 1000, "times_1000"


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_unit_repair(spark, sf0001, odd_dir, tmp_path, size):
    tables_dir = {"sf0.001": sf0001, "odd": odd_dir}[size]
    rows, path = rows_of(spark, tables_dir), str(tmp_path / "repaired")
    wanted = list(plain_repairs(rows))
    same(map(tuple, nutrient_unit_repair(spark, tables_dir, path).collect()), [w[1:] for w in wanted])
    for i, _, column, _, repaired, _ in wanted:
        rows[i][column] = repaired
    columns = [*LOADED_COLUMNS, "prediction"]
    text = lambda rows: Counter(repr([float(f"{r[c]:.12g}") if isinstance(r[c], float) else r[c] for c in columns]) for r in rows)
    assert text([r.asDict() for r in repaired_products(spark, path).collect()]) == text(rows)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_labels_of_incomplete_products(spark, sf0001, odd_dir, size):
    tables_dir = {"sf0.001": sf0001, "odd": odd_dir}[size]
    runs = [r for r in rows_of(spark, tables_dir, "model_runs") if r["status"] == "succeeded" and r["scaler_std"] is not None]
    run = max(runs, key=lambda r: r["started_at"])
    centres = sorted((r["cluster"], r["centre"]) for r in rows_of(spark, tables_dir, "run_centres") if r["run_id"] == run["run_id"])
    rows = [r for r in rows_of(spark, tables_dir) if any(r[c] is not None for c in LOADED_COLUMNS[1:])]
    with np.errstate(over="ignore"):
        values = np.array([[np.nan if r[c] is None else float(np.float32(r[c])) for c in NUTRIENT_COLUMNS] for r in rows])
    values[~np.isfinite(values)] = np.nan
    groups = pd.DataFrame({"category": [category(r["categories_en"]) for r in rows]}).groupby("category").indices.values()
    present = lambda column: column[~np.isnan(column)].tolist()
    filled = values.copy()
    for j in range(values.shape[1]):
        for at in groups:
            gaps = at[np.isnan(values[at, j])]
            filled[gaps, j] = lower_median(present(values[at, j]) or present(values[:, j]))
    deviations = np.array(run["scaler_std"])
    scaled = np.where(deviations == 0, 0, filled / np.where(deviations == 0, 1, deviations))
    distances = np.array([((scaled - np.array(c)) ** 2).sum(1) for _, c in centres])
    nearest = distances.argmin(0)
    wanted = [(r["code"], centres[k][0], float(distances[k, i]), int(np.isnan(values[i]).sum())) for i, (r, k) in enumerate(zip(rows, nearest))]
    short = lambda rows: Counter((a, b, f"{d:.9g}", n) for a, b, d, n in rows)
    assert short(map(tuple, label_incomplete_products(spark, tables_dir).collect())) == short(wanted)


def test_correlations(spark, sf0001):
    with np.errstate(over="ignore"):
        table = pd.DataFrame(rows_of(spark, sf0001))[list(NUTRIENT_COLUMNS)].astype("float64").astype("float32").astype("float64")
    table = table[np.isfinite(table).all(axis=1)]
    pearson, spearman = table.corr(), table.rank().corr()
    found = nutrient_correlations(spark, sf0001).collect()
    assert len(found) == 105
    for r in found:
        assert r.pearson == pytest.approx(pearson[r.feature_a][r.feature_b], abs=1e-9)
        assert r.spearman == pytest.approx(spearman[r.feature_a][r.feature_b], abs=1e-9)


def test_correlations_with_many_ties_and_constant_columns(spark, make_tables):
    rows = [product(i, [i % 3, -(i % 3), 7.1, min(i, 4)]) for i in range(30)] + [product(1, [None])]
    tables = make_tables(food_products=products_table(rows), feature_roles=(roles_rows(NUTRIENT_COLUMNS[:4]), ROLES_SCHEMA))
    found = {(r.feature_a, r.feature_b): (r.pearson, r.spearman) for r in nutrient_correlations(spark, tables).collect()}
    a, b, constant, d = NUTRIENT_COLUMNS[:4]
    assert found[a, b] == (pytest.approx(-1), pytest.approx(-1))
    assert found[a, constant] == found[b, constant] == found[constant, d] == (None, None)
    frame = pd.DataFrame({"a": [i % 3 for i in range(30)], "d": [min(i, 4) for i in range(30)]})
    assert found[a, d] == (pytest.approx(frame.corr().iloc[0, 1]), pytest.approx(frame.rank().corr().iloc[0, 1]))
