"""Feature mart: float narrowing, completeness, scaling without centring."""

from __future__ import annotations

import math

import pytest

from helpers import ROLES_SCHEMA, product, products_table, roles_rows
from nutriseg.plans.features import feature_mart, nutrient_scaler_stats

TWO = ("energy_kcal_100g", "energy_100g")


def test_narrowing_and_incomplete_rows(spark, make_tables):
    rows = [
        product(1, [0.1, 1.0]),
        product(2, [3.0, 5.0]),
        product(3, [1e300, 1.0]),  # overflows single precision: not complete
        product(4, [None, 1.0]),
        product(5, [float("nan"), 1.0]),
        product(6, [float("inf"), 1.0]),
    ]
    d = make_tables(food_products=products_table(rows), feature_roles=(roles_rows(TWO), ROLES_SCHEMA))
    out = {r["code"]: r for r in feature_mart(spark, d).collect()}
    assert sorted(out) == [1, 2]
    assert out[1]["features"][0] == 0.10000000149011612
    with pytest.raises(Exception):
        feature_mart(spark, d, strict=True)


def test_scaling_is_not_centred_and_constant_scales_to_zero(spark, make_tables):
    rows = [product(i, [x, 5.0]) for i, x in [(1, 1.0), (2, 2.0), (3, 3.0), (3, 3.0)]]
    d = make_tables(food_products=products_table(rows[:3]), feature_roles=(roles_rows(TWO), ROLES_SCHEMA))
    out = sorted((r["code"], r["scaled_features"]) for r in feature_mart(spark, d).collect())
    assert out == [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0])]
    stats = {r["feature"]: r for r in nutrient_scaler_stats(spark, d).collect()}
    assert stats["energy_kcal_100g"]["mean"] == 2.0 and stats["energy_kcal_100g"]["stddev"] == 1.0
    assert stats["energy_100g"]["stddev"] == 0.0


def test_one_row_has_zero_deviation_and_no_rows_fail(spark, make_tables):
    d = make_tables(food_products=products_table([product(1, [1.0, 5.0])]), feature_roles=(roles_rows(TWO), ROLES_SCHEMA))
    (row,) = feature_mart(spark, d).collect()
    assert row["scaled_features"] == [0.0, 0.0]
    (s,) = [r for r in nutrient_scaler_stats(spark, d).collect() if r["position"] == 0]
    assert s["n"] == 1 and s["stddev"] == 0.0
    empty = make_tables(food_products=products_table([product(1, [None, 5.0])]), feature_roles=(roles_rows(TWO), ROLES_SCHEMA))
    with pytest.raises(Exception):
        feature_mart(spark, empty)
    with pytest.raises(Exception):
        nutrient_scaler_stats(spark, empty).collect()


def test_scaled_columns_have_unit_sample_deviation(spark, sf001):
    rows = feature_mart(spark, sf001).collect()
    k = len(rows[0]["scaled_features"])
    for j in range(k):
        xs = [r["scaled_features"][j] for r in rows]
        m = sum(xs) / len(xs)
        sd = math.sqrt(sum((x - m) ** 2 for x in xs) / (len(xs) - 1))
        assert sd == pytest.approx(1.0, rel=1e-9) or sd == 0.0
