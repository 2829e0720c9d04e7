"""Repeated product rows and codes: odd rows, and how much of the table is shuffled to find them."""

from __future__ import annotations

import pytest
from helpers import product, products_table, shuffled_bytes

from nutriseg.plans.quality import code_conflicts, exact_duplicate_products

NAN = float("nan")
ODD = [
    *[product(None, [1], name=None)] * 2,
    *[product(0, [2])] * 3,
    product(1, [None, 5]),
    product(1, [5, None]),
    product(2, [0.0, NAN]),
    product(2, [-0.0, NAN]),
    *[product(3, [3], prediction=1)] * 2,
    product(3, [3], prediction=2),
    product(4, [4], name="a"),
    product(4, [4], name="A"),
    product(4, [4], name=None),
    *[(5, *[None] * 17, 1)] * 2,
    product(5, [5]),
]


@pytest.fixture()
def single_products(make_tables):
    """Products that all differ, with two repeated ones among them."""
    rows = [product(i, [i, i / 7], name=f"product {i} " * 5) for i in range(1, 3001)]
    return make_tables(food_products=products_table([*rows, rows[0], product(2, [9])]))


def test_conflicts_of_odd_rows(spark, make_tables):
    found = code_conflicts(spark, make_tables(food_products=products_table(ODD))).collect()
    assert {(r.code, r.rows, r.versions, *r.differing_columns) for r in found} == {
        (1, 2, 2, "energy_100g", "energy_kcal_100g"),
        (4, 3, 3, "product_name"),
    }


def test_codes_with_one_row_are_not_shuffled_whole(spark, single_products):
    rows, size = shuffled_bytes(code_conflicts(spark, single_products))
    assert [(r.code, r.rows, r.versions) for r in rows] == [(2, 2, 2)]
    assert size < 3000 * 100


def test_copies_of_odd_rows(spark, make_tables):
    found = exact_duplicate_products(spark, make_tables(food_products=products_table(ODD))).collect()
    assert sorted((r.code or -1, r.prediction or 0, r.copies) for r in found) == [(-1, 0, 2), (-1, 0, 3), (2, 0, 2), (3, 1, 2), (5, 1, 2)]


def test_rows_without_a_copy_are_not_shuffled_whole(spark, single_products):
    rows, size = shuffled_bytes(exact_duplicate_products(spark, single_products))
    assert [(r.code, r.copies) for r in rows] == [(1, 2)]
    assert size < 3000 * 100
