"""Consensus labels and drift of new exports against plain Python versions."""

from __future__ import annotations

import csv
import math
from collections import Counter, defaultdict
from datetime import datetime

import duckdb
import numpy as np
import pytest

from nutriseg.plans import drift
from nutriseg.plans.consensus import CONSENSUS_LABELS_SQL, consensus_labels
from nutriseg.plans.drift import export_drift_report, largest_gaps
from nutriseg.schema import LOADED_COLUMNS, NUTRIENT_COLUMNS
from nutriseg.sources.tables import read_table

RUNS = "run_id long, started_at timestamp, status string"
LABELS = "run_id long, code long, prediction int, written_at timestamp"
DAY = [datetime(2024, 1, d) for d in range(1, 10)]


def test_consensus_of_renumbered_runs(spark, make_tables):
    """Run 3 is the reference; run 1 swaps its clusters; run 2 failed; cluster 7 of run 4 shares no code."""
    runs = [(1, DAY[1], "succeeded"), (2, DAY[5], "failed"), (3, DAY[3], "succeeded"), (4, DAY[2], "succeeded"), (5, DAY[6], "succeeded")]
    labels = {3: {10: 0, 11: 0, 12: 1, 13: 1}, 1: {10: 1, 11: 1, 12: 0, 13: 1, 14: 0}, 4: {10: 0, 11: 0, 12: 0, 15: 7}, 2: {16: 0}}
    rows = [(r, c, p, DAY[0]) for r, found in labels.items() for c, p in found.items()]
    rows += [rows[0], (1, 0, 1, DAY[0]), (1, None, 1, DAY[0]), (4, 13, 0, DAY[0]), (4, 13, 7, DAY[0])]  # repeats, no barcode, two labels
    found = consensus_labels(spark, make_tables(model_runs=(runs, RUNS), label_history=(rows, LABELS)))
    assert {tuple(r) for r in found.collect()} == {(10, 0, 3, 3), (11, 0, 3, 3), (12, 1, 2, 3), (13, 0, 1, 2), (14, 1, 1, 1)}


def test_consensus_without_labels(spark, make_tables):
    assert consensus_labels(spark, make_tables(model_runs=([], RUNS), label_history=([], LABELS))).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_consensus_matches_its_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    con = duckdb.connect()
    for name in ("label_history", "model_runs"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    want = Counter(con.sql(CONSENSUS_LABELS_SQL).fetchall())
    assert want and Counter(map(tuple, consensus_labels(spark, tables).collect())) == want


def test_gaps_between_distributions(spark):
    rng = np.random.default_rng(3)
    stored = {f: rng.integers(0, 40, 500) for f in "ab"}
    files = {("x", "a"): rng.integers(0, 40, 90), ("y", "a"): stored["a"], ("x", "b"): np.array([100, 101]), ("y", "b"): np.array([-5.0, 20.5, 39.5])}
    rows = lambda values: [(float(v), int(n)) for v, n in zip(*np.unique(values, return_counts=True))]
    new = spark.createDataFrame([(*k, *r) for k, v in files.items() for r in rows(v)], "file_name string, feature string, value double, n long")
    old = spark.createDataFrame([(k, *r) for k, v in stored.items() for r in rows(v)], "feature string, value double, n long")
    found = {(r.file_name, r.feature): r.drift for r in largest_gaps(new, old).collect()}
    assert found == pytest.approx({k: plain_gap(v, stored[k[1]]) for k, v in files.items()})
    assert found["y", "a"] == 0 and found["x", "b"] == 1


def plain_gap(a, b):
    a, b = np.sort(a), np.sort(b)
    points = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, points, "right") / len(a) - np.searchsorted(b, points, "right") / len(b)).max()


def test_drift_report_matches_plain_python(spark, odd_dir):
    finite = lambda values: [x for v in values if v is not None and math.isfinite(x := float(np.float32(v)))]
    listed = {r.file_name for r in read_table(spark, odd_dir, "export_files").collect()}
    exports = defaultdict(list)
    for r in read_table(spark, odd_dir, "product_csv_lines").collect():
        line = r.line.removesuffix("\r")
        fields = next(csv.reader([line]), [])
        if r.file_name not in listed or r.line_no == 1 or line == ",".join(LOADED_COLUMNS) or len(fields) != 18:
            continue
        try:
            int(fields[0] or 0)
            exports[r.file_name].append([float(v) if v else None for v in fields[2:17]])
        except ValueError:
            continue
    products = read_table(spark, odd_dir, "food_products").select(*NUTRIENT_COLUMNS).collect()
    want = {}
    for name in listed:
        for i, feature in enumerate(NUTRIENT_COLUMNS):
            new, old = finite(r[i] for r in exports[name]), finite(r[i] for r in products)
            want[name, feature] = (len(exports[name]), len(new), plain_gap(new, old) if new and old else None)
    found = {(r.file_name, r.feature): (r.rows, r.present, r.drift) for r in export_drift_report(spark, odd_dir).collect()}
    assert found.keys() == want.keys()
    for k, v in want.items():
        assert found[k] == pytest.approx(v), k


def test_drift_report_splits_each_line_once(spark, sf0001, monkeypatch, capsys):
    staged = drift.staged
    monkeypatch.setattr(drift, "staged", lambda df, label: (df.explain(), staged(df, label))[1])
    export_drift_report(spark, sf0001)
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1
