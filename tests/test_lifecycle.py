"""Jobs stopped on the way and repeated: each file, label and model counts once."""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections import Counter

import numpy as np
import pytest
from helpers import ROLES_SCHEMA, product, products_table, roles_rows

from nutriseg.operators import label_table
from nutriseg.operators.label_order import winning_labels
from nutriseg.operators.model_store import deploy_model, deployed_model
from nutriseg.operators.scoring import CentroidModel
from nutriseg.plans import ingest, lifecycle
from nutriseg.schema import EXPORT_HEADER, LOADED_COLUMNS, NUTRIENT_COLUMNS
from nutriseg.sources.commits import commit_state, latest_state

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
LINES = "file_name string, line_no long, line string"
FILES = "file_name string, exported_at timestamp, received_at timestamp, declared_lines long, sender string"


def line(code, value):
    return ",".join([str(code), "name"] + [str(value)] * 15 + ["Snacks"])


def exports(files):
    lines = [(name, i, text) for name, codes in files.items() for i, text in enumerate([EXPORT_HEADER, *(line(c, c % 10 * 10) for c in codes), "bad"], 1)]
    return lines, [(name, DAY, DAY, len(codes) + 2, "feed-north") for name, codes in files.items()]


def test_an_ingest_stopped_before_its_record_loads_each_file_once(spark, tmp_path, monkeypatch):
    lines, files = exports({"a.csv": [1, 2], "b.csv": [3]})
    database, location = f"stopped_{uuid.uuid4().hex[:8]}", str(tmp_path / "db")
    load = lambda n=2: ingest.ingest_exports(spark, spark.createDataFrame(lines, LINES), spark.createDataFrame(files[:n], FILES), database, location)
    codes = lambda: sorted(r.code for r in spark.table(f"{database}.food_products").collect())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(ingest, "finish_load", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            load()
    assert codes() == [1, 2, 3]
    more_lines, more_files = exports({"c.csv": [4]})
    lines, files = lines + more_lines, files + more_files
    assert sorted(r.code for r in load(3).collect()) == [1, 2, 3, 4]
    assert codes() == [1, 2, 3, 4] and spark.table(f"{database}.food_products_quarantine").count() == 3
    assert load(3).count() == 0 and codes() == [1, 2, 3, 4]


def test_labels_merge_twice_and_rewrite_only_their_buckets(spark, tmp_path):
    folder = str(tmp_path / "labels")
    runs = spark.createDataFrame([(1, DAY, "succeeded"), (2, DAY + dt.timedelta(1), "succeeded"), (3, DAY, "failed")], "run_id long, started_at timestamp, status string")
    rows = [(1, c, c % 3, DAY + dt.timedelta(minutes=c)) for c in range(200)] + [(3, 5, 9, DAY), (1, None, 1, DAY)]
    new = [(2, 7, 4, DAY), (2, 7, 3, DAY), (1, 8, 0, DAY - dt.timedelta(1)), (2, 900, 1, DAY)]
    frame = lambda rows: spark.createDataFrame(rows, "run_id long, code long, prediction int, written_at timestamp")
    assert label_table.read_labels(spark, folder).count() == 0
    for part in (rows, rows, new, new[:1]):
        label_table.merge_labels(frame(part), runs, folder, buckets=16)
    want = winning_labels(frame(rows + new), runs)
    got = label_table.read_labels(spark, folder)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(*got.columns).collect()))
    number, state = latest_state(spark, folder)
    assert number == 4 and len(set(state["places"].values())) == 3


def test_commits(spark, tmp_path):
    folder = str(tmp_path / "state")
    assert latest_state(spark, folder) == (0, {})
    assert [commit_state(spark, folder, {"n": i}) for i in range(3)] == [1, 2, 3]
    assert latest_state(spark, folder) == (3, {"n": 2})


def test_export_to_labels_and_again(spark, tmp_path, make_tables):
    lines, files = exports({"a.csv": [1, 2, 11, 18, 19, 28]})
    lines[4] = (*lines[4][:2], line(18, ""))  # incomplete: no label
    roles = (roles_rows(), ROLES_SCHEMA)
    tables = make_tables(product_csv_lines=(lines, LINES), export_files=(files, FILES), feature_roles=roles)
    database, location = f"labelled_{uuid.uuid4().hex[:8]}", str(tmp_path / "db")
    for _ in range(2):
        table = lifecycle.export_to_labels_job(spark, tables, location, database).collect()
        loaded = [r.code for r in table if r.product_name is not None]
        labels = {r.code: r.prediction for r in table if r.product_name is None}
        assert sorted(loaded) == [1, 2, 11, 18, 19, 28] and len(table) == 11
        assert labels == {1: 0, 2: 0, 11: 0, 19: 1, 28: 1}
        assert all(r.prediction is None for r in table if r.product_name is not None)
        assert deployed_model(spark, f"{location}/model")[0].k == 2


def test_a_model_is_replaced_only_by_a_better_one(spark, tmp_path, make_tables):
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.normal(m, 0.3, (40, 2)) for m in (0, 9)])
    products = products_table([product(i, v) for i, v in enumerate(values.tolist())])
    deviations = values.std(0, ddof=1)
    means = np.array([values[:40].mean(0), values[40:].mean(0)]) / deviations
    folder = str(tmp_path / "deployed")
    deploy_model(spark, CentroidModel(77, (1.0, 1.0), ((0, (0.0, 0.0)),)), folder)
    for centres, better in ((means, False), (means[1] + [[-0.05], [0.05]], True)):
        tables = make_tables(
            food_products=products,
            feature_roles=(roles_rows(NUTRIENT_COLUMNS[:2]), ROLES_SCHEMA),
            model_runs=([(5, DAY, "succeeded", deviations.tolist())], "run_id long, started_at timestamp, status string, scaler_std array<double>"),
            run_centres=([(5, i, c) for i, c in enumerate(centres.tolist())], "run_id long, cluster int, centre array<double>"),
        )
        (row,) = lifecycle.retrain_promotion_job(spark, tables, deployed=folder).collect()
        assert (row.run_id, row["rows"], row.promoted) == (5, 80, better)
        assert deployed_model(spark, folder)[0].run_id == (5 if better else 77)
        assert row.challenger_silhouette > 0.9 and (row.champion_silhouette < row.challenger_silhouette) == better


def test_change_report(spark):
    number, text = NUTRIENT_COLUMNS[0], "product_name"
    stored = [product(1, [1.0]), product(1, [2.0], name="q"), product(2, [float("nan")]), product(3, [-0.0]), product(3, [5.0]), product(0, [1.0]), product(None, [1.0])]
    leftover = (4, *[None] * 17, 1)
    new = [product(1, [2.0]), product(2, [float("nan")]), product(3, [0.0]), product(4, [1.0]), product(5, [1.0]), product(6, [None], name=None)]
    rows = [*stored, leftover, product(5, [3.0], name="r"), product(6, [0.0], name=None)]
    frame = lambda rows: spark.createDataFrame(*products_table(rows))
    got = {r.code: tuple(r)[1:] for r in ingest.change_report(frame(rows), frame(new)).collect()}
    assert got == {
        1: (2, "changed", []), 2: (1, "unchanged", []), 3: (2, "unchanged", []), 4: (0, "new", []),
        5: (1, "changed", sorted([number, text])), 6: (1, "changed", [number]),
    }


def test_change_report_of_all_exports(spark, sf0001):
    """Against a plain version over the stored rows of each code."""
    from nutriseg.sources.tables import read_table

    plain = lambda v: "nan" if isinstance(v, float) and math.isnan(v) else 0.0 if v == 0 and isinstance(v, float) else v
    row = lambda r: {c: plain(r[c]) for c in LOADED_COLUMNS}
    products = [row(r) for r in read_table(spark, sf0001, "food_products").collect()]
    staged = ingest.stage_exports(spark, *(read_table(spark, sf0001, t) for t in ("product_csv_lines", "export_files")), f"{ingest.scratch_path(spark, 'test')}/lines")
    best = {}
    for r in staged.filter("status = 'ok' and code <> 0").collect():
        key = (r.exported_at, r.file_name, r.line_no)
        if r.code not in best or key > best[r.code][0]:
            best[r.code] = key, r
    want = {}
    for code, (_, r) in best.items():
        new, old = row(r), [p for p in products if p["code"] == code and any(p[c] is not None for c in LOADED_COLUMNS[1:])]
        status = "new" if not old else "unchanged" if new in old else "changed"
        want[code] = (len(old), status, sorted(c for c in LOADED_COLUMNS if all(p[c] != new[c] for p in old)) if status == "changed" else [])
    assert {r.code: tuple(r)[1:] for r in ingest.export_change_report(spark, sf0001).collect()} == want
