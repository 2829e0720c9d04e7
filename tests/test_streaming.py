"""Streaming jobs stopped and restarted after every batch end where one run ends."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

from compare import assert_same_rows
from nutriseg.operators.scoring import CentroidModel
from nutriseg.operators.label_order import winning_labels
from nutriseg.schema import FeatureRoles
from nutriseg.streaming import jobs

RUNS_SCHEMA = "run_id long, started_at timestamp, finished_at timestamp, status string"


def land(spark, rows, schema, folder, pieces):
    for i in range(pieces):
        part = rows[i::pieces]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"piece={i:03d}"))


def test_label_upsert_survives_restarts(spark, tmp_path):
    t0 = dt.datetime(2026, 1, 1)
    runs = [(1, t0, t0 + dt.timedelta(hours=1), "succeeded"), (2, t0 + dt.timedelta(days=1), None, "failed"),
            (3, t0 + dt.timedelta(days=2), t0 + dt.timedelta(days=2, hours=1), "succeeded")]
    labels = []
    for code in range(20):
        labels.append((1, code, code % 2, t0 + dt.timedelta(minutes=code)))
        labels.append((2, code, 5, t0 + dt.timedelta(days=1, minutes=code)))
        if code % 3 == 0:
            labels.append((3, code, 1, t0 + dt.timedelta(days=2, minutes=code)))
            labels.append((3, code, 1, t0 + dt.timedelta(days=2, minutes=code)))  # a retried write
            labels.append((3, code, 0, t0 + dt.timedelta(days=2, minutes=code)))  # same time: smaller label wins
    labels.append((1, None, 1, t0))
    schema = "run_id long, code long, prediction int, written_at timestamp"
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, list(reversed(labels)), schema, landing, 4)
    run_df = spark.createDataFrame(runs, RUNS_SCHEMA)
    for _ in range(6):
        jobs.label_upsert_stream(spark, landing, run_df, out, ck, files_per_batch=1, once=True)
    got = jobs.read_label_table(spark, out)
    want = winning_labels(spark.createDataFrame(labels, schema), run_df)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_export_ingest_survives_restarts_and_redelivery(spark, tmp_path):
    header = "code,product_name," + ",".join(f"n{i}" for i in range(15)) + ",categories_en"
    from nutriseg.schema import EXPORT_HEADER

    def line(code):
        return ",".join([str(code), "p"] + ["1"] * 15 + ["Snacks"])

    files = {"a.csv": [EXPORT_HEADER, line(1), line(2), "bad"], "b.csv": [EXPORT_HEADER, line(3), ""], "c.csv": [EXPORT_HEADER, line(4)]}
    assert header
    t0 = dt.datetime(2026, 1, 1)
    manifest = spark.createDataFrame(
        [("a.csv", t0, t0, 4, "feed-north"), ("b.csv", t0, t0, 3, "feed-south"), ("a.csv", t0, t0 + dt.timedelta(days=1), 4, "feed-north")],
        "file_name string, exported_at timestamp, received_at timestamp, declared_lines long, sender string",
    )
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    order = ["a.csv", "b.csv", "c.csv", "a.csv"]  # c.csv is unlisted; a.csv is delivered twice
    for i, name in enumerate(order):
        rows = [(name, n + 1, text) for n, text in enumerate(files[name])]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1).write.parquet(
            os.path.join(landing, f"arrival={i:03d}")
        )
    for _ in range(5):
        jobs.ingest_export_stream(spark, landing, manifest, out, ck, files_per_batch=1, once=True)
    got = sorted((r["file_name"], r["line_no"], r["code"]) for r in jobs.read_ingested(spark, out).collect())
    assert got == [("a.csv", 2, 1), ("a.csv", 3, 2), ("b.csv", 2, 3)]
    reasons = sorted(r["reason"] for r in jobs.read_quarantine(spark, out).collect())
    assert reasons == ["empty", "field_count"]


def test_score_stream_equals_batch_scoring(spark, tmp_path):
    from helpers import product
    from nutriseg.operators.scoring import score_products
    from nutriseg.schema import PRODUCT_SCHEMA

    roles = FeatureRoles(("code", "product_name"), ("energy_kcal_100g", "energy_100g"), ("categories_en",))
    model = CentroidModel(9, (2.0, 0.0), ((0, (0.0, 0.0)), (1, (5.0, 0.0))))
    rows = [product(i, [float(i), 3.0]) for i in range(12)] + [product(99, [None, 1.0])]
    landing, sink, ck = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    land(spark, rows, PRODUCT_SCHEMA, landing, 3)
    for _ in range(4):
        jobs.score_product_stream(spark, landing, roles, model, sink, ck, files_per_batch=1, once=True)
    want = score_products(spark.createDataFrame(rows, PRODUCT_SCHEMA), roles, model).select("code", "prediction", "distance")
    assert_same_rows(spark.read.parquet(sink).collect(), want.collect())


def test_label_counts_late_and_repeated_rows(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1, 10, 0)
    rows = [(1, c, c % 2, t0 + dt.timedelta(minutes=17 * c)) for c in range(12)]
    rows += rows[:4]  # retried writes
    rows += [(1, 99, 1, t0 - dt.timedelta(hours=5))]  # written long before the others, arriving last
    schema = "run_id long, code long, prediction int, written_at timestamp"
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, rows, schema, landing, 3)
    for _ in range(4):
        jobs.label_count_stream(spark, landing, out, ck, files_per_batch=1, once=True)
    got = {(r["run_id"], r["prediction"], r["window_start"]): r["labels"] for r in jobs.read_label_counts(spark, out).collect()}
    want = {}
    for run, code, pred, at in set(rows):
        key = (run, pred, at.replace(minute=0, second=0, microsecond=0))
        want[key] = want.get(key, 0) + 1
    assert got == want


def test_label_counts_with_lateness_bound_drop_rows_behind_the_watermark(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1, 10, 0)
    schema = "run_id long, code long, prediction int, written_at timestamp"
    first = [(1, c, c % 2, t0 + dt.timedelta(minutes=10 * c)) for c in range(6)]
    second = [(1, 10 + c, c % 2, t0 + dt.timedelta(hours=3, minutes=5 * c)) for c in range(4)]
    second += [first[2]]  # a retried write, still inside the lateness bound
    third = [(1, 20, 0, t0 + dt.timedelta(hours=2, minutes=30)), second[0]]  # on time, and a retried write
    # Late input is judged against the watermark of the batch before, so only the
    # delivery after the one that moved the watermark to 12:15 must drop this row.
    fourth = [(1, 21, 1, t0 + dt.timedelta(hours=1))]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, rows in enumerate([first, second, third, fourth]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"piece={i:03d}"))
        jobs.label_count_stream(spark, landing, out, ck, once=True, lateness="1 hour")
    got = {(r["run_id"], r["prediction"], r["window_start"]): r["labels"] for r in jobs.read_label_counts(spark, out).collect()}
    hour = dt.timedelta(hours=1)
    want = {(1, 0, t0): 3, (1, 1, t0): 3, (1, 0, t0 + 3 * hour): 2, (1, 1, t0 + 3 * hour): 2, (1, 0, t0 + 2 * hour): 1}
    assert got == want


def test_nutrient_stats_and_late_deliveries_streams(spark, tmp_path):
    from helpers import product
    from nutriseg.operators.features import stats_table
    from nutriseg.schema import PRODUCT_SCHEMA

    roles = FeatureRoles(("code", "product_name"), ("energy_kcal_100g", "energy_100g"), ("categories_en",))
    rows = [product(i, [float(i) * 1.5, float(i % 3)]) for i in range(30)] + [product(50, [None, 1.0]), product(51, [float("inf"), 1.0])]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    land(spark, rows, PRODUCT_SCHEMA, landing, 5)
    for _ in range(6):
        jobs.nutrient_stats_stream(spark, landing, roles, out, ck, files_per_batch=1, once=True)
    want = stats_table(spark.createDataFrame(rows, PRODUCT_SCHEMA), roles)
    assert_same_rows(jobs.read_nutrient_stats(spark, out, roles).collect(), want.collect(), rel=1e-12)

    t0 = dt.datetime(2026, 2, 1)
    manifest = [("a.csv", t0, t0 + dt.timedelta(hours=2), 5, "feed-bulk"), ("b.csv", t0, t0 + dt.timedelta(hours=30), 5, "feed-bulk"),
                ("b.csv", t0, t0 + dt.timedelta(hours=50), 5, "feed-bulk"), ("c.csv", t0, t0 + dt.timedelta(hours=24), 5, "feed-north")]
    mschema = "file_name string, exported_at timestamp, received_at timestamp, declared_lines long, sender string"
    mland, sink, mck = str(tmp_path / "min"), str(tmp_path / "late"), str(tmp_path / "mck")
    land(spark, manifest, mschema, mland, 2)
    for _ in range(3):
        jobs.late_delivery_stream(spark, mland, sink, mck, files_per_batch=1, once=True)
    got = sorted((r["file_name"], r["delay_hours"]) for r in spark.read.parquet(sink).collect())
    assert got == [("b.csv", 30.0), ("b.csv", 50.0)]


def test_export_ingest_when_a_header_lands_first(spark, tmp_path):
    from nutriseg.schema import EXPORT_HEADER

    t0 = dt.datetime(2026, 1, 1)
    manifest = spark.createDataFrame([("a.csv", t0, t0, 2, "feed-north")], jobs.MANIFEST_SCHEMA)
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    data = ",".join(["5", "p"] + ["1"] * 15 + ["Snacks"])
    for n, text in enumerate([EXPORT_HEADER, data], 1):
        spark.createDataFrame([("a.csv", n, text)], jobs.LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"arrival={n}"))
        jobs.ingest_export_stream(spark, landing, manifest, out, ck, files_per_batch=1)
    assert [(r.line_no, r.code) for r in jobs.read_ingested(spark, out).collect()] == [(2, 5)]


def test_bounded_label_counts_over_restarts(spark, tmp_path):
    rng = random.Random(4)
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    hours = lambda x: dt.timedelta(hours=x)
    rows = []
    for i in range(600):
        written = t0 + hours(rng.uniform(0, 200))
        for delay in rng.choices([0, 0.1, 5, 23.9, 24, 24.0001, 90, -0.1], k=rng.choice([1, 1, 2])):
            rows.append((i % 2, i % 50 or None, i % 3, written, written + hours(delay)))
    rows.sort(key=lambda r: r[4])
    landing, out, ck = (str(tmp_path / x) for x in ("in", "out", "ck"))
    for i in range(6):
        spark.createDataFrame(rows[i * len(rows) // 6 : (i + 1) * len(rows) // 6], jobs.ARRIVALS_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"piece={i}"))
        if i % 2:
            jobs.bounded_label_count_stream(spark, landing, out, ck, files_per_batch=1)
    in_time = lambda r: dt.timedelta(0) <= r[4] - r[3] <= hours(24)
    writes = {r[:4] for r in rows if in_time(r)}
    want = Counter((run, label, written.replace(minute=0, second=0, microsecond=0, tzinfo=None)) for run, _, label, written in writes)
    assert {(r.run_id, r.prediction, r.window_start): r.labels for r in jobs.read_label_counts(spark, out).collect()} == want
    assert jobs.read_set_aside(spark, out) == sum(not in_time(r) for r in rows)
