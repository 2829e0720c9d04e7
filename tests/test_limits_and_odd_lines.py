"""Labels, tags, runs and export lines at the edges, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from helpers import product, products_table

from nutriseg.operators.label_order import winning_labels
from nutriseg.plans import labels, quality, runs
from nutriseg.schema import LOADED_COLUMNS
from nutriseg.sources.csv_files import read_export_csv
from nutriseg.sources.export_lines import parse_export_lines
from nutriseg.streaming import jobs

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_every_frequent_tag_is_reported(make_tables, spark):
    rows = [product(i, [], categories=",".join(f"tag {j}" for j in range(i % 10, 600, 10))) for i in range(100)]
    found = quality.approx_tag_heavy_hitters(spark, make_tables(food_products=products_table(rows))).collect()
    assert {r.tag: r.approx_rows for r in found} == {f"tag {j}": 10 for j in range(600)}


def test_latest_label_may_be_any_int(make_tables, spark):
    runs_rows = [(1, DAY, "succeeded"), (2, DAY + dt.timedelta(1), "succeeded"), (3, DAY + dt.timedelta(2), "failed")]
    written = [(1, 7, 5), (2, 7, 12000), (3, 7, 1), (1, 8, -1), (1, 8, -1), (1, 9, 2147483647), (1, 9, -2147483648), (1, None, 3)]
    table = spark.createDataFrame([(r, c, p, DAY) for r, c, p in written], "run_id long, code long, prediction int, written_at timestamp")
    found = winning_labels(table, spark.createDataFrame(runs_rows, "run_id long, started_at timestamp, status string"))
    assert {(r.code, r.prediction) for r in found.collect()} == {(7, 12000), (8, -1), (9, -2147483648)}


def test_agreement_of_one_and_no_shared_code(spark):
    table = lambda rows: spark.createDataFrame(rows, "cluster_a int, cluster_b int, codes long")
    assert [tuple(r) for r in labels.adjusted_rand(table([(0, 1, 1)])).collect()] == [(1, 1.0)]
    assert labels.adjusted_rand(table([])).first().codes == 0


def test_parameters_missing_from_metadata_are_null(spark):
    found = runs.parse_model_metadata(spark.createDataFrame([(1, "{}"), (2, '{"paramMap": {}}')], "run_id long, metadata_json string"))
    assert {r.run_id: r.explicit_params for r in found.collect()} == {1: None, 2: []}


# The lines below are made up for the test, some of them deliberately broken.
def parsed(spark, line):
    return parse_export_lines(spark.createDataFrame([("f", 2, line)], "file_name string, line_no long, line string")).first()


def test_quotes_and_line_ends(spark):
    assert parsed(spark, '5,"abc,1,2').n_fields == 2
    assert parsed(spark, '5,"a ""b"", c",,""').fields == ["5", 'a "b", c', None, None]
    assert parsed(spark, "5,a\r\r").fields == ["5", "a\r"]
    assert parsed(spark, "5," + '""' * 20000).n_fields == 2
    assert parsed(spark, ",".join(['""'] * len(LOADED_COLUMNS))).status == "ok"


def test_csv_reader_takes_doubled_quotes(spark, tmp_path):
    line = ",".join(["1", '"Say ""hi"", ok"', *["0"] * (len(LOADED_COLUMNS) - 3), "Snacks"])
    (tmp_path / "export.csv").write_text(",".join(LOADED_COLUMNS) + "\n" + line + "\n")
    assert read_export_csv(spark, str(tmp_path / "export.csv")).first().product_name == 'Say "hi", ok'


def test_an_export_file_may_arrive_in_pieces(spark, tmp_path):
    landing, out, state = (str(tmp_path / x) for x in ("landing", "out", "state"))
    manifest = spark.createDataFrame([("a.csv",)], "file_name string")
    line = ",".join(["{}", "name", *["1"] * (len(LOADED_COLUMNS) - 3), "Snacks"])

    def deliver(*numbers):
        rows = [("a.csv", n, line.format(n)) for n in numbers]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").coalesce(1).write.mode("append").parquet(landing)
        jobs.ingest_export_stream(spark, landing, manifest, out, state)

    for piece in ((2,), (3, 4), (5,), (2, 3, 4, 5, 6)):
        deliver(*piece)
    assert sorted(r.code for r in jobs.read_ingested(spark, out).collect()) == [2, 3, 4, 5, 6]
