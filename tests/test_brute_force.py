"""Queries without a SQL statement, checked against plain-Python versions on the stored tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from test_clustering import numpy_lloyd
from test_export_lines import reference_status
from nutriseg.plans import clustering, ingest, labels, quality, runs, scored
from nutriseg.plans.features import feature_mart
from nutriseg.schema import LOADED_COLUMNS, NUTRIENT_COLUMNS

FOLDERS = ["sf0.01", "odd"]
# The sketches are also checked on the largest tables, where their error bounds matter most.
SKETCH_FOLDERS = ["sf0.01", "odd", "sf0.1"]


def table(folder, name):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_line_validation_matches_python_csv(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {(r["file_name"], r["line_no"]): (r["status"], r["fields"]) for r in ingest.csv_line_validation(spark, d).collect()}
    lines = table(folder, "product_csv_lines")
    for f, n, text in lines[["file_name", "line_no", "line"]].itertuples(index=False):
        status, fields = reference_status(int(n), text)
        assert got[(f, int(n))][0] == status, (f, n, text)
        if status != "header":
            assert got[(f, int(n))][1] == fields, (f, n, text)


def py_tags(categories):
    if categories is None:
        return []
    out = []
    for piece in categories.split(","):
        t = piece.strip()
        if t[:3].lower() == "en:":
            t = t[3:]
        t = " ".join(t.replace("-", " ").lower().split())
        if t and t not in out:
            out.append(t)
    return out


@pytest.mark.parametrize("folder", SKETCH_FOLDERS)
def test_heavy_hitters_against_exact_counts(spark, folder):
    d = os.path.join(data_root(), folder)
    products = table(folder, "food_products")
    n = len(products)
    exact = Counter(t for c in products["categories_en"] for t in py_tags(c))
    got = {r["tag"]: r["approx_rows"] for r in quality.approx_tag_heavy_hitters(spark, d).collect()}
    for tag, count in exact.items():
        if count >= 0.01 * n:
            assert tag in got
        if count < 0.005 * n:
            assert tag not in got
    for tag, approx in got.items():
        assert abs(approx - exact[tag]) <= 0.001 * n


@pytest.mark.parametrize("folder", SKETCH_FOLDERS)
def test_quantiles_rank_within_bound(spark, folder):
    d = os.path.join(data_root(), folder)
    mart = feature_mart(spark, d).select("features").toPandas()
    values = np.array(mart["features"].tolist())
    n = len(values)
    for r in quality.approx_nutrient_quantiles(spark, d).collect():
        col = np.sort(values[:, NUTRIENT_COLUMNS.index(r["feature"])])
        lo = np.searchsorted(col, r["value"], side="left")
        hi = np.searchsorted(col, r["value"], side="right")
        target = r["quantile"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r, lo, hi, target)


@pytest.mark.parametrize("folder", SKETCH_FOLDERS)
def test_distinct_codes_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    lh = table(folder, "label_history")
    exact = lh.dropna(subset=["code"]).groupby("run_id")["code"].nunique().to_dict()
    for r in labels.approx_distinct_codes(spark, d).collect():
        assert abs(r["approx_codes"] - exact.get(r["run_id"], 0)) <= 0.05 * max(exact.get(r["run_id"], 0), 1)


def scaled_matrix(spark, d):
    rows = feature_mart(spark, d).select("code", "scaled_features").toPandas()
    return rows, np.array(rows["scaled_features"].tolist())


def moment_silhouette(x, labels):
    """Mean silhouette under squared distances from per-cluster means and variances."""
    ks = sorted(set(labels.tolist()))
    n = {k: (labels == k).sum() for k in ks}
    m = {k: x[labels == k].mean(axis=0) for k in ks}
    v = {k: x[labels == k].var(axis=0).sum() for k in ks}
    dm = {k: ((x - m[k]) ** 2).sum(axis=1) + v[k] for k in ks}
    s = np.zeros(len(x))
    for i, c in enumerate(labels):
        if n[c] == 1:
            continue
        a = dm[c][i] * n[c] / (n[c] - 1)
        b = min(dm[k][i] for k in ks if k != c)
        s[i] = 0.0 if a == b else (b - a) / max(a, b)
    return s.mean()


def test_lloyd_from_stored_centres_matches_numpy(spark, sf001):
    _, x = scaled_matrix(spark, sf001)
    centres = table("sf0.01", "run_centres")
    mr = table("sf0.01", "model_runs")
    run = mr[mr.status == "succeeded"].sort_values(["started_at", "run_id"], ascending=False).iloc[0]["run_id"]
    start = [list(c) for c in centres[centres.run_id == run].sort_values("cluster")["centre"]]
    want_c, want_it, want_sizes = numpy_lloyd(x, start)
    got = sorted(clustering.kmeans_from_centres(spark, sf001).collect(), key=lambda r: r["cluster"])
    assert [r["iterations"] for r in got] == [want_it] * len(got)
    assert [r["size"] for r in got] == want_sizes.tolist()
    for r, c in zip(got, want_c):
        assert r["centre"] == pytest.approx(list(c), rel=1e-9, abs=1e-9)


def test_k_sweep_matches_numpy_for_small_k(spark, sf001):
    rows, x = scaled_matrix(spark, sf001)
    codes = rows["code"].tolist()

    def key(i):
        missing = codes[i] is None or (isinstance(codes[i], float) and math.isnan(codes[i]))
        return (missing, 0 if missing else codes[i], tuple(x[i]))

    order = sorted(range(len(rows)), key=key)
    starts = []
    for i in order:
        v = tuple(x[i])
        if v not in starts:
            starts.append(v)
        if len(starts) == 3:
            break
    got = {r["k"]: r for r in clustering.k_selection_sweep(spark, sf001, ks=[2, 3]).collect()}
    for k in (2, 3):
        c, it, _ = numpy_lloyd(x, starts[:k])
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        assert got[k]["iterations"] == it
        assert got[k]["cost"] == pytest.approx(d.min(axis=1).sum(), rel=1e-9)
        assert got[k]["silhouette"] == pytest.approx(moment_silhouette(x, d.argmin(axis=1)), abs=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_metadata_parse_matches_json(spark, folder):
    d = os.path.join(data_root(), folder)
    got = {r["run_id"]: r for r in runs.model_metadata_parse(spark, d).collect()}
    for run_id, text in table(folder, "model_runs")[["run_id", "metadata_json"]].itertuples(index=False):
        meta = json.loads(text)
        eff = {**meta.get("defaultParamMap", {}), **meta.get("paramMap", {})}
        r = got[run_id]
        assert r["k"] == eff.get("k") and r["max_iter"] == eff.get("maxIter") and r["seed"] == eff.get("seed")
        assert r["tol"] == eff.get("tol") and r["init_mode"] == eff.get("initMode")
        assert r["features_col"] == eff.get("featuresCol") and r["spark_version"] == meta.get("sparkVersion")
        assert r["explicit_params"] == sorted(meta.get("paramMap", {}))
        assert int(r["saved_at"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000) == meta["timestamp"]


def test_run_comparison_agrees_with_single_run_scores(spark, sf001):
    ranked = {r["run_id"]: r for r in scored.run_silhouette_comparison(spark, sf001).collect()}
    for run_id, r in ranked.items():
        one = scored.silhouette_score(spark, sf001, run_id).first()
        assert one["silhouette"] == pytest.approx(r["silhouette"], abs=1e-12)
        assert one["clusters"] == r["clusters"]
    best = max(ranked.values(), key=lambda r: r["silhouette"])
    assert best["rank"] == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_and_upsert_against_pandas(spark, folder):
    d = os.path.join(data_root(), folder)
    lines = table(folder, "product_csv_lines")
    manifest = table(folder, "export_files")
    listed = set(manifest["file_name"])
    ok = [(f, int(n)) for f, n, text in lines[["file_name", "line_no", "line"]].itertuples(index=False)
          if f in listed and reference_status(int(n), text)[0] == "ok"]
    ingested = ingest.product_ingest_job(spark, d).select("file_name", "line_no", *LOADED_COLUMNS).toPandas()
    assert sorted(map(tuple, ingested[["file_name", "line_no"]].values.tolist())) == sorted(ok)

    latest = manifest.sort_values("received_at").groupby("file_name").tail(1).set_index("file_name")["exported_at"]
    acc = ingested.assign(exported_at=ingested["file_name"].map(latest))
    real = acc[acc["code"].notna() & (acc["code"] != 0)]
    winners = real.sort_values(["exported_at", "file_name", "line_no"]).groupby("code").tail(1)
    products = table(folder, "food_products")
    keep = products[~products["code"].isin(set(winners["code"]))]
    expected = len(keep) + len(winners) + int((acc["code"].isna() | (acc["code"] == 0)).sum())
    merged = ingest.export_upsert_by_code(spark, d)
    assert merged.count() == expected
    winner_rows = merged.filter(merged.code.isin([int(c) for c in winners["code"]])).select("code", "product_name").collect()
    assert Counter(r["code"] for r in winner_rows) == Counter(int(c) for c in winners["code"])
    names = dict(zip(winners["code"].astype("int64"), winners["product_name"]))
    assert all(r["product_name"] == names[r["code"]] for r in winner_rows)
