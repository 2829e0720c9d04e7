"""More queries without a SQL statement, checked against plain Python on the stored tables."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from conftest import data_root
from test_export_lines import reference_status
from nutriseg.plans import clustering, ingest, scored
from nutriseg.plans.features import feature_mart
from nutriseg.schema import LOADED_COLUMNS, NUTRIENT_COLUMNS


def table(folder, name):
    return pd.read_parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


def test_kmeans_fit_ends_at_a_fixed_point(spark, sf0001):
    centres = np.array([r["centre"] for r in sorted(clustering.kmeans_fit(spark, sf0001).collect(), key=lambda r: r["cluster"])])
    assert centres.shape[0] == 2
    x = np.array(feature_mart(spark, sf0001).select("scaled_features").toPandas()["scaled_features"].tolist())
    lab = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    moved = np.array([x[lab == k].mean(axis=0) - centres[k] for k in range(2) if (lab == k).any()])
    assert np.sqrt((moved ** 2).sum(axis=1)).max() < 1e-3


def test_warm_start_labels_match_lloyd_sizes(spark, sf001):
    sizes = {r["cluster"]: r["size"] for r in clustering.kmeans_from_centres(spark, sf001).collect()}
    labels = Counter(r["prediction"] for r in clustering.cluster_job_warm_start(spark, sf001).collect())
    assert {k: v for k, v in sizes.items() if v} == dict(labels)


def test_writeback_append_adds_one_label_row_per_complete_row(spark, sf001):
    products = table("sf0.01", "food_products")
    out = scored.prediction_writeback_append(spark, sf001).toPandas()
    labels = scored.model_load_score(spark, sf001).toPandas()
    assert len(out) == len(products) + len(labels)
    others = [c for c in LOADED_COLUMNS if c != "code"]
    appended = out[out[others].isna().all(axis=1) & out["prediction"].notna()]
    previous = products[products[others].isna().all(axis=1) & products["prediction"].notna()]
    assert len(appended) == len(labels) + len(previous)
    assert Counter(zip(appended["code"].fillna(-1), appended["prediction"])) == Counter(
        zip(labels["code"].fillna(-1), labels["prediction"])
    ) + Counter(zip(previous["code"].fillna(-1), previous["prediction"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sender_quality_matches_python(spark, folder):
    d = os.path.join(data_root(), folder)
    manifest = table(folder, "export_files")
    sender = manifest.sort_values("received_at").groupby("file_name").tail(1).set_index("file_name")["sender"].to_dict()
    lines = table(folder, "product_csv_lines")
    files, counts = {}, Counter()
    for f, n, text in lines[["file_name", "line_no", "line"]].itertuples(index=False):
        if f not in sender:
            continue
        key = (sender[f], reference_status(int(n), text)[0])
        counts[key] += 1
        files.setdefault(key, set()).add(f)
    got = {(r["sender"], r["status"]): (r["files"], r["lines"]) for r in ingest.sender_quality_report(spark, d).collect()}
    assert got == {k: (len(files[k]), counts[k]) for k in counts}


def test_incremental_rescore_matches_numpy(spark, sf001):
    manifest = table("sf0.01", "export_files")
    ingested = ingest.product_ingest_job(spark, sf001).toPandas()
    latest = manifest.sort_values("received_at").groupby("file_name").tail(1).set_index("file_name")["exported_at"]
    acc = ingested.assign(exported_at=ingested["file_name"].map(latest))
    real = acc[acc["code"].notna() & (acc["code"] != 0)]
    winners = real.sort_values(["exported_at", "file_name", "line_no"]).groupby("code").tail(1)
    runs = table("sf0.01", "model_runs")
    run = runs[(runs.status == "succeeded") & runs.scaler_std.notna()].sort_values(["started_at", "run_id"]).iloc[-1]
    cents = table("sf0.01", "run_centres")
    c = np.array([list(v) for v in cents[cents.run_id == run.run_id].sort_values("cluster")["centre"]])
    std = np.array(list(run.scaler_std))
    vals = winners[list(NUTRIENT_COLUMNS)].astype("float32").astype("float64").to_numpy()
    ok = np.isfinite(vals).all(axis=1)
    x = np.where(std == 0, 0.0, vals[ok] / np.where(std == 0, 1.0, std))
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    want = dict(zip(winners["code"][ok].astype("int64"), d.argmin(axis=1)))
    got = {r["code"]: r for r in ingest.incremental_rescore(spark, sf001).collect()}
    assert set(got) == set(want)
    assert all(got[k]["prediction"] == want[k] for k in want)
