"""Queries with a SQL statement of their result, compared with DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import check_query
from nutriseg.plans import clustering, features, ingest, labels, quality, runs, scored

CASES = [
    (features.feature_mart, features.FEATURE_MART_SQL),
    (features.feature_mart_export, features.FEATURE_MART_EXPORT_SQL),
    (features.nutrient_scaler_stats, features.NUTRIENT_SCALER_STATS_SQL),
    (scored.model_load_score, scored.MODEL_LOAD_SCORE_SQL),
    (scored.labelled_preview, scored.LABELLED_PREVIEW_SQL),
    (scored.clustering_cost, scored.CLUSTERING_COST_SQL),
    (scored.cluster_nutrient_profile, scored.CLUSTER_NUTRIENT_PROFILE_SQL),
    (scored.cluster_category_mix, scored.CLUSTER_CATEGORY_MIX_SQL),
    (scored.cluster_outliers, scored.CLUSTER_OUTLIERS_SQL),
    (scored.cluster_representatives, scored.CLUSTER_REPRESENTATIVES_SQL),
    (scored.silhouette_score, scored.SILHOUETTE_SCORE_SQL),
    (scored.silhouette_per_cluster, scored.SILHOUETTE_PER_CLUSTER_SQL),
    (clustering.kmeans_assign_given_centres, clustering.KMEANS_ASSIGN_GIVEN_CENTRES_SQL),
    (labels.label_write_duplicates, labels.LABEL_WRITE_DUPLICATES_SQL),
    (labels.label_conflicts, labels.LABEL_CONFLICTS_SQL),
    (labels.label_orphans, labels.LABEL_ORPHANS_SQL),
    (labels.unlabelled_products, labels.UNLABELLED_PRODUCTS_SQL),
    (labels.run_summary, labels.RUN_SUMMARY_SQL),
    (labels.late_label_writes, labels.LATE_LABEL_WRITES_SQL),
    (labels.cluster_sizes, labels.CLUSTER_SIZES_SQL),
    (labels.label_latest, labels.LABEL_LATEST_SQL),
    (labels.failed_run_label_purge, labels.FAILED_RUN_LABEL_PURGE_SQL),
    (labels.prediction_merge, labels.PREDICTION_MERGE_SQL),
    (labels.run_agreement, labels.RUN_AGREEMENT_SQL),
    (labels.run_adjusted_rand, labels.RUN_ADJUSTED_RAND_SQL),
    (labels.label_coverage, labels.LABEL_COVERAGE_SQL),
    (quality.product_null_profile, quality.PRODUCT_NULL_PROFILE_SQL),
    (quality.nutrient_validation, quality.NUTRIENT_VALIDATION_SQL),
    (quality.exact_duplicate_products, quality.EXACT_DUPLICATE_PRODUCTS_SQL),
    (quality.code_conflicts, quality.CODE_CONFLICTS_SQL),
    (quality.writeback_residue_cleanup, quality.WRITEBACK_RESIDUE_CLEANUP_SQL),
    (quality.product_name_length_check, quality.PRODUCT_NAME_LENGTH_CHECK_SQL),
    (quality.category_tags, quality.CATEGORY_TAGS_SQL),
    (quality.category_tag_counts, quality.CATEGORY_TAG_COUNTS_SQL),
    (ingest.export_manifest_check, ingest.EXPORT_MANIFEST_CHECK_SQL),
    (runs.centre_separation, runs.CENTRE_SEPARATION_SQL),
    (runs.centre_drift, runs.CENTRE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, query, sql, folder):
    from conftest import data_root

    tables_dir = os.path.join(data_root(), folder)
    check_query(query(spark, tables_dir), sql, tables_dir)
