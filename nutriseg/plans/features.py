"""Feature-mart jobs over the stored product table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.operators.correlations import pair_correlations
from nutriseg.operators.features import (
    complete_rows,
    feature_vectors,
    scaled_names,
    scaled_rows,
    scaler_stats,
    stats_table,
)
from nutriseg.plans.sql_text import X, complete_rows_cte, own_deviation_cte, own_scaled
from nutriseg.schema import FeatureRoles
from nutriseg.session import scratch_path
from nutriseg.sources.tables import Tables


def prepare_features(products: DataFrame, roles: FeatureRoles, strict: bool = False) -> DataFrame:
    """Carried role columns, ``features`` and ``scaled_features`` of every complete row of ``products``.

    ``products`` can come from any source: a catalog table, JDBC or files.
    """
    rows = scaled_rows(products, roles, scaler_stats(products, roles, strict=strict).deviations)
    return rows.select(*roles.carried, *feature_vectors(rows, roles))


def feature_mart(
    spark: SparkSession, tables_dir: str, strict: bool = False, out_path: str | None = None
) -> DataFrame:
    """Model-ready rows: carried role columns, ``features`` and ``scaled_features``.

    One row per complete product row (repeats and code 0 kept); the label column
    is dropped.  Incomplete rows are counted and left out, or fail the job in
    strict mode.  With ``out_path`` the rows are also written there as Parquet
    and the written copy is returned.
    """
    t = Tables(spark, tables_dir)
    out = prepare_features(t.food_products, t.roles, strict)
    if out_path:
        out.write.mode("errorifexists").parquet(out_path)
        return spark.read.parquet(out_path)
    return out


def feature_mart_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Feature-mart rows with one ``scaled_<nutrient>`` column per feature, written as Parquet.

    The folder defaults to a new one below the checkpoint folder; the written
    copy is returned.
    """
    t = Tables(spark, tables_dir)
    roles = t.roles
    products = t.food_products
    stats = scaler_stats(products, roles)
    rows = scaled_rows(products, roles, stats.deviations)
    names = scaled_names(len(roles.numeric))
    out = rows.select(
        *roles.carried, *[F.col(s).alias(f"scaled_{c}") for s, c in zip(names, roles.numeric)]
    )
    path = out_path or scratch_path(spark, "feature_mart_export")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def nutrient_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sample deviation of each nutrient over the complete rows."""
    t = Tables(spark, tables_dir)
    return stats_table(t.food_products, t.roles)


FEATURE_MART_SQL = f"""
WITH {complete_rows_cte()},
{own_deviation_cte()}
SELECT code, product_name, categories_en,
       [{', '.join(X)}] AS features,
       [{', '.join(own_scaled(j) for j in range(len(X)))}] AS scaled_features
FROM ok, st
"""

FEATURE_MART_EXPORT_SQL = f"""
WITH {complete_rows_cte()},
{own_deviation_cte()}
SELECT code, product_name, categories_en, {', '.join(f'{own_scaled(j)} AS scaled_{x}' for j, x in enumerate(X))}
FROM ok, st
"""

NUTRIENT_SCALER_STATS_SQL = f"""
WITH {complete_rows_cte()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{x}' AS feature, {j} AS position, count(*) AS n, avg({x}) AS mean, "
    f"CASE WHEN count(*) < 2 THEN 0.0 ELSE stddev_samp({x}) END AS stddev FROM ok"
    for j, x in enumerate(X)
)


def nutrient_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear and rank correlation of every pair of numeric features over complete rows."""
    t = Tables(spark, tables_dir)
    roles = t.roles
    rows = complete_rows(t.food_products, roles).select(*roles.numeric).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = pair_correlations(rows, list(roles.numeric))
    finally:
        rows.unpersist()
    return spark.createDataFrame(found, "feature_a string, feature_b string, pearson double, spearman double")
