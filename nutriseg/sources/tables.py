"""Access to the stored tables, one Parquet dataset per table below a folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nutriseg.schema import FeatureRoles


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy handles on the catalogue's tables below one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def food_products(self) -> DataFrame:
        return self.read("food_products")

    @property
    def product_csv_lines(self) -> DataFrame:
        return self.read("product_csv_lines")

    @property
    def export_files(self) -> DataFrame:
        return self.read("export_files")

    @property
    def label_history(self) -> DataFrame:
        return self.read("label_history")

    @property
    def model_runs(self) -> DataFrame:
        return self.read("model_runs")

    @property
    def run_centres(self) -> DataFrame:
        return self.read("run_centres")

    @cached_property
    def roles(self) -> FeatureRoles:
        return FeatureRoles.from_table(self.read("feature_roles"))
