"""DDL on the session catalog: the product database and table, the label column.

Tables are Parquet data-source tables at a caller-chosen location, so the same
code runs against any catalog the session is configured with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.schema import LABEL_COLUMN, LOADED_COLUMNS, NUTRIENT_COLUMNS

PRODUCT_TABLE_DDL = ", ".join(
    f"{c} {'BIGINT' if c == 'code' else 'DOUBLE' if c in NUTRIENT_COLUMNS else 'STRING'}" for c in LOADED_COLUMNS
)


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_product_table(spark: SparkSession, database: str, table: str, location: str, by_load: bool = False) -> str:
    """Create the database and the typed product table, each only if absent.

    Returns the qualified table name.  The table starts with the 18 loaded
    columns; the label column is added later by :func:`add_label_column`.
    With ``by_load`` the table is partitioned by ``load_id``, for :func:`replace_load`.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_quote_path(location)}'")
    name = f"`{database}`.`{table}`"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({PRODUCT_TABLE_DDL}{', load_id STRING' * by_load}) USING parquet "
        f"{'PARTITIONED BY (load_id) ' * by_load}LOCATION '{_quote_path(location)}/{table}'"
    )
    return name


def add_label_column(spark: SparkSession, table: str) -> bool:
    """Add the nullable integer label column unless present; existing rows read null.

    Returns whether the column was added; a second call is a no-op.
    """
    if LABEL_COLUMN in spark.table(table).columns:
        return False
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({LABEL_COLUMN} INT)")
    return True


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` by column name; missing columns are written as null."""
    spark = df.sparkSession
    target = spark.table(table)
    for field in target.schema.fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    df.select(*target.columns).write.insertInto(table)


def replace_load(df: DataFrame, table: str, load_id: str) -> None:
    """Write ``df`` as the rows of one load, in place of what an earlier attempt left.

    Columns are matched by name; missing ones are null. Other loads stay as they are.
    """
    spark = df.sparkSession
    fields = [f for f in spark.table(table).schema.fields if f.name != "load_id"]
    rows = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    spark.sql(f"INSERT OVERWRITE {table} PARTITION (load_id = '{load_id}') SELECT * FROM {{rows}}", rows=rows)
