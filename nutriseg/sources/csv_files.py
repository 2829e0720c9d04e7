"""Loading product export files straight from delimited text files.

The export format is the product table's 18 loaded columns, comma-separated,
with a header line, LF (or CRLF) line ends and RFC-4180 double-quote quoting.
Spark's CSV reader binds fields by position to an explicit schema; malformed
rows either fail the load (``FAILFAST``) or are kept aside in a corrupt-record
column (``PERMISSIVE``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutriseg.schema import LABEL_COLUMN, LOADED_COLUMNS, PRODUCT_SCHEMA

CORRUPT = "_corrupt_record"
LOADED_SCHEMA = T.StructType([f for f in PRODUCT_SCHEMA.fields if f.name in LOADED_COLUMNS])


def read_export_csv(spark: SparkSession, path: str, strict: bool = True, quoted: bool = True) -> DataFrame:
    """Read export files at ``path`` into the loaded columns (header skipped).

    ``strict`` fails on the first malformed row; otherwise malformed rows keep
    their text in ``_corrupt_record`` and their fields null.  ``quoted=False``
    turns quote handling off, as a plain delimited load would.
    """
    schema = LOADED_SCHEMA if strict else T.StructType(LOADED_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", ",")
        .option("escape", '"')
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("enforceSchema", True)
    )
    if not quoted:
        reader = reader.option("quote", "")
    if not strict:
        reader = reader.option("columnNameOfCorruptRecord", CORRUPT)
    return reader.csv(path)


def with_label_column(df: DataFrame) -> DataFrame:
    """The loaded columns plus a null label column, ready to append to the product table."""
    return df.select(*LOADED_COLUMNS, F.lit(None).cast("int").alias(LABEL_COLUMN))
