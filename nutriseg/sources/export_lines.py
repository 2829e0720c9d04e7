"""Parsing raw lines of product export files with built-in column functions.

An export file is comma-separated text: line 1 is the header (the 18 loaded
column names), every other line holds those 18 fields in table order.  Fields
holding a comma or quote are double-quoted, a quote inside being doubled.  An
empty field is null, quoted or not.  Some files end lines with CR.

Each line is parsed where it lies (no shuffle): the trailing CR is dropped,
the text is split on commas outside double quotes, quoted fields lose their
quotes, and each line gets a status -- the first that applies of ``header``,
``empty``, ``field_count`` (not 18 fields), ``bad_number`` (a non-empty code
that is not all digits or exceeds bigint, or a non-empty nutrient that is not a
decimal, integer or exponent number, NaN, Infinity or -Infinity) and ``ok``.
Text fields are never judged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriseg.schema import EXPORT_HEADER, LOADED_COLUMNS, NUTRIENT_COLUMNS

# One field behind its comma: text outside quotes and quoted parts; a quote never closed reaches to the end.
# Possessive repeats keep the match from backtracking, so a line may hold any number of quotes.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
TRAILING_CR = r"\r\z"
CODE_PATTERN = r"^[0-9]+$"
NUMBER_PATTERN = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)$"
N_FIELDS = len(LOADED_COLUMNS)

STATUSES = ("header", "empty", "field_count", "bad_number", "ok")


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``fields`` (array of field values), ``n_fields`` and ``status``."""
    text = F.regexp_replace(F.col("line"), TRAILING_CR, "")
    raw = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD_PATTERN), F.lit(1))
    unquoted = F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    unquoted = F.transform(unquoted, lambda f: F.nullif(f, F.lit("")))
    with_fields = lines.withColumn("text", text).select(
        "*",
        F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(unquoted).alias("fields"),
    )
    n = F.size("fields")
    code = _field(0)
    bad_code = code.isNotNull() & ~(code.rlike(CODE_PATTERN) & F.expr("try_cast(fields[0] AS BIGINT)").isNotNull())
    nutrient_idx = [LOADED_COLUMNS.index(c) for c in NUTRIENT_COLUMNS]
    bad_nutrient = F.lit(False)
    for i in nutrient_idx:
        f = _field(i)
        bad_nutrient = bad_nutrient | (f.isNotNull() & ~f.rlike(NUMBER_PATTERN))
    status = (
        F.when((F.col("line_no") == 1) | (F.col("text") == F.lit(EXPORT_HEADER)), F.lit("header"))
        .when(F.col("text") == "", F.lit("empty"))
        .when(n != N_FIELDS, F.lit("field_count"))
        .when(bad_code | bad_nutrient, F.lit("bad_number"))
        .otherwise(F.lit("ok"))
    )
    return with_fields.select("*", n.cast("int").alias("n_fields"), status.alias("status"))


def is_header() -> Column:
    """Line 1 of a file, or a line equal to the header (after dropping a trailing CR)."""
    return (F.col("line_no") == 1) | (F.regexp_replace(F.col("line"), TRAILING_CR, "") == F.lit(EXPORT_HEADER))


def typed_fields(parsed: DataFrame) -> list[Column]:
    """The 18 loaded columns typed from ``fields`` (valid on ``ok`` lines)."""
    cols = []
    for i, c in enumerate(LOADED_COLUMNS):
        f = _field(i)
        if c == "code":
            cols.append(f.try_cast("bigint").alias(c))
        elif c in NUTRIENT_COLUMNS:
            cols.append(f.try_cast("double").alias(c))
        else:
            cols.append(f.alias(c))
    return cols
