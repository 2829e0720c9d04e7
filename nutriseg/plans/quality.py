"""Data-quality reports and repairs over the product table, and category tags.

The product table has no key and no NOT NULL: nutrients may be null, NaN,
infinite, negative or typed in the wrong unit; rows repeat exactly after a load
that ran twice; codes are re-listed with differing rows; label-only leftover
rows remain from the original write-back.  These jobs profile, find and repair
such rows.  Each is one or two scans with partial aggregation; none sorts or
shuffles whole rows except where rows themselves must be compared.
"""

from __future__ import annotations

import math

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.functions.nutrients import FLOAT_MAX, POS_INF, is_writeback_leftover
from nutriseg.functions.tags import category_tags as tags_of
from nutriseg.operators.features import complete_rows
from nutriseg.operators.sieve import sieve
from nutriseg.schema import LOADED_COLUMNS, NUTRIENT_COLUMNS, PRODUCT_COLUMNS, PRODUCT_NAME_WIDTH
from nutriseg.session import scratch_path
from nutriseg.sources.tables import Tables

log = logging.getLogger(__name__)

# Nutrients measured in grams per 100 g (fat_100g .. iron_100g); none can exceed 100.
GRAM_COLUMNS = NUTRIENT_COLUMNS[2:14]
# Energy above that of pure fat: 900 kcal or 3766 kJ per 100 g.
ENERGY_LIMITS = {"energy_kcal_100g": 900.0, "energy_100g": 3766.0}
SCORE_COLUMN = "nutrition_score_fr_100g"
# Range of the nutrition score.
SCORE_RANGE = (-15.0, 40.0)


def _blank(c: str):
    return F.col(c).rlike(r"(?U)^\s*$")


# -- profiling ---------------------------------------------------------------------

PRODUCT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (
        f"count(*) FILTER (WHERE isnan({c})) AS nans, count(*) FILTER (WHERE isinf({c})) AS infinities, 0::BIGINT AS blanks"
        if c in NUTRIENT_COLUMNS
        else "0::BIGINT AS nans, 0::BIGINT AS infinities, "
        + (f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s*$')) AS blanks" if c in ("product_name", "categories_en") else "0::BIGINT AS blanks")
    )
    + " FROM food_products"
    for c in PRODUCT_COLUMNS
)


def product_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: rows, nulls, NaN values, infinities and blank strings.

    One global aggregate (partial per task) computes every count; the single
    result row is then unpivoted into one row per column.
    """
    t = Tables(spark, tables_dir)
    products = t.food_products
    types = dict(products.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    entries = []
    for i, c in enumerate(products.columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        if types[c] in ("double", "float"):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
            aggs.append(F.count_if(F.abs(F.col(c)) == F.lit(POS_INF)).alias(f"i{i}"))
            nan_col, inf_col = F.col(f"x{i}"), F.col(f"i{i}")
        else:
            nan_col = inf_col = F.lit(0).cast("long")
        if types[c] == "string":
            aggs.append(F.count_if(_blank(c)).alias(f"b{i}"))
            blank_col = F.col(f"b{i}")
        else:
            blank_col = F.lit(0).cast("long")
        entries.append((c, F.col(f"n{i}"), nan_col, inf_col, blank_col))
    one = products.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                n.alias("nulls"),
                x.alias("nans"),
                inf.alias("infinities"),
                b.alias("blanks"),
            )
            for c, n, x, inf, b in entries
        ]
    )
    return one.select("rows", F.inline(arr)).select("column_name", "rows", "nulls", "nans", "infinities", "blanks")


# -- validation and quarantine -----------------------------------------------------

def _violations(products: DataFrame):
    """``array<struct<column_name, value, rule>>`` of the rules a row breaks."""
    checks = []
    for c in NUTRIENT_COLUMNS:
        v = F.col(c)
        finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(POS_INF))
        non_finite = F.isnan(v) | (F.abs(v) == F.lit(POS_INF))
        overflow = finite & (F.abs(v) > F.lit(FLOAT_MAX))
        rules = [("non_finite", non_finite), ("float_overflow", overflow)]
        if c != SCORE_COLUMN:
            rules.append(("negative", finite & ~overflow & (v < 0)))
        if c in GRAM_COLUMNS:
            rules.append(("over_100g", finite & (v > 100)))
        if c in ENERGY_LIMITS:
            rules.append(("over_energy", finite & (v > F.lit(ENERGY_LIMITS[c]))))
        if c == SCORE_COLUMN:
            lo, hi = SCORE_RANGE
            rules.append(("score_range", finite & ((v < F.lit(lo)) | (v > F.lit(hi)))))
        for rule, cond in rules:
            checks.append(
                F.when(
                    F.coalesce(cond, F.lit(False)),
                    F.struct(F.lit(c).alias("column_name"), v.alias("value"), F.lit(rule).alias("rule")),
                )
            )
    return F.array_compact(F.array(*checks))


NUTRIENT_VALIDATION_SQL = "\nUNION ALL\n".join(
    [
        *[
            f"""SELECT code, '{c}' AS column_name, {c} AS value,
  CASE WHEN isnan({c}) OR isinf({c}) THEN 'non_finite'
       WHEN abs({c}) > {FLOAT_MAX!r} THEN 'float_overflow'
       {"" if c == SCORE_COLUMN else f"WHEN {c} < 0 THEN 'negative'"} END AS rule
FROM food_products WHERE NOT ({' AND '.join(f'{x} IS NULL' for x in LOADED_COLUMNS if x != 'code')})
  AND (isnan({c}) OR isinf({c}) OR abs({c}) > {FLOAT_MAX!r}{"" if c == SCORE_COLUMN else f" OR {c} < 0"})"""
            for c in NUTRIENT_COLUMNS
        ],
        *[
            f"""SELECT code, '{c}', {c}, '{rule}' FROM food_products
WHERE NOT ({' AND '.join(f'{x} IS NULL' for x in LOADED_COLUMNS if x != 'code')})
  AND NOT isnan({c}) AND NOT isinf({c}) AND {cond}"""
            for c, rule, cond in (
                [(c, "over_100g", f"{c} > 100") for c in GRAM_COLUMNS]
                + [(c, "over_energy", f"{c} > {lim!r}") for c, lim in ENERGY_LIMITS.items()]
                + [(SCORE_COLUMN, "score_range", f"({SCORE_COLUMN} < {SCORE_RANGE[0]!r} OR {SCORE_COLUMN} > {SCORE_RANGE[1]!r})")]
            )
        ],
    ]
)


def nutrient_violations(products: DataFrame) -> DataFrame:
    """One row per (row, column, rule) broken, leftovers skipped: code, column_name, value, rule."""
    return (
        products.filter(~is_writeback_leftover())
        .select("code", F.inline(_violations(products)))
        .select("code", "column_name", "value", "rule")
    )


def nutrient_validation(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Find impossible nutrient values, quarantine their rows and keep the rest as the clean set.

    Rows are flagged in one scan and written once, partitioned by
    ``quarantined``: ``<out_path>/quarantined=true`` holds the rows with any
    violation (and the rules they break), ``quarantined=false`` the clean
    product rows.  The violations are returned from the quarantine partition.
    """
    t = Tables(spark, tables_dir)
    path = out_path or scratch_path(spark, "nutrient_validation")
    products = t.food_products
    violations = F.when(is_writeback_leftover(), F.array()).otherwise(_violations(products))
    flagged = products.select("*", violations.alias("violations")).withColumn(
        "quarantined", F.size("violations") > 0
    )
    flagged.write.mode("errorifexists").partitionBy("quarantined").parquet(path)
    return (
        spark.read.parquet(path)
        .filter(F.col("quarantined").cast("boolean"))
        .select("code", F.inline("violations"))
        .select("code", "column_name", "value", "rule")
    )


def clean_products(spark: SparkSession, validation_path: str) -> DataFrame:
    """The clean product rows written by :func:`nutrient_validation`."""
    return spark.read.parquet(validation_path).filter(~F.col("quarantined").cast("boolean")).drop("violations", "quarantined")


# -- repeats and conflicts -----------------------------------------------------------

EXACT_DUPLICATE_PRODUCTS_SQL = f"""
SELECT {', '.join(PRODUCT_COLUMNS)}, count(*) AS copies
FROM food_products GROUP BY ALL HAVING count(*) >= 2
"""


def exact_duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once (equal in all 19 columns), with their copy counts.

    Equal rows have equal hashes, so a row whose hash occurs once has no copy.
    Only hashes are shuffled to find those that repeat; whole rows follow for
    these alone.  A group of copies, however large, is one key of a partial
    aggregate: each task counts its share before the shuffle.
    """
    t = Tables(spark, tables_dir)
    rows = t.food_products.withColumn("row_hash", F.xxhash64(*PRODUCT_COLUMNS))
    repeated = rows.groupBy("row_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return (
        sieve(rows, repeated, "row_hash")
        .groupBy(*PRODUCT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


CODE_CONFLICTS_SQL = f"""
WITH p AS (
  SELECT * FROM food_products
  WHERE code IS NOT NULL AND code <> 0
    AND NOT ({' AND '.join(f'{c} IS NULL' for c in LOADED_COLUMNS if c != 'code')})
),
v AS (SELECT code, count(*) AS rows, count(DISTINCT ({', '.join(LOADED_COLUMNS)})) AS versions FROM p GROUP BY code),
d AS (
  SELECT code, list_sort(list_filter([{', '.join(
      f"CASE WHEN count(DISTINCT {c}) + (count(*) > count({c}))::INT > 1 THEN '{c}' END" for c in LOADED_COLUMNS[1:])}],
      lambda x: x IS NOT NULL)) AS differing_columns
  FROM p GROUP BY code
)
SELECT v.code, v.rows, v.versions, d.differing_columns FROM v JOIN d ON v.code = d.code WHERE v.versions >= 2
"""


def code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes with two or more distinct loaded rows, and the columns that disagree.

    A code with a single row has one version, so only codes are shuffled to find
    those that repeat; whole rows follow for these alone.  Versions are counted
    after collapsing equal rows (one partial aggregate over all 18 loaded
    columns).  A column differs when its min and max differ, or when it is null in
    some rows and set in others -- min, max and counts are all partial aggregates,
    so even a code with millions of rows is combined per task and no per-code
    value list is ever built.
    """
    t = Tables(spark, tables_dir)
    p = t.food_products.filter(
        F.col("code").isNotNull() & (F.col("code") != 0) & ~is_writeback_leftover()
    )
    repeated = p.groupBy("code").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    versions = sieve(p, repeated, "code").groupBy(*LOADED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    others = [c for c in LOADED_COLUMNS if c != "code"]
    aggs = [F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        aggs += [
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.count(c).alias(f"set{i}"),
        ]
    per_code = versions.groupBy("code").agg(*aggs).filter(F.col("versions") >= 2)
    differs = []
    for c in sorted(others):
        j = others.index(c)
        cond = (F.col(f"lo{j}") != F.col(f"hi{j}")) | (
            (F.col(f"set{j}") > 0) & (F.col(f"set{j}") < F.col("versions"))
        )
        differs.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(c)))
    return per_code.select(
        "code", "rows", "versions", F.array_compact(F.array(*differs)).alias("differing_columns")
    )


def writeback_residue_cleanup(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Drop label-only leftover rows and collapse exact repeats; write a new table version.

    One grouped pass over all 19 columns gives each distinct row with its copy
    count; it is cached for both the write (non-leftover rows, once each) and
    the report of removed leftovers and repeats.  The cleaned rows go to
    ``out_path`` (default: a new folder below the checkpoint folder), never over
    the table being read.
    """
    t = Tables(spark, tables_dir)
    products = t.food_products
    path = out_path or scratch_path(spark, "food_products_clean")
    grouped = (
        products.groupBy(*products.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_leftover", is_writeback_leftover())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        grouped.filter(~F.col("_leftover")).select(*products.columns).write.mode("errorifexists").parquet(path)
        report = grouped.agg(
            F.sum(F.when(F.col("_leftover"), F.col("_n")).otherwise(0)).alias("leftovers"),
            F.sum(F.when(~F.col("_leftover"), F.col("_n") - 1).otherwise(0)).alias("repeats"),
        ).first()
        log.info("write-back cleanup: %d leftovers and %d repeats removed", report["leftovers"] or 0, report["repeats"] or 0)
    finally:
        grouped.unpersist()
    return spark.read.parquet(path)


WRITEBACK_RESIDUE_CLEANUP_SQL = f"""
SELECT DISTINCT * FROM food_products
WHERE NOT ({' AND '.join(f'{c} IS NULL' for c in LOADED_COLUMNS if c != 'code')})
"""

PRODUCT_NAME_LENGTH_CHECK_SQL = f"""
SELECT code, CAST(length(product_name) AS INTEGER) AS name_length, product_name
FROM food_products WHERE length(product_name) > {PRODUCT_NAME_WIDTH}
"""


def product_name_length_check(spark: SparkSession, tables_dir: str, width: int = PRODUCT_NAME_WIDTH) -> DataFrame:
    """Rows whose product name has more than ``width`` characters (Unicode code points)."""
    t = Tables(spark, tables_dir)
    n = F.char_length("product_name")
    return t.food_products.filter(n > width).select("code", n.cast("int").alias("name_length"), "product_name")


# -- category tags -----------------------------------------------------------------------

# DuckDB text of the tag normalisation, for the reference queries below.
TAG_LIST_SQL = (
    "list_filter(list_transform(string_split(categories_en, ','), "
    "lambda x: regexp_replace(regexp_replace(lower(replace(regexp_replace("
    "regexp_replace(x, '^\\s+|\\s+$', '', 'g'), '^(?i)en:', ''), '-', ' ')), '\\s+', ' ', 'g'), '^ | $', '', 'g')), "
    "lambda x: x <> '')"
)

CATEGORY_TAGS_SQL = f"""
WITH t AS (SELECT code, {TAG_LIST_SQL} AS l FROM food_products),
k AS (SELECT code, list_filter(l, lambda x, i: NOT list_contains(l[1:i - 1], x)) AS tags FROM t)
SELECT code, unnest(tags) AS tag, CAST(generate_subscripts(tags, 1) AS INTEGER) AS depth FROM k
"""

CATEGORY_TAG_COUNTS_SQL = f"""
WITH t AS (SELECT code, unnest(list_distinct({TAG_LIST_SQL})) AS tag FROM food_products)
SELECT tag, count(*) AS rows, count(DISTINCT CASE WHEN code <> 0 THEN code END) AS products
FROM t GROUP BY tag
"""


def category_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (product row, normalised tag): code, tag and its 1-based depth."""
    t = Tables(spark, tables_dir)
    return t.food_products.select("code", F.posexplode(tags_of(F.col("categories_en")))).select(
        "code", F.col("col").alias("tag"), (F.col("pos") + 1).cast("int").alias("depth")
    )


def category_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag: product rows carrying it and distinct codes (null and 0 excluded)."""
    t = Tables(spark, tables_dir)
    tagged = t.food_products.select("code", F.explode(tags_of(F.col("categories_en"))).alias("tag"))
    real = F.when(F.col("code").isNotNull() & (F.col("code") != 0), F.col("code"))
    return tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(real).alias("products"))


# The most counters the sketch function takes.
MAX_COUNTERS = 1_000_000


def approx_tag_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Tags carried by at least ``share`` of product rows, from one bounded-memory pass.

    A frequent-items sketch (``approx_top_k``, merged across tasks) estimates each
    tag's row count. Its error is at most 4 / 3 of all tags over its number of counters;
    that number is set from the tags a row carries on average, so that the error stays
    below a tenth of the threshold. Every counted tag is looked at. Tags are reported
    from three quarters of the threshold up, so every tag at the threshold is kept and
    none at half of it.
    """
    tags = Tables(spark, tables_dir).food_products.select(tags_of(F.col("categories_en")).alias("tags"))
    n, total = tags.agg(F.count("*"), F.coalesce(F.sum(F.greatest(F.size("tags"), F.lit(0))), F.lit(0))).first()
    counters = min(MAX_COUNTERS, 1 << math.ceil(math.log2(4 / 3 * max(1, total / max(1, n)) / (0.1 * share))))
    top = tags.select(F.explode("tags").alias("tag")).agg(F.expr(f"approx_top_k(tag, {counters}, {counters})").alias("top"))
    return (
        top.select(F.inline("top"))
        .filter(F.col("item").isNotNull() & (F.col("count") >= F.lit(0.75 * share * n)))
        .select(F.col("item").alias("tag"), F.col("count").cast("long").alias("approx_rows"))
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_nutrient_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of every nutrient over complete rows (rank error <= n / accuracy)."""
    t = Tables(spark, tables_dir)
    roles = t.roles
    rows = complete_rows(t.food_products, roles)
    qs = list(QUANTILES)
    one = rows.agg(*[F.percentile_approx(c, qs, accuracy).alias(f"q{j}") for j, c in enumerate(roles.numeric)])
    arr = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.lit(q).alias("quantile"), F.col(f"q{j}")[i].alias("value"))
            for j, c in enumerate(roles.numeric)
            for i, q in enumerate(qs)
        ]
    )
    return one.select(F.inline(arr))
