"""Jobs that compare a product's nutrients with what is typical for its category: unit repair and filled gaps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.functions.geometry import scaled
from nutriseg.functions.nutrients import as_float, is_finite, is_writeback_leftover
from nutriseg.functions.tags import last_tag
from nutriseg.operators.features import scaled_names
from nutriseg.operators.medians import lower_medians
from nutriseg.operators.scoring import assign, load_run
from nutriseg.schema import NUTRIENT_COLUMNS, PRODUCT_COLUMNS
from nutriseg.session import scratch_path, staged
from nutriseg.sources.tables import Tables

KCAL, KJ, SCORE = "energy_kcal_100g", "energy_100g", "nutrition_score_fr_100g"
KJ_PER_KCAL = 4.184
CATEGORY = "last_category"


def with_category(products: DataFrame) -> DataFrame:
    """Add the last category tag; products without tags share the empty one."""
    return products.withColumn(CATEGORY, F.coalesce(last_tag(F.col("categories_en")), F.lit("")))


def value_counts(products: DataFrame, values: dict[str, Column]) -> DataFrame:
    """How often each value occurs, per category and column; null values do not count."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in values.items()])
    found = products.select(CATEGORY, F.inline(entries)).filter("value is not null")
    return found.groupBy(CATEGORY, "column_name", "value").agg(F.count("*").alias("n"))


def typical_values(counts: DataFrame) -> DataFrame:
    """Per category, a map ``typical`` from column name to the lower median."""
    medians = lower_medians(counts, [CATEGORY, "column_name"])
    return medians.groupBy(CATEGORY).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "median"))).alias("typical"))


# -- values in the wrong unit ----------------------------------------------------------------


def repair_units(products: DataFrame, path: str) -> DataFrame:
    """Write all products with repaired nutrients to ``path`` and return the corrections made.

    An energy in kcal that equals the one in kJ is divided by 4.184. Another value is
    divided by 1000 when, on a scale of ratios, it is nearer to 1000 times its category's
    median than to the median. Each stored row keeps its own corrections, so table and log
    are written together.
    """
    judged = lambda c: F.when(is_finite(F.col(c)) & (F.col(c) != 0), F.col(c))
    products = with_category(products.select(*PRODUCT_COLUMNS))
    typical = staged(typical_values(value_counts(products, {c: F.abs(judged(c)) for c in NUTRIENT_COLUMNS})), "medians")
    rows = products.join(typical, CATEGORY, "left")
    corrections = []
    for c in NUTRIENT_COLUMNS:
        value, median = judged(c), F.col("typical")[c]
        far = (F.abs(value) > median * math.sqrt(1000)) & (F.abs(value) < median * 1000 * math.sqrt(1000))
        rule = F.when(far, F.lit("times_1000")) if c != SCORE else F.lit(None).cast("string")
        if c == KCAL:
            rule = F.when(value == judged(KJ), F.lit("kj_as_kcal")).otherwise(rule)
        repaired = F.when(rule == "kj_as_kcal", value / KJ_PER_KCAL).otherwise(value / 1000)
        corrections.append(F.struct(F.lit(c).alias("column_name"), value.alias("value"), repaired.alias("repaired"), rule.alias("rule")))
    rows = rows.withColumn("corrections", F.filter(F.array(*corrections), lambda x: x["rule"].isNotNull()))
    correction = lambda name: F.get(F.filter("corrections", lambda x: x["column_name"] == name), 0)["repaired"]
    fixed = [F.coalesce(correction(c), F.col(c)).alias(c) if c in NUTRIENT_COLUMNS else F.col(c) for c in PRODUCT_COLUMNS]
    rows = rows.select(*fixed, "corrections")
    rows.write.mode("errorifexists").parquet(path)
    return products.sparkSession.read.parquet(path).select("code", F.inline("corrections"))


def repaired_products(spark: SparkSession, path: str) -> DataFrame:
    """The product table that ``repair_units`` wrote."""
    return spark.read.parquet(path).select(*PRODUCT_COLUMNS)


def nutrient_unit_repair(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Correct nutrients typed in the wrong unit, in a new version of the product table; one row per corrected value."""
    return repair_units(Tables(spark, tables_dir).food_products, out_path or scratch_path(spark, "repaired_products"))


# -- missing values --------------------------------------------------------------------------


def fill_gaps(products: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Products with ``columns`` as 32-bit floats, missing values replaced, and their number as ``filled``.

    A null or non-finite value becomes the median of its category, else of the whole table,
    else 0.
    """
    present = {c: F.when(is_finite(as_float(c)), as_float(c)) for c in columns}
    products = with_category(products)
    counts = staged(value_counts(products, present), "gap-counts")
    overall = {r.column_name: r["median"] for r in lower_medians(counts.drop(CATEGORY), ["column_name"]).collect()}
    typical = staged(typical_values(counts), "medians")
    missing = [F.when(v.isNull(), 1).otherwise(0) for v in present.values()]
    filled = [F.coalesce(v, F.col("typical")[c], F.lit(overall.get(c, 0.0))).alias(c) for c, v in present.items()]
    others = [c for c in products.columns if c not in (*columns, CATEGORY)]
    return products.join(typical, CATEGORY, "left").select(*others, *filled, sum(missing, F.lit(0)).alias("filled"))


def label_incomplete_products(spark: SparkSession, tables_dir: str, run_id: int | None = None, out_path: str | None = None) -> DataFrame:
    """Label every product with a stored run, gaps filled with what is typical for its category.

    Labels are written with the number of filled values; label-only rows are left out.
    """
    t = Tables(spark, tables_dir)
    roles, model = t.roles, load_run(t.model_runs, t.run_centres, run_id)
    products = t.food_products.filter(~is_writeback_leftover())
    names = scaled_names(len(roles.numeric))
    rows = fill_gaps(products, roles.numeric)
    rows = rows.select("code", "filled", *[x.alias(n) for x, n in zip(scaled(roles.numeric, model.deviations), names)])
    labels = assign(rows, names, model.centres).select("code", F.col("prediction").cast("int"), "distance", "filled")
    path = out_path or scratch_path(spark, "filled_labels")
    labels.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
