"""How far the nutrients of newly exported products are from those in the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.functions.nutrients import as_float, is_finite
from nutriseg.operators.ordering import running_total
from nutriseg.plans.ingest import listed_lines, parsed_rows
from nutriseg.session import staged
from nutriseg.sources.tables import Tables


def value_counts(rows: DataFrame, features: tuple[str, ...], group: list[str]) -> DataFrame:
    """``feature, value, n`` within each group: how often each finite 32-bit value occurs."""
    # Adding 0.0 turns -0.0 into 0.0.
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), (as_float(c) + F.lit(0.0)).alias("value")) for c in features])
    found = rows.select(*group, F.inline(entries)).filter(is_finite(F.col("value")))
    return found.groupBy(*group, "feature", "value").agg(F.count("*").alias("n"))


def with_places(counts: DataFrame, group: list[str]) -> DataFrame:
    """Add to counts of values ``below``, how many values of the group are smaller, and ``total``, its size.

    Running totals are found in ranges, so no task sorts a whole group.
    """
    order = [F.col(c) for c in (*group, "value")]
    placed = staged(running_total(staged(counts, "value-counts"), order, "n", "before"), "value-places")
    totals = placed.groupBy(*group).agg(F.sum("n").alias("total"), F.min("before").alias("first"))
    return placed.join(totals, group).select(*group, "value", "n", (F.col("before") - F.col("first")).alias("below"), "total")


def largest_gaps(new: DataFrame, stored: DataFrame) -> DataFrame:
    """``file_name, feature, drift`` for files with values of a feature that the catalogue has too.

    ``new`` and ``stored`` are counts of values. ``drift`` is the largest difference between
    the shares of values up to some number. Between two values of a file its share stands
    still, so the difference is largest at one of the file's values or just before it. So
    each file's values only have to meet the catalogue's places for the same values.
    """
    wanted = new.select("feature", "value").distinct().withColumn("n", F.lit(0).cast("long"))
    merged = stored.unionByName(wanted).groupBy("feature", "value").agg(F.sum("n").alias("n"))
    old = with_places(merged, ["feature"]).filter("total > 0")
    share = lambda upto: F.col(upto) / F.col("total")
    shares = lambda rows, side: rows.withColumn("upto", F.col("below") + F.col("n")).select(
        *(c for c in ("file_name", "feature", "value") if c in rows.columns), share("upto").alias(f"{side}_upto"), share("below").alias(f"{side}_below")
    )
    met = shares(with_places(new, ["file_name", "feature"]), "new").join(shares(old, "old"), ["feature", "value"])
    gap = lambda place: F.abs(F.col(f"new_{place}") - F.col(f"old_{place}"))
    return met.groupBy("file_name", "feature").agg(F.max(F.greatest(gap("upto"), gap("below"))).alias("drift"))


def export_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listed export file and nutrient, the largest gap between its values' distribution and the catalogue's.

    0 means equal distributions and 1 means values wholly apart; null means that either side
    has no finite value. Rejected lines do not count.
    """
    t = Tables(spark, tables_dir)
    features = t.roles.numeric
    parsed = parsed_rows(listed_lines(t.product_csv_lines, t.export_files)).select("file_name", "status", *features)
    # Staged before the filter, which would otherwise split each line anew for every field it judges.
    rows = staged(parsed, "export-rows").filter(F.col("status") == "ok")
    new = staged(value_counts(rows, features, ["file_name"]), "export-values")
    drift = largest_gaps(new, value_counts(t.food_products, features, []))
    sizes = rows.groupBy("file_name").agg(F.count("*").alias("rows"))
    present = new.groupBy("file_name", "feature").agg(F.sum("n").alias("present"))
    names = F.explode(F.array(*map(F.lit, features))).alias("feature")
    every = t.export_files.select("file_name").distinct().join(sizes, "file_name", "left").select("file_name", F.coalesce("rows", F.lit(0)).alias("rows"), names)
    found = every.join(present, ["file_name", "feature"], "left").join(drift, ["file_name", "feature"], "left")
    return found.select("file_name", "feature", "rows", F.coalesce("present", F.lit(0)).alias("present"), "drift")
