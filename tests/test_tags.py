"""Category-tag normalisation on category lists built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from nutriseg.functions.tags import category_tags, top_tag


def test_normalisation_rules(spark):
    rows = [
        ("  EN:Plant-Based  Foods , Snacks　, snacks,,",),
        ("SNACKS , Salty snacks,",),
        ("en:fats, en:vegetable-fats, en:olive-oils",),
        (" Dairies ,Cheeses",),
        ("",),
        (",, ,",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "c string")
    got = [(r["t"], r["top"]) for r in df.select(category_tags(F.col("c")).alias("t"), top_tag(F.col("c")).alias("top")).collect()]
    assert got == [
        (["plant based foods", "snacks"], "plant based foods"),
        (["snacks", "salty snacks"], "snacks"),
        (["fats", "vegetable fats", "olive oils"], "fats"),
        (["dairies", "cheeses"], "dairies"),
        ([], None),
        ([], None),
        (None, None),
    ]
