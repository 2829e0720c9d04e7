"""Places in a global order, with ties, repeated rows and an empty table."""

from __future__ import annotations

from pyspark.sql import functions as F

from nutriseg.operators.ordering import numbered


def test_numbered(spark):
    rows = spark.range(5000, numPartitions=7).select((F.col("id") * 7919 % 5000 % 40).alias("score"), "id", F.lit("x").alias("number"))
    got = numbered(rows, [F.col("score").desc(), F.col("id").asc()]).collect()
    want = sorted(((r["score"], r["id"]) for r in rows.collect()), key=lambda r: (-r[0], r[1]))
    assert [(r["score"], r["id"]) for r in sorted(got, key=lambda r: r.number)] == want
    assert sorted(r.number for r in got) == list(range(1, 5001))


def test_numbered_rows_that_are_all_equal(spark):
    same = spark.range(3000, numPartitions=5).select(F.lit(1).alias("score"))
    found = numbered(same, [F.col("score")])
    assert sorted(r.number for r in found.collect()) == list(range(1, 3001))
    assert numbered(same.limit(0), [F.col("score")]).count() == 0
