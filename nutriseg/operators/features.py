"""Feature mart: complete rows, float-cast nutrients, scaler statistics and scaled vectors.

A row is *complete* when every numeric-role column, narrowed to a 32-bit float
and widened back, is non-null and finite.  Only complete rows reach a model.
The scaler divides each value by the feature's sample standard deviation over
the complete rows; values are not centred, and a feature whose deviation is 0
scales to 0.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriseg.functions.geometry import scaled
from nutriseg.functions.nutrients import all_of, as_float, is_finite
from nutriseg.schema import FeatureRoles

log = logging.getLogger(__name__)

COMPLETE = "_complete"


def scaled_names(n: int) -> list[str]:
    """Names of the internal scaled-feature columns, one per numeric role."""
    return [f"_s{j}" for j in range(n)]


@dataclass(frozen=True)
class ScalerStats:
    """Per-feature statistics of the complete rows, in numeric-role order."""

    features: tuple[str, ...]
    n: int
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    excluded: int


def cast_rows(products: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Role columns with numerics narrowed to float, plus a completeness flag.

    The projection comes first, so the scan reads only role columns.
    """
    cast = products.select(
        *[F.col(c) for c in roles.carried], *[as_float(c).alias(c) for c in roles.numeric]
    )
    return cast.withColumn(COMPLETE, all_of([is_finite(F.col(c)) for c in roles.numeric]))


def complete_rows(products: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Complete rows only: carried columns and float-cast numerics, repeats kept."""
    return cast_rows(products, roles).filter(F.col(COMPLETE)).drop(COMPLETE)


def scaler_stats(products: DataFrame, roles: FeatureRoles, strict: bool = False) -> ScalerStats:
    """Fit the scaler: one global aggregate over the table (partial sums per task).

    Also counts the rows left out.  Fails when no row is complete, and in strict
    mode when any row is incomplete.
    """
    cast = cast_rows(products, roles)
    ok = F.col(COMPLETE)
    aggs = [
        F.count_if(ok).alias("n"),
        F.count_if(~ok).alias("excluded"),
    ]
    for j, c in enumerate(roles.numeric):
        v = F.when(ok, F.col(c))
        aggs += [F.avg(v).alias(f"m{j}"), F.stddev_samp(v).alias(f"d{j}")]
    row = cast.agg(*aggs).first()
    n, excluded = int(row["n"]), int(row["excluded"])
    if n == 0:
        raise ValueError("no complete product rows: the scaler cannot be fitted")
    if strict and excluded:
        raise ValueError(f"{excluded} product rows have a missing or non-finite nutrient")
    if excluded:
        log.info("feature mart: %d incomplete rows excluded", excluded)
    k = len(roles.numeric)
    means = tuple(float(row[f"m{j}"]) for j in range(k))
    devs = tuple(
        0.0 if n < 2 or row[f"d{j}"] is None else float(row[f"d{j}"]) for j in range(k)
    )
    return ScalerStats(tuple(roles.numeric), n, means, devs, excluded)


def complete_stats(rows: DataFrame, roles: FeatureRoles, total: int) -> ScalerStats:
    """Scaler statistics of rows that are already complete (one global aggregate).

    ``total`` is the row count of the table they came from, so the excluded
    count can still be reported.  Used when the complete rows are cached: the
    aggregate then also fills the cache, and the source is scanned once.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, c in enumerate(roles.numeric):
        aggs += [F.avg(c).alias(f"m{j}"), F.stddev_samp(c).alias(f"d{j}")]
    row = rows.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("no complete product rows: the scaler cannot be fitted")
    k = len(roles.numeric)
    return ScalerStats(
        tuple(roles.numeric),
        n,
        tuple(float(row[f"m{j}"]) for j in range(k)),
        tuple(0.0 if n < 2 or row[f"d{j}"] is None else float(row[f"d{j}"]) for j in range(k)),
        total - n,
    )


def scaled_rows(
    products: DataFrame, roles: FeatureRoles, deviations: tuple[float, ...]
) -> DataFrame:
    """Complete rows with the scaled features added as ``_s0 .. _s{k-1}``."""
    rows = complete_rows(products, roles)
    xs = scaled(roles.numeric, deviations)
    return rows.select(
        "*", *[x.alias(name) for x, name in zip(xs, scaled_names(len(roles.numeric)))]
    )


def feature_vectors(rows: DataFrame, roles: FeatureRoles) -> list[Column]:
    """``features`` and ``scaled_features`` arrays from a :func:`scaled_rows` frame."""
    return [
        F.array(*[F.col(c) for c in roles.numeric]).alias("features"),
        F.array(*[F.col(s) for s in scaled_names(len(roles.numeric))]).alias("scaled_features"),
    ]


def stats_table(products: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Scaler statistics as rows ``(feature, position, n, mean, stddev)``.

    Lazy: one global aggregate, then the 1-row result is unpivoted.  When no row
    is complete the query raises at execution time.
    """
    cast = cast_rows(products, roles).filter(F.col(COMPLETE))
    aggs = [F.count(F.lit(1)).alias("n")]
    for j, c in enumerate(roles.numeric):
        aggs += [F.avg(c).alias(f"m{j}"), F.stddev_samp(c).alias(f"d{j}")]
    one = cast.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(j).alias("position"),
                F.col(f"m{j}").alias("mean"),
                F.col(f"d{j}").alias("stddev"),
            )
            for j, c in enumerate(roles.numeric)
        ]
    )
    out = one.select(
        F.when(F.col("n") == 0, F.raise_error(F.lit("no complete product rows")))
        .otherwise(F.col("n"))
        .alias("n"),
        F.inline(entries),
    )
    return out.select(
        "feature",
        F.col("position").cast("int"),
        F.col("n").cast("long"),
        "mean",
        F.when(F.col("n") < 2, F.lit(0.0)).otherwise(F.coalesce("stddev", F.lit(0.0))).alias(
            "stddev"
        ),
    )
