"""Feature columns divided by stored deviations, as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_double(v: float) -> str:
    """A finite double as an exact Spark SQL double literal."""
    v = float(v)
    if v != v or v in (float("inf"), float("-inf")):
        raise ValueError(f"deviations must be finite, got {v}")
    return f"({v!r}D)"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def scaled(names: Sequence[str], deviations: Sequence[float]) -> list[Column]:
    """Each value divided by its deviation, or 0 where the deviation is 0 (no centring).

    Meant for complete rows, whose values are never null; the result is declared
    non-null (``coalesce``).
    """
    if len(names) != len(deviations):
        raise ValueError(f"{len(deviations)} deviations for {len(names)} features")
    return [
        F.lit(0.0) if float(d) == 0.0 else F.expr(f"coalesce({quote(n)} / {sql_double(d)}, 0D)")
        for n, d in zip(names, deviations)
    ]
