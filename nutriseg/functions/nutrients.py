"""Column expressions over nutrient values and product rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutriseg.schema import LABEL_COLUMN, LOADED_COLUMNS

POS_INF = float("inf")
# Largest finite 32-bit float; a double beyond it overflows single precision.
FLOAT_MAX = 3.4028234663852886e38


def as_float(name: str) -> Column:
    """The value narrowed to a 32-bit float and widened back to double.

    ``try_cast`` keeps malformed strings null instead of failing under ANSI mode;
    on doubles it equals ``cast`` (out-of-range values become infinite).
    """
    return F.col(name).try_cast("float").cast("double")


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(POS_INF))


def all_of(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def any_of(conds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def is_writeback_leftover(loaded: Sequence[str] = LOADED_COLUMNS) -> Column:
    """A label-only row appended by write-back: every loaded column but code is null."""
    others = [c for c in loaded if c not in ("code", LABEL_COLUMN)]
    return all_of([F.col(c).isNull() for c in others])
