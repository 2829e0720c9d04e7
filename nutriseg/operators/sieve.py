"""A filter of bounded size that drops rows before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_BITS = 1 << 25


def sieve(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Drop most of the ``rows`` whose ``key`` is not in ``wanted``, before a join that shuffles them.

    Every wanted key sets one of ``SIEVE_BITS`` bits, and rows pass when their bit is set. The
    bits are broadcast, 64 a row, so at most ``SIEVE_BITS / 64`` rows whatever the input. No
    wanted row is lost; the join that follows drops the few others that pass.
    """
    place = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))
    word, bit = F.shiftright(place, 6), F.expr(f"shiftleft(1L, CAST(pmod(xxhash64({key}), 64) AS INT))")
    words = wanted.groupBy(word.alias("sieve_word")).agg(F.bit_or(bit).alias("sieve_bits"))
    passed = rows.join(F.broadcast(words), word == F.col("sieve_word")).filter(F.col("sieve_bits").bitwiseAND(bit) != 0)
    return passed.select(*rows.columns)
