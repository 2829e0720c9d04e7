"""Draw the documents that are most like a target: importance resampling on hashed runs of words.

A run of words falls into a bucket by its CRC-32. Each text is scanned once for the CRC of
everything up to each word; the CRC of a run then follows from two of those. Bytes appended
to a text shift its CRC by a linear map over GF(2), so shifting the CRC before the run by
the run's length and adding the CRC at its end cancels all that came before.
"""

from __future__ import annotations

import math
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm.rows import text_slices
from nutriseg.operators.ordering import numbered
from nutriseg.session import staged
from nutriseg.sources.tables import read_table

# Every byte of a word stays, A-Z in lower case; all other ASCII characters separate words.
SIGNS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
POLYNOMIAL = np.uint32(0xEDB88320)  # of CRC-32, lowest bit first
WEIGHTS = "doc_id long, n_words long, n_features long, weight long"


def mapped(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its value for each of the four bytes, to every CRC."""
    return table[0, crcs & 255] ^ table[1, crcs >> 8 & 255] ^ table[2, crcs >> 16 & 255] ^ table[3, crcs >> 24]


def shift_tables() -> np.ndarray:
    """The maps that append 1, 2, 4, ... zero bytes."""
    table = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * POLYNOMIAL
    tables = [table]
    while len(tables) < 31:
        tables.append(mapped(tables[-1], tables[-1]))
    return np.array(tables)


SHIFTS = shift_tables()


def shifted(crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each CRC shifted by its own number of bytes."""
    crcs = crcs.copy()
    for power in range(int(sizes.max(initial=0)).bit_length()):
        at = np.flatnonzero(sizes >> power & 1)
        crcs[at] = mapped(SHIFTS[power], crcs[at])
    return crcs


def word_runs(texts: list[bytes], shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, then for every run of ``shortest`` to ``longest`` words its text's number and its CRC-32."""
    split = [t.translate(SIGNS).split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    words = list(chain.from_iterable(split))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    until = np.cumsum(sizes + 1)
    # Each word is scanned with a space before it; a run starts behind that space.
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    inner = ~ends[:-1] ^ np.uint32(32)
    starts = ~((~ends[:-1] >> 8) ^ SHIFTS[0][0][(inner & 255)])
    owner, stop = np.repeat(np.arange(len(texts)), counts), np.repeat(np.cumsum(counts), counts)
    owners, crcs = [], []
    for n in range(shortest, longest + 1):
        first = np.flatnonzero(np.arange(len(words)) + n <= stop)
        last = first + n - 1
        owners.append(owner[first])
        crcs.append(ends[last + 1] ^ shifted(starts[first], until[last] - until[first] + sizes[first]))
    return counts, np.concatenate(owners), np.concatenate(crcs)


def texts_as_bytes(part: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()]


def bucket_counts(texts: DataFrame, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words fall into each bucket, over all of ``texts``."""

    def run(batches):
        found = np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            *_, crcs = word_runs(texts_as_bytes(part), shortest, longest)
            found += np.bincount(crcs % buckets, minlength=buckets)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    summed = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for r in summed.collect():  # one row for each bucket at most
        counts[r.bucket] = r.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """By how much each bucket is more frequent in the target, as a logarithm in thousandths, rounded down."""
    s, t = float(source.sum()) + len(source), float(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())])


def resample(
    docs: DataFrame, target: DataFrame, shortest: int = 1, longest: int = 2, buckets: int = 10_000, percent: int = 10, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Weigh all documents by their likeness to ``target`` texts and draw a share of them without replacement.

    A document's weight is the mean gain of its features, the runs of ``shortest`` to
    ``longest`` words. Drawing the highest sums of weight and Gumbel noise draws documents
    in proportion to their weights; the noise depends on ``seed`` and the id alone. Only
    documents of at least ``min_words`` words take part. Returns ``doc_id, n_features,
    weight, score, rank, n_words``, one row for each input row; the rank counts from 1 and
    is null for documents not drawn. Ties go to the smaller id, and null ids come last.
    Without words, text or null, a document has the weight 0. Rows that repeat an id are
    drawn by their own texts. Only ``doc_id`` and ``text`` are read.
    """
    gains = bucket_gains(*(bucket_counts(t, shortest, longest, buckets) for t in (docs, target)))

    def run(batches):
        for part in text_slices(batches):
            words, owner, crcs = word_runs(texts_as_bytes(part), shortest, longest)
            features = np.bincount(owner, minlength=part.num_rows)
            sums = np.zeros(part.num_rows, np.int64)
            np.add.at(sums, owner, gains[crcs % buckets])
            columns = [part.column("doc_id"), *map(pa.array, (words, features, sums // np.maximum(features, 1)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    weighed = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, WEIGHTS), "weights")
    eligible = F.col("n_words") >= min_words
    drawn = weighed.filter(eligible).count() * percent // 100
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(F.log(-F.log(uniform)) * -1000.0))
    placed = numbered(scored, [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"), "n_words")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of all documents drawn by how much their words resemble those of the benchmark."""
    docs, target = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return resample(docs, target, longest=1, seed=2024)
