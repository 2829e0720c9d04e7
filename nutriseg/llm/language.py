"""Identify a text's language by which language's sample text compresses it best."""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutriseg.llm.rows import text_slices, texts_of
from nutriseg.sources.tables import read_table

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")  # letters, and numerals such as ½
# A block that hardly shrinks is stored as it is; a run in front of it makes short texts compress too.
RUN = b" " * 64
PREDICTIONS = "doc_id long, lang_pred string, score double, accepted boolean"


def words_of(text: str) -> bytes:
    """The text's words, lower-case, one space between them; digits and symbols tell nothing of the language."""
    words = WORD.findall(text.lower())
    return " ".join(filter(None, (w if w.isalpha() else "".join(filter(str.isalpha, w)) for w in words))).encode()


def even_cut(texts: list[bytes], total: int) -> list[bytes]:
    """Cut the longest texts to one common length, so that all have ``total`` bytes together at most."""
    left = total
    for i, size in enumerate(sorted(map(len, texts))):
        share = left // (len(texts) - i)
        if size > share:
            return [t[:share] for t in texts]
        left -= size
    return texts


def sample_text(docs: DataFrame, sample_docs: int = 200, sample_bytes: int = 110_000) -> dict[str, bytes]:
    """Words of each ``lang``, from at most ``sample_docs`` different texts and ``sample_bytes`` in all.

    Rows without ``lang`` or text are left out, and equal texts count once. The texts are
    those with the smallest hash, so that the sample does not depend on partitions. Only
    the longest are cut, all to the same length.
    """
    known = docs.select("lang", "text", F.xxhash64("text").alias("place")).filter("lang is not null and text is not null")
    # Of all hashes, keep so small a share that a few times more texts than needed are left to rank.
    different = known.groupBy("lang").agg(F.approx_count_distinct("place").alias("n")).collect()
    if not different:
        return {}
    most = [F.lit(x) for r in different for x in (r.lang, int(min(1.0, 4 * sample_docs / max(1, r.n)) * (2**64 - 2**12)) - 2**63)]
    near = known.filter(F.col("place") <= F.create_map(*most)[F.col("lang")])
    order = F.row_number().over(Window.partitionBy("lang").orderBy("place"))

    def cut(batches):
        for part in text_slices(batches):
            words = [words_of(t)[:sample_bytes] for t in texts_of(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("place"), pa.array(words, pa.binary())], ["lang", "place", "words"])

    words = near.mapInArrow(cut, "lang string, place long, words binary").dropDuplicates(["lang", "place"])
    texts: dict[str, list[bytes]] = {}
    for r in words.withColumn("n", order).filter(F.col("n") <= sample_docs).orderBy("lang", "place").collect():
        texts.setdefault(r.lang, []).append(bytes(r.words))
    return {lang: b" ".join(even_cut(t, sample_bytes - len(t) + 1)) for lang, t in texts.items()}


@lru_cache(maxsize=2)
def compressors(samples: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    """One compressor for each language, primed with its sample as a raw-content dictionary."""
    found = []
    for lang, sample in samples:
        primer = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            level, min_match=4, dict_size=len(sample), write_content_size=False, write_dict_id=False
        )
        primer.precompute_compress(compression_params=settings)
        found.append((lang, zstandard.ZstdCompressor(dict_data=primer, compression_params=settings)))
    return found


def compressed_sizes(text: bytes, coders: list[tuple[str, zstandard.ZstdCompressor]], block: int) -> list[tuple[int, str]]:
    """Size of the whole text under each language, smallest first; every block starts from the dictionary anew."""
    blocks = [RUN + text[i : i + block] for i in range(0, len(text), block)]
    return sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders)


def judged(part: pa.RecordBatch, coders: list[tuple[str, zstandard.ZstdCompressor]], min_margin: float, block: int) -> list[tuple[str, float, bool]]:
    """Language, score and acceptance of each text of a batch, as ``identify`` returns them."""
    found = []
    for words in map(words_of, texts_of(part.column("text"))):
        if not coders or not words:
            found.append((UNKNOWN, 0.0, False))
            continue
        (best, lang), *others = compressed_sizes(words, coders, block)
        score = 1 - best / others[0][0] if others else 1.0
        found.append((lang, score, score >= min_margin))
    return found


def identify(docs: DataFrame, samples: dict[str, bytes], min_margin: float, level: int = 6, block: int = 2048) -> DataFrame:
    """The language of every whole text among those of ``samples``.

    Returns ``doc_id, lang_pred, score, accepted``, one row for each input row. The score
    is how much smaller the text is under the best language than under the second, from
    0 to 1 (with one language: 1). A text is accepted when the score reaches
    ``min_margin``. Ties go to the first language by name. Without text, letters or
    samples the language is ``und``, the score 0 and the text is not accepted. Other
    columns are not read.
    """
    primed = tuple(sorted(samples.items()))

    def run(batches):
        coders = compressors(primed, level)
        for part in text_slices(batches):
            found = judged(part, coders, min_margin, block)
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PREDICTIONS)


def accepted_texts(docs: DataFrame, samples: dict[str, bytes], min_margin: float, level: int = 6, block: int = 2048) -> DataFrame:
    """The rows of ``docs`` that ``identify`` accepts, with all their columns and whatever their ids."""
    primed = tuple(sorted(samples.items()))

    def run(batches):
        coders = compressors(primed, level)
        for part in text_slices(batches):
            yield part.filter(pa.array([accepted for *_, accepted in judged(part, coders, min_margin, block)]))

    return docs.mapInArrow(run, docs.schema)


# Of labelled documents, 99 % reach this margin with a sample of their own language and 2 % without it.
MIN_MARGIN = 0.06


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of all documents, learnt from two thirds of them; ``held_out`` marks the others."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, sample_text(docs.filter(~held_out)), MIN_MARGIN)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
