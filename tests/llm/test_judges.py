"""Language identification and quality scores: accuracy on documents kept out of learning, and odd rows."""

from __future__ import annotations

import os

import pytest
import zstandard
from corpus import frame
from pyspark.sql import functions as F

from nutriseg.llm import language, quality
from nutriseg.sources.tables import read_table


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_held_out_documents(spark, tables_dir):
    found = language.document_languages(spark, tables_dir).join(read_table(spark, tables_dir, "documents"), "doc_id")
    right, accepted = found.filter("held_out").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right >= 0.97 and accepted >= 0.98


def test_language_of_odd_texts(spark):
    samples = {"en": b"the ship and the sea and the wind of the north " * 20, "de": "das schiff und die see und der wind aus dem norden ".encode() * 20}
    docs = frame(spark, [(1, None), (2, "12 + 4 = !"), (3, "The wind and the sea"), (4, "Der Wind und die See"), (None, "the wind of the north"), (5, "½ ②"), (6, "the½ sea and the wind②")])
    got = {r.doc_id: (r.lang_pred, r.accepted) for r in language.identify(docs, samples, 0.0005).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("en", True), 4: ("de", True), None: ("en", True), 5: ("und", False), 6: ("en", True)}
    assert language.identify(docs, {}, 0.1).filter("lang_pred = 'und' and score = 0").count() == 7


def test_a_language_without_a_sample_is_rejected_and_clean_short_texts_stay(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents").join(read_table(spark, tables_dir, "labels").filter("quality = 1"), "doc_id")
    held_out = F.col("doc_id") % 3 == 1
    samples = language.sample_text(docs.filter(~held_out))
    short = docs.filter(held_out).withColumn("text", F.substring("text", 1, 150))
    share = lambda found: found.agg(F.avg(F.col("accepted").cast("int"))).first()[0]
    assert share(language.identify(short, samples, language.MIN_MARGIN)) >= 0.95
    for lang in samples:
        others = {k: v for k, v in samples.items() if k != lang}
        assert share(language.identify(docs.filter(F.col("lang") == lang), others, language.MIN_MARGIN)) <= 0.1, lang


def test_compressed_sizes_against_one_call_for_each_block():
    samples = {"a": b"one two three four five six " * 9, "b": b"eins zwei drei vier funf sechs " * 9}
    text = b"three four zwei five " * 40
    coders = language.compressors(tuple(samples.items()), 6)
    plain = {}
    for lang, sample in samples.items():
        primer = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(6, min_match=4, dict_size=len(sample), write_content_size=False, write_dict_id=False)
        plain[lang] = sum(len(zstandard.ZstdCompressor(dict_data=primer, compression_params=settings).compress(b" " * 64 + text[i : i + 100])) for i in range(0, len(text), 100))
    assert language.compressed_sizes(text, coders, 100) == sorted((n, lang) for lang, n in plain.items())


def test_samples_take_from_every_text_once(spark):
    rows = [(i, "copied words " * 40) for i in range(300)] + [(1000, "long " * 30_000)] + [(2000 + i, f"text {chr(97 + i)}{'xyz'[i % 3]}") for i in range(20)]
    sample = language.sample_text(frame(spark, rows), sample_docs=30, sample_bytes=5000)["en"]
    assert len(sample) <= 5000 and sample.count(b"copied") == 40 and sample.count(b"text ") == 20
    assert sample.count(b"long") > 800
    assert language.even_cut([b"abcdef", b"ab", b"abcd"], 8) == [b"abc", b"ab", b"abc"]


def test_quality_agrees_with_labels_it_never_saw(spark, tables_dir):
    found = quality.document_quality(spark, tables_dir).join(read_table(spark, tables_dir, "labels"), "doc_id")
    share = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] >= 0.98 and share[0] <= 0.1


def test_quality_of_odd_texts(spark):
    docs = frame(spark)
    weights = quality.fit(docs)
    found = quality.score_quality(docs, weights)
    assert found.count() == docs.count() and found.filter("score is null or score < 0 or score > 1").count() == 0
    assert {r.doc_id for r in found.filter("score = 0").collect()} >= {0, 1, 2, 3}
    none = docs.filter(F.lit(False))
    assert quality.score_quality(none, quality.fit(none)).count() == 0
