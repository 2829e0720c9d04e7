"""Token counts, ids, packing and token files against the tokenizers and sentencepiece libraries."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus import frame, plain, texts
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nutriseg.llm import packing, pieces, token_counts, token_files
from nutriseg.llm.vocabulary import TextEncoder, id_bytes, tokenizer_path
from nutriseg.session import scratch_path

DOCS = plain(enumerate(texts()))


def library(name: str) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in DOCS.items()}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_librarys_ids(name):
    encoder = TextEncoder(tokenizer_path(name))
    assert encoder.merges
    assert encoder.encode(list(DOCS.values())) == [id_bytes(x) for x in library(name).values()]
    signs = "abcxyzäöüßéèçABCÀÉ0123456789 '   .,;-_()!?\n\t\r–…’&$#ſƒǅŉĲİ\0\x1c\xa0日😀"
    odd = ["".join(random.Random(i).choices(signs[: -5 if i % 2 else None], k=i % 50)) for i in range(20_000)]
    assert encoder.encode(odd) == [id_bytes(e.ids) for e in encoder.tokenizer.encode_batch(odd, add_special_tokens=False)]


def test_counts(spark):
    want = {(i, len(DOCS[i].encode()), len(x), len(x) > 50) for i, x in library("word_bpe_49k.json").items()}
    assert {tuple(r) for r in token_counts.count_tokens(frame(spark), "word_bpe_49k.json", 50).collect()} == want


def test_pieces_cover_each_document_and_sequences_have_no_gaps(spark):
    found = packing.token_pieces(frame(spark), "byte_bpe_50k.json", end_id=2, capacity=64)
    rows = packing.pack(found, 64, ["doc_id", "piece"]).collect()
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        parts[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in library("byte_bpe_50k.json").items():
        mine = sorted(parts[i], key=lambda r: r.piece)
        assert b"".join(r.ids for r in mine) == id_bytes([*ids, 2])
        assert [r.start for r in mine] == np.cumsum([0, *(r.length for r in mine)])[:-1].tolist()
        assert all(r.length == 64 for r in mine[1:])
    for spans in sequences.values():
        spans.sort()
        assert [o for o, _ in spans] == np.cumsum([0, *(n for _, n in spans)])[:-1].tolist()
        assert sum(n for _, n in spans) <= 64
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 5


def test_best_fit_closes_the_fullest_bin_first():
    bins = packing.BestFit(10, open_bins=2)
    assert [bins.place(n) for n in (9, 6, 7)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(1) == (2, 7)  # bin 0 with one free place was closed
    assert bins.place(4) == (1, 6)


def test_token_files_give_every_document_back(spark):
    files = token_files.write_sequences(frame(spark), scratch_path(spark, "test"), "word_bpe_49k.json", end_id=1, length=16)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_documents(files).collect()}
    at = 0
    for i, ids in sorted(library("word_bpe_49k.json").items()):
        assert got[i] == (at, id_bytes([*ids, 1]))
        at += len(ids) + 1
    first = token_files.open_file(files.first().path)
    tokens, mask = token_files.sequence(first, 0)
    assert len(tokens) == len(mask) == 16 and not tokens.flags.owndata


def test_sentencepiece_ids_and_texts(spark):
    model = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    for r in pieces.encode_pieces(frame(spark), "piece_bpe_32k.model").collect():
        ids = model.encode(DOCS[r.doc_id])
        assert zlib.crc32(r.ids) == zlib.crc32(id_bytes(ids)) and r.decoded == model.decode(ids)


def test_empty_tables(spark):
    none = frame(spark).filter(F.lit(False))
    assert token_counts.count_tokens(none, "word_bpe_49k.json", 50).count() == 0
    assert packing.pack_texts(none).count() == 0
    assert pieces.encode_pieces(none, "piece_bpe_32k.model").count() == 0
    files = token_files.write_sequences(none, scratch_path(spark, "test"), "word_bpe_49k.json", end_id=1, length=16)
    assert token_files.read_documents(files).count() == 0
