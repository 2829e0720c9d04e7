"""Token counts of whole texts, most words counted without merging anything.

A vocabulary string that encodes alone as one token counts as one wherever it
stands between white space. Those strings are proved once per process by encoding
the vocabulary itself; only other words are merged, each distinct one once.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nutriseg.llm.rows import text_slices, texts_of
from nutriseg.llm.vocabulary import CONTROL_SPACE, tokenizer_path
from nutriseg.sources.tables import read_table

WORD_END = "</w>"
# How this vocabulary splits a lower-case ASCII word before merging.
PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class WordCounter:
    """Counts tokens for a vocabulary with word ends, which lower-cases and drops white space."""

    def __init__(self, path: str, cache_words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache_words = cache_words
        self.whole = self.proven()
        self._reset()

    def proven(self) -> dict[str, int]:
        """The vocabulary strings that encode alone as one token."""
        names = [s.removesuffix(WORD_END) for s in self.tokenizer.get_vocab() if s.endswith(WORD_END)]
        plain = [s for s in names if s.isascii() and not any(x in s for x in self.special)]
        return {s: 1 for s, n in zip(plain, self._merged(plain)) if n == 1}

    def _reset(self) -> None:
        self.words = dict(self.whole)
        self.parts = dict(self.whole)

    def _merged(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.words)
        split = {w: PRE_TOKENS.findall(w.lower()) if w.isascii() else [w] for w in new}
        rest = list(set().union(*split.values()).difference(self.parts))
        self.parts.update(zip(rest, self._merged(rest)))
        count = self.parts.__getitem__
        self.words.update((w, sum(map(count, parts))) for w, parts in split.items())

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Texts with special strings or control characters are merged whole."""
        if len(self.words) > self.cache_words:
            self._reset()
        whole = [bool(CONTROL_SPACE.search(t)) or any(s in t for s in self.special) for t in texts]
        words = [[] if w else t.split() for t, w in zip(texts, whole)]
        self._learn(set().union(*words))
        count = self.words.__getitem__
        merged = iter(self._merged([t for t, w in zip(texts, whole) if w]))
        return [next(merged) if w else sum(map(count, x)) for w, x in zip(whole, words)]


@lru_cache(maxsize=2)
def word_counter(name: str, folder: str | None) -> WordCounter:
    """The counter of this Python process for a vocabulary file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCounter(tokenizer_path(name, folder))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int, folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row for each input row,
    repeated or null ids included. A null text counts as empty: 0 bytes, 0 tokens.
    Other columns are not read.
    """

    def run(batches):
        counter = word_counter(vocabulary, folder)
        for part in text_slices(batches):
            texts = texts_of(part.column("text"))
            counts = counter.count(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([n > limit for n in counts], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, COUNTS)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, flagging those over a context of 2048 tokens."""
    return count_tokens(read_table(spark, tables_dir, "documents"), "word_bpe_49k.json", limit=2048)
