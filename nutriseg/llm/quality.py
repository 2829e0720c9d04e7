"""Score text quality with a linear model trained on the combined votes of simple heuristics.

No labels are needed. Each heuristic votes good, bad or abstains. Expectation
maximisation over the counts of vote patterns estimates how accurate each heuristic
is, which gives every pattern a probability of being good. Those probabilities train
a linear scorer over hashed word shapes and words, which also judges texts on which
the heuristics disagree or abstain.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm.rows import text_slices, texts_of
from nutriseg.sources.tables import read_table

BUCKETS = 1 << 14
SCORES = "doc_id long, score double, kept boolean"
DIGITS = b"0123456789"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = b"abcdefghijklmnopqrstuvwxyz"
PLAIN = b" \t\r\n.,;:'\"()-?+@/" + DIGITS + UPPER + LOWER + bytes(range(128, 256))
MARKS = re.compile(r"[^\w\s.,;:'\"()?+@/-]+")
LETTERS = re.compile(r"[^\W\d_]+")


def threshold(low: float, high: float) -> Callable[[float], int]:
    """Votes good (2) up to ``low``, bad (1) from ``high``, and abstains (0) between them."""
    return lambda x: 2 if x <= low else 1 if x >= high else 0


# Each heuristic: what it measures, from the text's bytes and words, and how that votes.
HEURISTICS: list[tuple[str, Callable[[bytes, list[str]], float], Callable[[float], int]]] = [
    ("symbols", lambda b, w: len(b.translate(None, PLAIN)) / len(b), threshold(0.02, 0.05)),
    ("marked words", lambda b, w: len(MARKS.findall(" ".join(w))) / len(w), threshold(0.1, 0.3)),
    ("shouting", lambda b, w: (len(b) - len(b.translate(None, UPPER))) / (1 + len(b) - len(b.translate(None, UPPER + LOWER))), threshold(0.15, 0.5)),
    ("repeats", lambda b, w: sum(map(str.__eq__, w, w[1:])) / len(w), threshold(0.03, 0.15)),
    ("digits", lambda b, w: (len(b) - len(b.translate(None, DIGITS))) / len(b), threshold(0.4, 0.7)),
    ("words cut by marks", lambda b, w: sum(len(x) < 2 and not x.isalnum() for x in w) / len(w), threshold(0.03, 0.15)),
    ("few different words", lambda b, w: 1 - len(set(w)) / min(len(w), 300), threshold(0.5, 0.8)),
]


FALSE_ALARMS = 0.005


def votes(text: str) -> int:
    """All votes on a text as one number in base 3; a text without words gets only bad votes."""
    words, raw = text.split(), text.encode()
    found = 0
    for _, measure, vote in HEURISTICS:
        found = found * 3 + (vote(measure(raw, words)) if words else 1)
    return found


def vote_table(patterns: np.ndarray) -> np.ndarray:
    """One row for each pattern, one column for each heuristic: 0 abstains, 1 bad, 2 good."""
    return patterns[:, None] // 3 ** np.arange(len(HEURISTICS))[::-1] % 3


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of being good for each vote pattern, by expectation maximisation.

    Texts are good or one of several kinds of junk, at the start one kind for each
    heuristic that votes bad. Each heuristic has its own chance of each vote on each
    kind, and given the kind, heuristics are taken as independent. Every chance is
    smoothed by one text spread over the votes. A bad vote on a good text has a chance
    of ``FALSE_ALARMS`` at most.
    """
    table = vote_table(patterns)
    cast = (table[:, :, None] == np.arange(3)).astype(float)
    accused = table == 1
    kinds = np.column_stack([~accused.any(1) * 9.0, accused * 1.0]) + 0.1 / len(HEURISTICS)
    kinds /= kinds.sum(1, keepdims=True)
    for _ in range(rounds):
        weight = kinds * counts[:, None]
        size = weight.sum(0)
        chance = (np.einsum("pk,phv->khv", weight, cast) + 1 / 3) / (size[:, None, None] + 1)
        chance[0, :, 1] = np.minimum(chance[0, :, 1], FALSE_ALARMS)
        fit = np.einsum("phv,khv->pk", cast, np.log(chance)) + np.log(size + 1e-3)
        kinds = np.exp(fit - fit.max(1, keepdims=True))
        kinds /= kinds.sum(1, keepdims=True)
    return kinds[:, 0]


class Features:
    """Hashed features of a text: each word's shape, the word itself, and whether it repeats the one before."""

    def __init__(self, cache_words: int = 300_000):
        self.cache_words = cache_words
        self.words: dict[str, int] = {}

    def _hash(self, word: str) -> int:
        case = "upper" if len(word) > 1 and word.isupper() else "other"
        marks = re.sub(r"\d+", "0", LETTERS.sub("", word))[:4]
        shape, lower = (zlib.crc32(x.encode()) % (BUCKETS - 1) for x in (f"{case} {marks}", word.lower()))
        return shape * BUCKETS + lower

    def __call__(self, text: str) -> np.ndarray:
        words = text.split()
        if len(self.words) > self.cache_words:
            self.words.clear()
        for w in set(words).difference(self.words):
            self.words[w] = self._hash(w)
        found = np.fromiter(map(self.words.__getitem__, words), np.int32, len(words))
        repeats = np.full(sum(map(str.__eq__, words, words[1:])), BUCKETS - 1, np.int32)
        return np.concatenate([found // BUCKETS, found % BUCKETS, repeats])


def shares(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and each one's share, scaled to length 1."""
    where, n = np.unique(features, return_counts=True)
    return where, n / max(1e-9, np.sqrt(float(n @ n)))


def train(samples: list[tuple[np.ndarray, np.ndarray, float]], steps: int = 32_000, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic scorer, the bias last, by stochastic gradient steps towards the probabilities.

    Small samples are gone through more often, to make about ``steps`` steps in all.
    """
    weights = np.zeros(BUCKETS + 1)
    epochs = -(-steps // max(1, len(samples)))
    for epoch in range(epochs if samples else 0):
        for where, x, target in samples:
            step = rate / (1 + 8 * epoch / epochs) * (target - 1 / (1 + np.exp(-(weights[where] @ x + weights[-1]))))
            weights[where] += step * x
            weights[-1] += 0.1 * step
    return weights


def fit(docs: DataFrame, sample_docs: int = 4000) -> np.ndarray:
    """Learn the scorer from ``docs``: vote patterns of every document, features of about ``sample_docs`` at most.

    The sample takes documents by a hash of id and text. Up to half of it are texts
    more likely bad than good, so that rare junk is seen.
    """

    def count(batches):
        for part in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"votes": pa.array([votes(t) for t in texts_of(part.column("text"))], pa.int32())})

    counted = docs.select("text").mapInArrow(count, "votes int").groupBy("votes").count().collect()
    if not counted:
        return np.zeros(BUCKETS + 1)
    patterns, counts = (np.array(x) for x in zip(*sorted(map(tuple, counted))))
    posterior = estimate(patterns, counts)
    junk = int(counts[posterior < 0.5].sum())
    shares_taken = [min(1.0, sample_docs / 2 / max(1, n)) for n in (int(counts.sum()) - junk, junk)]
    good = dict(zip(patterns.tolist(), posterior.tolist()))

    def pick(batches):
        features = Features()
        for part in text_slices(batches):
            rows = []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), texts_of(part.column("text"))):
                y, order = good[votes(text)], zlib.crc32(f"{doc_id} {text}".encode())
                if order < shares_taken[y < 0.5] * 2**32:
                    where, x = shares(features(text))
                    rows.append((where.astype("<i4").tobytes(), x.astype("<f4").tobytes(), y, order))
            if rows:
                types = (pa.binary(), pa.binary(), pa.float64(), pa.int64())
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(columns, ["features", "shares", "good", "place"])

    picked = docs.select("doc_id", "text").mapInArrow(pick, "features binary, shares binary, good double, place long").collect()
    picked.sort(key=lambda r: (r.place, r.good, r.features))
    return train([(np.frombuffer(r.features, "<i4"), np.frombuffer(r.shares, "<f4"), r.good) for r in picked])


def scores(part: pa.RecordBatch, weights: np.ndarray, features: Features) -> list[float]:
    """The score of each text of a batch; 0 without words."""
    found = []
    for text in texts_of(part.column("text")):
        where, x = shares(features(text))
        found.append(float(1 / (1 + np.exp(-(weights[where] @ x + weights[-1])))) if len(where) else 0.0)
    return found


def score_quality(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """Score every whole text from 0 to 1; texts with ``least`` or more are kept.

    Returns ``doc_id, score, kept``, one row for each input row, repeated or null ids
    included. A text without words, null or not, scores 0. Other columns are not read.
    """

    def run(batches):
        features = Features()
        for part in text_slices(batches):
            found = scores(part, weights, features)
            kept = pa.array([s >= least for s in found])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found), kept], ["doc_id", "score", "kept"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCORES)


def good_texts(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` keeps, with all their columns and whatever their ids."""

    def run(batches):
        features = Features()
        for part in text_slices(batches):
            yield part.filter(pa.array([s >= least for s in scores(part, weights, features)]))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, by a scorer fitted on them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit(docs))
