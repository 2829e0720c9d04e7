"""Importance resampling against a plain version that hashes every run of words as text."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from corpus import frame, texts

from nutriseg.llm.resampling import resample, shifted, word_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, shortest, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def plain_version(docs, target, shortest, longest, buckets, percent, min_words, seed):
    bucket = lambda run: crc32(run.encode()) % buckets
    s, t = (Counter(bucket(r) for x in part for r in runs(x, shortest, longest)[1]) for part in ([x for _, x in docs], target))
    total_s, total_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    found = []
    for doc_id, text in docs:
        n_words, features = runs(text, shortest, longest)
        weight = sum(gain(bucket(r)) for r in features) // len(features) if features else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        found.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((r for r in found if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i for i, r in enumerate(able[: len(able) * percent // 100], 1)}
    return Counter((*r[:4], ranks.get(id(r)), r[4]) for r in found)


@pytest.mark.parametrize("options", [(1, 1, 10_000, 10, 20, 2024), (1, 3, 50, 60, 2, 1), (2, 2, 997, 100, 0, 5)])
def test_resampling(spark, options):
    docs = [*enumerate(texts()), (None, "an id is missing here " * 9), (7, "one id, two texts " * 7), (7, "one id, two texts " * 7)]
    target = [None, "", "the ship's état flows 42", "Running Über the x1y2 " * 12]
    got = resample(frame(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"), *options)
    assert Counter(map(tuple, got.collect())) == plain_version(docs, target, *options)


def test_resampling_empty_tables(spark):
    none = frame(spark).limit(0)
    assert resample(none, none.select("text")).count() == 0
    assert resample(frame(spark), none.select("text"), percent=100, min_words=0).filter("rank is null").count() == 0


def test_checksums_of_runs_follow_from_two_prefixes():
    text = "Ünder the sea, 20,000 léagues\x00under THE sea " * 50 + "w" * 5000 + " end"
    *_, crcs = word_runs([text.encode(), b"", b"--", b"last"], 1, 4)
    assert crcs.tolist() == [crc32(r.encode()) for n in range(1, 5) for t in (text, "last") for r in runs(t, n, n)[1]]
    assert shifted(np.array([5], np.uint32), np.array([0])).tolist() == [5]
