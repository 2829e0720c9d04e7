"""A small corpus made up for the tests, with nulls, empty and long texts, copies and columns whose names clash."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, kept string, shard string, start string, component_id string"


def texts(seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    words = ["the", "Running", "über", "naïve", "don't", "x1y2", "état", "zebra,", "flows.", "Q", "42", "日本", "😀", "ship's"] + [
        "".join(rng.choices("abcdeiou", k=rng.randint(2, 9))) for _ in range(300)
    ]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base = prose(60).split()
    near = [" ".join(base[:i] + [f"changed{i}"] + base[i + 1 :]) for i in (3, 20, 58)]
    far = " ".join(w if i % 5 else f"other{i}" for i, w in enumerate(base))
    odd = [None, "", " ", "\n\t", "one", "one two  three", "a   b\n\n c \t", "<|endoftext|> inside", "\x1c\x1d a", "a\x00b", "word" * 4000]
    return odd + [" ".join(base), " ".join(base).upper(), *near, far] + [prose(rng.randint(1, 90)) for _ in range(40)] + [prose(5000)] + ["same copy of a text"] * 30 + ["same  copy\nof a text"]


def frame(spark, rows=None):
    rows = list(enumerate(texts())) if rows is None else rows
    return spark.createDataFrame([(i, t, "en", "no", "s", "x", "c") for i, t in rows], SCHEMA).repartition(5)


def plain(rows) -> dict[int, str]:
    return {i: t or "" for i, t in rows}
