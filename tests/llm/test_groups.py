"""Duplicates, components, shards and nearest vectors against brute force."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import frame, plain, texts
from pyspark.sql import functions as F

from nutriseg.llm import near_duplicates, rows, sharding, top_k
from nutriseg.llm.components import connected_components
from nutriseg.llm.exact_duplicates import exact_duplicates

DOCS = plain(enumerate(texts()))


def test_exact_duplicates_at_several_fan_ins(spark):
    equal = defaultdict(list)
    for i, t in DOCS.items():
        equal[re.sub(r"[\x20\x09-\x0D]+", " ", t)].append(i)
    want = {(i, ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in equal.items() for i in ids}
    for fan_in in (2, 16):
        assert {tuple(r) for r in exact_duplicates(frame(spark), fan_in).collect()} == want


def test_sieve_keeps_every_wanted_row_and_drops_most_others(spark):
    found = spark.range(-1000, 20000).withColumn("extra", F.lit("x"))
    wanted = found.filter("id % 50 = 0").select("id")
    passed = rows.sieve(found, wanted, "id")
    assert passed.columns == found.columns
    ids = [r.id for r in passed.collect()]
    assert len(ids) == len(set(ids)) and set(range(-1000, 20000, 50)) <= set(ids) and len(ids) < 500
    assert rows.sieve(found, wanted.limit(0), "id").count() == 0


def components(nodes, links):
    name = {n: n for n in nodes}
    for a, b in links:
        low, high = sorted((name[a], name[b]))
        name = {n: low if c == high else c for n, c in name.items()}
    return name


def test_near_duplicates(spark, monkeypatch):
    sets = {}
    for i, t in DOCS.items():
        words = t.encode().lower().split()
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    name = components(sets, links)
    want = {(i, len(s), name[i], name[i] == i) for i, s in sets.items()}
    assert {tuple(r) for r in near_duplicates.near_duplicates(frame(spark), width=4).collect()} == want
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 2)  # clusters cut into blocks give the same groups
    assert {tuple(r) for r in near_duplicates.near_duplicates(frame(spark), width=4).collect()} == want


def test_rows_that_repeat_an_id_are_judged_by_their_own_texts(spark):
    prose = " ".join(f"word{i}" for i in range(50))
    docs = frame(spark, [(1, prose), (3, prose + " end"), (3, "an entirely different text of some words"), (4, "another one")])
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == {(1, 1, True): 1, (3, 1, False): 1, (3, 3, True): 1, (4, 4, True): 1}


def test_large_clusters_compare_texts_in_line_with_their_size(spark, monkeypatch):
    base = [f"word{i}" for i in range(200)]
    copies = [" ".join(base[:i] + [f"new{i}"] + base[i + 1 :]) for i in range(60)]
    compared = []
    links = near_duplicates.links
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 10)
    monkeypatch.setattr(near_duplicates, "links", lambda cells, *rest: compared.append(cells.count()) or links(cells, *rest))
    got = near_duplicates.near_duplicates(frame(spark, list(enumerate(copies)))).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 60
    assert sum(compared) <= 3 * 60


def test_duplicates_of_an_empty_table_and_null_ids(spark):
    none = frame(spark).filter(F.lit(False))
    assert exact_duplicates(none).count() == near_duplicates.near_duplicates(none).count() == 0
    odd = frame(spark, [(None, "a b c d e f"), (3, "a b c d e f"), (None, "alone"), (None, None), (3, "a b c d e f")])
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(odd).collect())
    assert got == {(3, 3, True): 2, (None, 3, False): 1, (None, None, True): 2}
    assert Counter((r.doc_id, r.keep_id, r.kept) for r in exact_duplicates(odd).collect()) == got


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 5), (301, 300), (300, 301)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "u long, v long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 300: 300, 301: 300}


def test_hot_groups_join_like_others(spark, monkeypatch):
    monkeypatch.setattr(rows, "HOT_SHARE", 3)
    left = spark.createDataFrame([(i, 0 if i < 50 else i) for i in range(100)], "id int, key int")
    groups = left.groupBy("key").agg(F.count("*").alias("n"))
    assert rows.join_groups(left, groups, ["key"], "n").count() == 100


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    found = sharding.shard_documents(frame(spark), shards=3).collect()
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        text = DOCS[r.doc_id].encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[text].add(r.shard)
    assert len(found) == len(DOCS) and all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) <= max(len(t.encode()) + 1 for t in DOCS.values())


def test_longest_first():
    assert sharding.longest_first({1: 5, 2: 4, 3: 3, 4: 3, 5: 3}, 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_top_k_with_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    made = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 64]) for i in range(120)]
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0]), (202, [float("nan"), 0.0, 0.0, 0.0]), (203, [float("inf"), 0.0, 0.0, 0.0])]
    vectors = top_k.usable(spark.createDataFrame(made + odd, "vec_id long, embedding array<float>"), 64)
    got = top_k.top_k(vectors.filter("vec_id % 20 = 0"), vectors, 5, query_rows=3, vector_rows=30, block=4)
    whole = np.array([v for _, v in made]) * 64
    want = set()
    for q in range(0, 120, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != q][:5]
        want |= {(q, n + 1, int(i), int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_top_k_of_vectors_of_several_lengths_and_an_empty_table(spark):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 1.0]), (3, []), (4, [1.0]), (5, [3.0]), (6, [1.0, 1.0, 1.0])]
    vectors = top_k.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1)
    assert {tuple(r) for r in top_k.top_k(vectors, vectors, 3).collect()} == {(1, 1, 2, 4), (2, 1, 1, 4), (4, 1, 5, 3), (5, 1, 4, 3)}
    assert top_k.top_k(vectors.limit(0), vectors.limit(0), 3).count() == 0


def test_search_skips_most_blocks_of_clustered_vectors():
    rng = np.random.default_rng(3)
    centres = rng.integers(-500, 500, (40, 16))
    vectors = (centres[rng.integers(0, 40, 4000)] + rng.integers(-9, 10, (4000, 16))).astype(float)
    at, found, scores, share = top_k.search(vectors[:50], np.arange(50), vectors, np.arange(4000), 10, block=50)
    exact = vectors @ vectors[:50].T
    exact[np.arange(50), np.arange(50)] = -np.inf
    assert share < 0.2
    assert [*zip(at, found)] == [(q, i) for q in range(50) for i in np.lexsort((np.arange(4000), -exact[:, q]))[:10]]
    with pytest.raises(ValueError, match="too large"):
        top_k.search(vectors * 1e12, np.arange(4000), vectors, np.arange(4000), 10, block=50)
