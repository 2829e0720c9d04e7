"""Link documents whose sets of word shingles are nearly equal, and name each group of linked documents.

1. Every text gets a signature of universal-hash minima. Texts with equal sets are one
   node from there on.
2. Nodes that share a band of minima are candidates. Their connected components are
   small clusters, outside of which no link can be.
3. In each cluster, signatures rule out distant pairs and full sets confirm the others.
   A cluster too large for a task is cut into blocks. Each is compared with itself and
   with the first block, which links most of a cluster of copies. Only the documents
   outside the cluster's largest group are then compared with all other blocks.
4. The confirmed links' connected components are the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutriseg.llm.components import connected_components
from nutriseg.llm.rows import join_groups, sieve, text_slices, texts_of
from nutriseg.session import staged
from nutriseg.sources.tables import read_table

# Two texts with a similarity of 0.8 share none of 40 bands of 6 minima once in 190,000 cases.
BANDS, BAND_WIDTH = 40, 6
MINIMA = BANDS * BAND_WIDTH
_random = np.random.default_rng(20240229)
FACTORS = (_random.integers(0, 1 << 31, (MINIMA, 1)) * 2 + 1).astype(np.uint32)
SHIFTS = _random.integers(0, 1 << 32, (MINIMA, 1)).astype(np.uint32)
MIX = np.uint64(0x9E3779B97F4A7C15)
SIGNATURES = "row long, n_shingles long, set_key binary, signature binary"
# A cluster's block holds about so many documents and shingles at most (one document at least).
BLOCK_ROWS, BLOCK_SHINGLES = 1000, 2_000_000


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``width``-word shingles; a shorter text is one shingle.

    A-Z are lower-cased, and words are runs of anything but ASCII white space.
    """
    words = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    found = hashes[: max(1, len(words) - width + 1)].copy()
    for i in range(1, min(width, len(words))):
        found = (found ^ (found >> np.uint64(29))) * MIX + hashes[i : i + len(found)]
    return np.unique(found)


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash over a set of shingles, cut to 16 bits."""
    low = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    keys = ((found * MIX) >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(keys), 2048):
        np.minimum(low, (keys[i : i + 2048] * FACTORS + SHIFTS).min(1), out=low)
    return low.astype(np.uint16)


def signatures(rows: DataFrame, width: int) -> DataFrame:
    """Size, identity and minima of every text's shingle set; all but the size are null for a text without words."""

    def run(batches):
        for part in text_slices(batches):
            found = []
            for text in texts_of(part.column("text")):
                sets = shingles(text, width)
                key = (xxhash.xxh3_128_digest(sets.tobytes()), minima(sets).tobytes()) if len(sets) else (None, None)
                found.append((len(sets), *key))
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([part.column("row"), *columns], ["row", "n_shingles", "set_key", "signature"])

    return rows.select("row", "text").mapInArrow(run, SIGNATURES)


def bands() -> Column:
    """One hash for each band of the column ``signature``."""
    size = 2 * BAND_WIDTH
    band = lambda i: F.xxhash64(i, F.substring("signature", i * size + 1, F.lit(size)))
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)


def candidates(nodes: DataFrame) -> DataFrame:
    """Edges from every node to the smallest node it shares a band with."""
    keys = nodes.select("row", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("row").alias("first"), F.count("*").alias("n")).filter("n > 1")
    shared = staged(shared, "shared-bands")
    return join_groups(sieve(keys, shared, "band"), shared, ["band"], "n").select(F.col("row").alias("u"), F.col("first").alias("v")).filter("u > v").distinct()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets' intersection is at least ``percent`` of their union."""
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


def confirmed(sets: list[np.ndarray], known: np.ndarray, percent: int) -> np.ndarray:
    """Group numbers of sets joined by confirmed links; sets with equal numbers in ``known`` are joined already.

    A pair already in one group needs no check. Pairs whose share of equal minima is five
    standard errors below the limit are ruled out.
    """
    group = np.unique(known, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    limit = percent / 100
    least = limit - 5 * np.sqrt(limit * (1 - limit) / MINIMA) if len(sets) > 2 else 0.0
    marks = np.array([minima(s) for s in sets]) if len(sets) > 2 else np.zeros((len(sets), 1), np.uint16)
    for i in range(len(sets) - 1):
        rest = slice(i + 1, None)
        fits = np.minimum(sizes[rest], sizes[i]) * 100 >= percent * np.maximum(sizes[rest], sizes[i])
        others = i + 1 + np.flatnonzero(fits & (group[rest] != group[i]))
        likeness = (marks[others] == marks[i]).mean(1)
        others = others[np.argsort(-likeness, kind="stable")][: int((likeness >= least).sum())]
        while len(others):
            if similar(sets[i], sets[others[0]], percent):
                group[group == group[others[0]]] = group[i]
            others = others[1:][group[others[1:]] != group[i]]
    return group


def links(cells: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links within each cell, as edges to the smallest row of each linked group.

    ``cells`` has ``row, component, left, right, known``: the row's cluster, the two numbers
    that name the cell, and the group it is known to belong to.
    """

    def link(cell: pa.Table) -> pa.Table:
        ids = cell["row"].to_numpy()
        sets = [shingles(t or "", width) for t in cell["text"].to_pylist()]
        group = confirmed(sets, cell["known"].to_numpy(), percent)
        order = np.lexsort((ids, group))
        first = np.flatnonzero(np.diff(group[order], prepend=-1))
        lowest = np.repeat(ids[order][first], np.diff(first, append=len(ids)))
        linked = ids[order] != lowest
        return pa.table({"u": ids[order][linked], "v": lowest[linked]})

    cells = staged(cells, "cells")
    texts = sieve(rows.select("row", "text"), cells, "row").join(cells, "row")
    return staged(texts.groupBy("component", "left", "right").applyInArrow(link, "u long, v long"), "links")


def confirm(rows: DataFrame, nodes: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    """Links confirmed on full sets within each cluster, as edges that join each group of linked rows."""
    members = nodes.join(clusters, nodes.row == clusters.node).select("row", "component", "n_shingles")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("component").agg(blocks.alias("blocks"), F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("row"), "blocks").cast("int").alias("block")
    members = staged(join_groups(members, sizes, ["component"], "n").select("row", "component", "n_shingles", "blocks", block), "clusters")

    # The first block goes to every cell of its cluster, the others go to their own.
    own = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    found = links(members.select("row", "component", F.lit(0).alias("left"), F.explode(own).alias("right"), F.col("row").alias("known")), rows, width, percent)

    large = members.filter("blocks > 1").join(connected_components(found).withColumnRenamed("component", "known"), F.col("row") == F.col("node"), "left")
    large = staged(large.select("row", "component", "n_shingles", "blocks", "block", F.coalesce("known", "row").alias("known")), "large-clusters")
    groups = large.groupBy("component", "known").agg(F.count("*").alias("n"))
    main = groups.groupBy("component").agg(F.max(F.struct("n", "known"))["known"].alias("main"), F.sum("n").alias("n"))
    large = join_groups(large, staged(main, "largest-groups"), ["component"], "n").withColumn("rest", F.col("known") != F.col("main"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    rest = staged(large.filter("rest").groupBy("component").agg(parts.alias("parts"), F.count("*").alias("n")), "rest-sizes")
    if rest.isEmpty():
        return found
    # Each part of the rest meets every block.
    large = join_groups(large.drop("n"), rest, ["component"], "n")
    part = F.pmod(F.xxhash64("row", F.lit(1)), "parts").cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    asked = large.filter("rest").withColumn("left", part).withColumn("right", F.explode(every("blocks")))
    given = large.withColumn("right", F.col("block")).withColumn("left", F.explode(every("parts")))
    cells = asked.unionByName(given).select("row", "component", "left", "right", "known").distinct()
    return found.unionByName(links(cells, rows, width, percent))


def similar_rows(rows: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``row, n_shingles, group`` for rows with a distinct number ``row`` and a ``text``.

    Rows are linked when the intersection of their sets of ``width``-word shingles is at
    least ``percent`` (80 or more) of the union. ``group`` is the smallest row that links
    lead to. Texts without words, null or not, are linked with nothing.
    """
    marks = staged(signatures(rows, width).select("row", "n_shingles", "set_key", bands().alias("bands")), "signatures")
    first = F.min(F.struct("row", "n_shingles", "bands")).alias("first")
    sets = staged(marks.filter("n_shingles > 0").groupBy("set_key").agg(first, F.count("*").alias("n")), "shingle-sets")
    nodes, sets = sets.select("first.*"), sets.select("set_key", F.col("first.row").alias("node"), "n")
    clusters = connected_components(candidates(nodes))
    groups = connected_components(confirm(rows, nodes, clusters, width, percent))
    named = sets.join(groups, "node", "left").select("set_key", "n", F.coalesce("component", "node").alias("group"))
    found = join_groups(marks.drop("bands"), named, ["set_key"], "n").select("row", "n_shingles", "group")
    return found.unionByName(marks.filter("n_shingles = 0").select("row", "n_shingles", F.col("row").alias("group")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts, as ``similar_rows`` links them.

    Returns ``doc_id, n_shingles, component_id, kept``, one row for each input row:
    ``component_id`` is the smallest id that links lead to, the document's own included,
    and that document is kept. A null id never names a group: such a row is kept only when
    its whole group has none. Rows that repeat an id are judged by their own texts; those
    of one group are all kept when the id is its smallest. Other columns are not read.
    """
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text"), "texts")
    found = staged(similar_rows(rows, width, percent).join(rows.select("row", "doc_id"), "row"), "similar-rows")
    groups = staged(found.groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n")), "groups")
    named = join_groups(found, groups, ["group"], "n").select("doc_id", "n_shingles", "component_id")
    return named.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), width=4)
