"""Exact nearest vectors by inner product, skipping blocks of vectors that cannot hold one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from nutriseg.session import staged
from nutriseg.sources.tables import read_table

RESULTS = "query_id long, vec_id long, score long"


def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest score each query can reach in each block, from the block's extremes in every dimension."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def grouped(vectors: np.ndarray, block: int) -> np.ndarray:
    """An order that puts similar vectors into one block: by the leader each is most like, of one leader a block."""
    leaders = vectors[:: max(1, block)]
    norms = np.maximum(np.linalg.norm(leaders, axis=1), 1e-300)
    return np.argsort((vectors @ (leaders / norms[:, None]).T).argmax(1), kind="stable")


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, block: int) -> tuple[np.ndarray, ...]:
    """Each query's ``k`` best vectors by inner product, other than itself; ties go to the smaller id.

    Similar vectors form blocks. Every query takes the blocks by falling bound. It stops at
    the first whose bound is below its ``k``-th score so far. Returns positions of queries,
    ids, scores, and the share of blocks scored. Components are whole numbers; those too
    large for exact sums in float64 are an error.
    """
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] >= 2**53:
        raise ValueError("vector components are too large for exact inner products")
    order = grouped(vectors, block)
    vectors, ids = vectors[order], ids[order]
    starts = np.arange(0, len(vectors), block)
    limit = bounds(queries, np.minimum.reduceat(vectors, starts), np.maximum.reduceat(vectors, starts))
    order = np.argsort(-limit, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    scored = 0
    for turn in range(len(starts)):
        blocks = order[:, turn]
        going = np.flatnonzero(limit[np.arange(len(queries)), blocks] >= best[:, -1])
        if not len(going):
            break
        scored += len(going)
        for b in np.unique(blocks[going]):
            rows = going[blocks[going] == b]
            here = slice(starts[b], starts[b] + block)
            scores = queries[rows] @ vectors[here].T
            found = np.broadcast_to(ids[here], scores.shape)
            scores = np.where(found == query_ids[rows, None], -np.inf, scores)
            scores, found = np.hstack([best[rows], scores]), np.hstack([best_ids[rows], found])
            top = np.lexsort((found, -scores), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
    at, place = np.nonzero(best > -np.inf)
    return at, best_ids[at, place], best[at, place].astype(np.int64), scored / max(1, limit.size)


def usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Whole-number vectors ``floor(scale * x)``; those that are null, empty or hold a null or non-finite component are left out."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(wide, lambda x: F.floor(x * scale).cast("long"))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter("vec_id is not null and size(embedding) > 0").filter(~bad).select("vec_id", whole.alias("vector"))


def top_k(queries: DataFrame, vectors: DataFrame, k: int, query_rows: int = 2048, vector_rows: int = 16384, block: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own.

    Both inputs have ``vec_id, vector``, a distinct id and whole components. A vector is
    compared with those of its own length only. Returns ``query_id, rank, vec_id, score``, fewer than ``k`` rows for a
    query when there are fewer vectors; ties go to the smaller id. Queries and vectors
    are cut into chunks of about ``query_rows`` and ``vector_rows``; a task compares one
    chunk with another, so no table is broadcast and no task's memory grows with the
    data. Each chunk pair hands on at most ``k`` rows a query.
    """
    query_parts = max(1, -(-queries.count() // query_rows))
    vector_parts = max(1, -(-vectors.count() // vector_rows))
    cut = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    left = queries.select("*", cut(query_parts).alias("q")).withColumn("v", every(vector_parts))
    right = vectors.select("*", cut(vector_parts).alias("v")).withColumn("q", every(query_parts))

    def compare(asked: pa.Table, given: pa.Table) -> pa.Table:
        def matrix(t):
            t = t.sort_by("vec_id").combine_chunks()
            flat = t["vector"].combine_chunks().flatten().to_numpy().astype(np.float64) if t.num_rows else np.zeros(0)
            return flat.reshape(t.num_rows, -1 if t.num_rows else 0), t["vec_id"].to_numpy()

        if not asked.num_rows or not given.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        (wanted, query_ids), (held, ids) = matrix(asked), matrix(given)
        at, found, scores, _ = search(wanted, query_ids, held, ids, k, block)
        return pa.table({"query_id": query_ids[at], "vec_id": found, "score": scores})

    keys = ["q", "v", F.size("vector")]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, RESULTS)
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every embedding whose id is divisible by 20."""
    vectors = staged(usable(read_table(spark, tables_dir, "embeddings"), scale=64), "vectors")
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
