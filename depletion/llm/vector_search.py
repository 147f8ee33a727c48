"""Exact top-k search by inner product with multi-resolution segment statistics.

The means and deviations of a vector's segments bound its distance to another vector
from below, and with the norms its inner product from above. Bounds over few segments
go first, finer ones follow for what is left, and only survivors are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_HITS = "array<struct<query_id:long,vec_id:long,score:long>>"
LEVELS = (2, 8, 32)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that their inner product is the bound."""
    parts = np.array_split(x, min(segments, max(1, x.shape[1])), axis=1)
    scale = [np.sqrt(p.shape[1]) for p in parts]
    return np.stack([p.mean(axis=1) * s for p, s in zip(parts, scale)]
                    + [p.std(axis=1) * s for p, s in zip(parts, scale)], axis=1)


def survivors(q: np.ndarray, x: np.ndarray, alive: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the pairs in ``alive`` may be among a query's k best, and a score that those k reach."""
    # Rounding of the bounds never drops a vector.
    slack = 1e-6 + 1e-9 * np.linalg.norm(q, axis=1, keepdims=True) * np.linalg.norm(x, axis=1).max()
    least = np.full((len(q), 1), -np.inf)
    for level in LEVELS:
        left = np.flatnonzero(alive.any(axis=0))
        a, b = segment_statistics(q, level), segment_statistics(x[left], level)
        half = a.shape[1] // 2
        # The means alone estimate the score, the deviations add what may be missing.
        likely = np.where(alive[:, left], a[:, :half] @ b[:, :half].T, -np.inf)
        bound = likely + a[:, half:] @ b[:, half:].T
        if len(left) > k:
            # The k-th score among the most promising vectors is a score to beat.
            tried = min(8 * k, len(left))
            seed = left[np.argpartition(-likely, tried - 1, axis=1)[:, :tried]]
            scores = np.where(np.take_along_axis(alive, seed, 1), np.einsum("qd,qkd->qk", q, x[seed]), -np.inf)
            least = np.maximum(least, np.partition(scores, tried - k, axis=1)[:, tried - k, None])
        alive = alive.copy()
        alive[:, left] &= bound >= least - slack
    return alive, least - slack


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, vector ids, scores) of the k best of the block for each query, ties to smaller ids."""
    if not vectors.shape[1]:
        return _best(query_ids, ids, np.zeros((len(query_ids), len(ids)), np.int64), query_ids[:, None] != ids, k)
    q, x = queries.astype(np.float64), vectors.astype(np.float64)
    exact = max(np.abs(q).max(), 1) * max(np.abs(x).max(), 1) * q.shape[1] < 2.0**53
    alive, least = survivors(q, x, query_ids[:, None] != ids, k)
    score = np.zeros(alive.shape, np.int64)
    for i, row in enumerate(alive):
        left = np.flatnonzero(row)
        score[i, left] = (x[left] @ q[i]).round() if exact else vectors[left] @ queries[i]
    return _best(query_ids, ids, score, alive & (score >= least), k)


def _best(query_ids: np.ndarray, ids: np.ndarray, score: np.ndarray, alive: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if len(ids) > k:
        # Only scores down to the k-th, with all its ties, need an order.
        scored = np.where(alive, score, np.iinfo(np.int64).min)
        alive = alive & (score >= np.partition(scored, len(ids) - k, axis=1)[:, len(ids) - k, None])
    row, column = np.nonzero(alive)
    order = np.lexsort((ids[column], -score[row, column], row))
    row, column = row[order], column[order]
    top = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, column = row[top], column[top]
    return query_ids[row], ids[column], score[row, column]


def quantized(vector: str, scale: int = 64) -> Column:
    """floor(scale * x) of each component."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))


def _matrix(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids = rows.field(0).to_numpy(zero_copy_only=False)
    return ids, rows.field(1).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
          block: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest integer inner products per query.

    Components are quantized first. Queries are rows that meet ``is_query``; every other row is
    a candidate. Blocks of queries meet blocks of candidates, each pair of blocks a piece of
    work of fixed size, and only the k best of each pair go on. Vectors that are null or
    hold a null or non-finite component take no part; vectors of different length have no score.
    Rows that repeat an id count as one, with the best score.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(usable & F.col(vector_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), quantized(vector_col).alias("vector"),
        F.size(vector_col).alias("dim"), is_query.alias("is_query"))
    n = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = (1 + c // size for c, size in zip(n, (block, block // 4)))
    item = F.collect_list(F.struct("id", "vector"))
    candidates = rows.groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(item.alias("candidates"))
    queries = rows.where("is_query").groupBy("dim", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("_q")).agg(
        item.alias("queries")).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    @F.arrow_udf(_HITS)
    def search(queries: pa.Array, candidates: pa.Array) -> pa.Array:
        found, size = [], [0]
        for q, c in zip(queries, candidates):
            found.append(search_block(*_matrix(q.values), *_matrix(c.values), k))
            size.append(size[-1] + len(found[-1][0]))
        hits = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in hits], ["query_id", "vec_id", "score"]))

    hits = queries.join(candidates, ["dim", "block"]).select(F.explode(search("queries", "candidates")).alias("h"))
    scores = hits.groupBy("h.query_id", "h.vec_id").agg(F.max("h.score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
