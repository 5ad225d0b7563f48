"""Exact top-k search by inner product, reading sorted lists without random access.

Each block of candidates keeps one sorted list per dimension.  The lists are
read from the end that a query favours, all to the same depth.  What was read
gives every candidate a lower and an upper bound of its score; a candidate
whose upper bound lies below the k-th best lower bound cannot qualify.  Reading
goes on, each time through half of what is left, until few remain; these are
scored in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512
# Reading stops for a query once so many candidates per wanted result are left; they are then scored in full.
LEFT_PER_RESULT = 16


def _bounds(queries: np.ndarray, block: np.ndarray, ordered: np.ndarray, highest: np.ndarray,
            lowest: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper scores after the first ``depth`` entries of every list.

    ``highest`` and ``lowest`` are each value's place in its list from either
    end.  An unread value lies between the last one read and the list's far end.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    read_top, read_bottom = highest < depth, lowest < depth
    upper = up @ np.where(read_top, block, ordered[-depth]).T + down @ np.where(read_bottom, block, ordered[depth - 1]).T
    lower = up @ np.where(read_top, block, ordered[0]).T + down @ np.where(read_bottom, block, ordered[-1]).T
    return lower, upper


def possible_candidates(queries: np.ndarray, block: np.ndarray, wanted: int) -> list[np.ndarray]:
    """For each query, the rows of the block that its ``wanted`` best are among, once the bounds leave few.

    Bounds are computed in single precision, with a margin for its rounding
    that grows with the vectors' width.
    """
    n, width = block.shape
    order = np.argsort(block, axis=0, kind="stable")
    lowest = np.empty_like(order)
    np.put_along_axis(lowest, order, np.arange(n)[:, None], axis=0)
    highest = n - 1 - lowest
    near, far = block.astype(np.float32), queries.astype(np.float32)
    ordered = np.take_along_axis(near, order, axis=0)
    margin = np.abs(far) @ np.abs(near).max(0, initial=0) * (np.finfo(np.float32).eps * 2 * (width + 2))
    left: list[np.ndarray] = [np.arange(0)] * len(queries)
    active, unread = np.arange(len(queries)), n
    while len(active):
        unread //= 2
        lower, upper = _bounds(far[active], near, ordered, highest, lowest, n - unread)
        bar = np.partition(lower, n - wanted, axis=1)[:, n - wanted] - 2 * margin[active]
        possible = upper >= bar[:, None]
        # With everything read, the bounds are the scores themselves.
        settled = (possible.sum(1) <= LEFT_PER_RESULT * wanted) | (unread == 0)
        for row in np.flatnonzero(settled):
            left[active[row]] = np.flatnonzero(possible[row])
        active = active[~settled]
    return left


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """(query id, vector id, score) of each query's ``k`` best candidates in a block, its own id left out.

    ``queries`` and ``block`` hold integers, and so are the scores.
    """
    found = []
    # One more than k, as the query itself may be among them.
    for q, at in enumerate(possible_candidates(queries, block, min(k + 1, len(ids)))):
        scores, names = block[at] @ queries[q], ids[at]
        other = names != query_ids[q]
        scores, names = scores[other], names[other]
        for i in np.lexsort((names, -scores))[:k]:
            found.append((query_ids[q], names[i], scores[i]))
    return found


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    found = []
    if len(queries) and len(candidates):
        width = max(queries["vector"].map(len).max(), candidates["vector"].map(len).max())
        found = best_in_block(queries["id"].to_numpy(), _matrix(queries["vector"], width),
                              candidates["id"].to_numpy(), _matrix(candidates["vector"], width), k)
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best other vectors.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of integers; ties go
    to the smaller id.  Vectors that are null or hold a null take no part.
    Rows that repeat an id count once, with the smallest of their vectors.
    Candidates and queries are dealt into blocks of bounded size; each pair of
    blocks is one group, and only its best candidates leave it.
    """
    rows = (vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
            .groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min("vector").alias("vector")))
    chosen = rows.withColumnRenamed("id", "vec_id").where(is_query).withColumnRenamed("vec_id", "id")
    n_rows, n_chosen = rows.count(), chosen.count()

    def lot(size: int, rows_per_lot: int) -> tuple[Column, Column]:
        lots = max(1, -(-size // rows_per_lot))
        return F.pmod(F.xxhash64("id"), F.lit(lots)), F.sequence(F.lit(0).cast("long"), F.lit(lots - 1).cast("long"))

    own_block, all_blocks = lot(n_rows, CANDIDATES_PER_BLOCK)
    own_set, all_sets = lot(n_chosen, QUERIES_PER_BLOCK)
    left = chosen.select("id", "vector", own_set.alias("set"), F.explode(all_blocks).alias("block"))
    right = rows.select("id", "vector", own_block.alias("block"), F.explode(all_sets).alias("set"))
    found = left.groupBy("set", "block").cogroup(right.groupBy("set", "block")).applyInPandas(
        lambda a, b: _search(a, b, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and the vector as integers ``floor(scale * x)``; vectors with a non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(finite).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
