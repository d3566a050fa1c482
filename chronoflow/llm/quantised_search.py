"""Nearest neighbours by inner product with a block matrix join over 8-bit vectors.

Vectors are rounded to 8-bit components with a scale of their own.  Products of whole tiles of 8-bit vectors
give every inner product up to an error that the lengths of the rounding errors bound.  Only pairs that may
enter a query's list within that error are recomputed from the original vectors, and a heap per query merges
them.  Nothing that belongs to a list is missed.
"""

from __future__ import annotations

from heapq import heappush, heapreplace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.vector_grid import best_partners, finite
from chronoflow.sources.tables import read_table

K = 20
EVERY = 20
QUERIES, CANDIDATES = 256, 4096
#: Bytes of the vectors that are recomputed at a time.
EXACT_BYTES = 1 << 24
#: Products of so many 8-bit components add up exactly in single precision.
EXACT_WIDTH = 1024


def eight_bit(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit components, their scale, and the length of what rounding took away."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def tile(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of 8-bit vectors."""
    out = np.zeros((len(queries), len(candidates)))
    for start in range(0, queries.shape[1], EXACT_WIDTH):
        part = slice(start, start + EXACT_WIDTH)
        out += queries[:, part].astype(np.float32) @ candidates[:, part].astype(np.float32).T
    return out


def search(k: int):
    def cell(query_ids, queries, ids, candidates):
        queries, candidates = queries.astype(np.float64), candidates.astype(np.float64)
        (q, q_scale, q_lost), (c, c_scale, c_lost) = eight_bit(queries), eight_bit(candidates)
        q_length, c_length = np.linalg.norm(queries, axis=1), np.linalg.norm(candidates, axis=1)
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
        for b in range(0, len(ids), CANDIDATES):
            right = slice(b, b + CANDIDATES)
            for a in range(0, len(queries), QUERIES):
                left = slice(a, a + QUERIES)
                near = tile(q[left], c[right]) * q_scale[left, None] * c_scale[right]
                error = q_lost[left, None] * c_length[right] + (q_length[left] + q_lost[left])[:, None] * c_lost[right]
                error += 1e-9 * q_length[left, None] * c_length[right]
                near[ids[None, right] == query_ids[left, None]] = -np.inf
                # At least k pairs reach the k-th largest lower bound, and so does whatever is in the heap.
                floor = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[left]])
                if near.shape[1] > k:
                    floor = np.maximum(floor, np.partition(near - error, -k, axis=1)[:, -k])
                row, column = np.nonzero((near + error >= floor[:, None]) & (near > -np.inf))
                step = max(1, EXACT_BYTES // (8 * queries.shape[1]))  # all pairs may survive
                scores = np.concatenate([(queries[row[s:s + step] + a] * candidates[column[s:s + step] + b]).sum(axis=1)
                                         for s in range(0, len(row), step)] or [np.zeros(0)])
                for i, j, score in zip((row + a).tolist(), (column + b).tolist(), scores.tolist()):
                    heap, entry = heaps[i], (score, -j)
                    if len(heap) < k:
                        heappush(heap, entry)
                    elif entry > heap[0]:
                        heapreplace(heap, entry)
        rows = np.repeat(np.arange(len(heaps)), [len(h) for h in heaps])
        return rows, np.array([-e[1] for h in heaps for e in h], np.int64), np.array([e[0] for h in heaps for e in h], np.float64)
    return cell


def neighbours(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products, ties to the smaller id.

    A query is not its own neighbour.  Vectors that are null, zero or hold null or non-finite components take no part.
    """
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0)
    return best_partners(vectors.select("vec_id", "embedding").where(usable), is_query, k, search(k), "double")


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth vector."""
    return neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % EVERY == 0)


#: The same result over a table ``embeddings``.
NEAREST_NEIGHBOURS_SQL = """
WITH v AS (SELECT vec_id, embedding::DOUBLE[] AS w FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
             AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
s AS (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.w, c.w) AS score
      FROM v q JOIN v c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, (row_number() OVER w)::INTEGER AS rank, vec_id, score FROM s
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 20
"""
