"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, each described by its mean and its deviation.  By the Cauchy-Schwarz
inequality these bound the inner product of two vectors from above (and so their distance from below).
Few long segments give a cheap, loose bound, many short ones a tighter bound.  A pair that cannot enter the
query's current list of the best by one bound is not looked at again; the survivors of all bounds are computed
exactly.  Vectors without any structure are told apart by the shortest segments only.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.vector_grid import best_partners, finite
from chronoflow.sources.tables import read_table

K = 5
EVERY = 50
#: Components per segment, from coarse to fine.
SEGMENT_LENGTHS = (16, 4, 2)
#: Queries that are compared at once, with so many candidates at first and at most.
QUERIES, FIRST, CANDIDATES = 128, 128, 4096
#: Pairs are computed exactly in slices of so many components.
PAIR_COMPONENTS = 1 << 20


def quantised(vectors: np.ndarray) -> np.ndarray:
    """floor(256 x) of every component, in double precision."""
    return np.floor(vectors.astype(np.float64) * 256)


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the inner product of two rows bounds that of their vectors."""
    parts = []
    for part in np.array_split(vectors, segments, axis=1):
        if part.shape[1]:
            mean = part.mean(axis=1)
            parts += [mean * np.sqrt(part.shape[1]), np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1))]
    return np.stack(parts, axis=1) if parts else np.zeros((len(vectors), 0))


def may_reach(of_queries: list[np.ndarray], of_candidates: list[np.ndarray], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose inner product may be ``least`` of the query or more, by the statistics of each resolution in turn.

    Finer statistics are compared only for candidates that some query still needs.
    """
    left, needed = np.arange(len(of_candidates[0])), np.ones((len(least), len(of_candidates[0])), bool)
    for a, b in zip(of_queries, of_candidates):
        b = b[left]
        # The statistics of a vector have its own norm, which limits the rounding error of the bound.
        slack = 1e-12 * np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1) + 1e-6
        needed &= a @ b.T + slack >= least[:, None]
        some = needed.any(axis=0)
        left, needed = left[some], needed[:, some]
    row, column = np.nonzero(needed)
    return row, left[column]


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of whole-number vectors: exact, and held at the limits of 64-bit integers."""
    most = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if most < 2.0 ** 53:
        return (queries @ candidates.T).astype(np.int64)
    exact = np.array([[int(x) for x in q] for q in queries], object) @ np.array([[int(x) for x in c] for c in candidates], object).T
    return np.clip(exact, -(2 ** 63) + 2, 2 ** 63 - 1).astype(np.int64)


def pair_products(queries: np.ndarray, candidates: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Like :func:`products`, for the given pairs of rows only."""
    found = np.empty(len(row), np.int64)
    exact = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1] < 2.0 ** 53
    step = max(1, PAIR_COMPONENTS // max(1, queries.shape[1]))
    for a in range(0, len(row), step):
        left, right = queries[row[a:a + step]], candidates[column[a:a + step]]
        if exact:
            found[a:a + step] = np.einsum("ij,ij->i", left, right)
        else:
            whole = [sum(int(x) * int(y) for x, y in zip(*pair)) for pair in zip(left, right)]
            found[a:a + step] = [min(max(score, -(2 ** 63) + 2), 2 ** 63 - 1) for score in whole]
    return found


def search(k: int):
    """Compare a block of queries with ever larger blocks of candidates, so that the first few fill the lists of the best."""
    def cell(query_ids, queries, ids, candidates):
        queries, candidates = quantised(queries), quantised(candidates)
        counts = [max(1, queries.shape[1] // length) for length in SEGMENT_LENGTHS]
        of_queries, of_candidates = ([segment_statistics(v, count) for count in counts] for v in (queries, candidates))
        none = np.iinfo(np.int64).min + 1
        rows, places, scores = [], [], []
        for a in range(0, len(queries), QUERIES):
            block = queries[a:a + QUERIES]
            best, where = np.full((len(block), k), none), np.full((len(block), k), -1)
            start, size = 0, FIRST
            while start < len(ids):
                end = min(start + size, len(ids))
                row, place = may_reach([q[a:a + QUERIES] for q in of_queries], [c[start:end] for c in of_candidates],
                                       best[:, -1].astype(np.float64))
                place += start
                start, size = end, min(2 * size, CANDIDATES)
                other = query_ids[a + row] != ids[place]
                row, place = row[other], place[other]
                score = pair_products(block, candidates, row, place)
                better = score > best[row, -1]  # Candidates ascend by id, so among equals the earlier one stays.
                row = np.concatenate([np.repeat(np.arange(len(block)), k), row[better]])
                score, place = np.concatenate([best.ravel(), score[better]]), np.concatenate([where.ravel(), place[better]])
                order = np.lexsort((place, -score, row))
                row = row[order]
                order = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
                best, where = score[order].reshape(-1, k), place[order].reshape(-1, k)
            row, column = np.nonzero(where >= 0)
            rows.append(row + a)
            places.append(where[row, column])
            scores.append(best[row, column])
        return np.concatenate(rows), np.concatenate(places), np.concatenate(scores)
    return cell


def top_by_product(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products of floor(256 x), ties to the smaller id.

    A query is not its own partner.  Vectors that are null or hold null or non-finite components take no part.
    """
    return best_partners(vectors.select("vec_id", "embedding").where(finite("embedding")), is_query, k, search(k), "bigint")


def nearest_exact(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth vector."""
    return top_by_product(read_table(spark, root, "embeddings"), F.col("vec_id") % EVERY == 0)


#: The same result over a table ``embeddings``.
NEAREST_EXACT_SQL = """
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS w FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.w, c.w)::BIGINT AS score
      FROM v q JOIN v c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, (row_number() OVER w)::INTEGER AS rank, vec_id, score FROM s
WINDOW w AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""
