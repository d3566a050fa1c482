"""Comparing a set of query vectors with all vectors, block by block.

Queries and candidates are cut into groups by the hash of their id, and each pair of groups meets in one
cell of bounded size.  The cells return their best partners per query, and a window picks the overall best.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors of either kind in a cell hold so many bytes as float32; a cell has at least so many candidates.
CELL_BYTES = 1 << 24
LEAST_ROWS = 2048

#: (query ids, queries, candidate ids, candidates) -> (row of the query, row of the candidate, score).
#: Candidate ids ascend.
Cell = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite(vector: str) -> Column:
    """True for vectors that hold no null, NaN or infinite component."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows that are among the first ``most`` of their equals, in order: no later copy can be among a query's best."""
    if not vectors.shape[1]:
        return np.arange(min(len(vectors), most))
    whole = np.ascontiguousarray(vectors + 0.0).view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1])))[:, 0]
    order = np.argsort(whole, kind="stable")
    fresh = np.concatenate([[True], whole[order][1:] != whole[order][:-1]])
    start = np.flatnonzero(fresh)
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return np.sort(order[rank < most])


def best_partners(vectors: DataFrame, is_query: Column, k: int, cell: Cell, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of every query among all other vectors.

    ``vectors`` has vec_id and embedding, all of them usable.  Vectors are compared with those of the same
    length only.  Rows that share a vec_id count as one vector, the smallest in array order.
    """
    rows = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumns(
        {"size": F.size("embedding"), "query": is_query})
    total = rows.agg(F.count("*").alias("n"), F.count_if("query").alias("queries"), F.max("size").alias("size")).first()
    most = max(1, CELL_BYTES // (4 * max(1, total["size"] or 1)))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, math.ceil(total["n"] / most), min(math.ceil(total["n"] / LEAST_ROWS), tasks))
    across = max(1, math.ceil(total["queries"] / most))
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("bigint"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    candidates = rows.select("size", group(down).alias("i"), every(across).alias("j"), "vec_id", "embedding")
    queries = rows.where("query").select("size", every(down).alias("i"), group(across).alias("j"), "vec_id", "embedding")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table.column("vec_id").to_numpy()
        order = np.argsort(ids)
        flat = table.column("embedding").combine_chunks().flatten().to_numpy()
        return ids[order], flat.reshape(len(ids), -1)[order]

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            query_ids, queries_, ids, candidates_ = *matrix(left), *matrix(right)
            kept = first_copies(candidates_, k + 1)
            ids, candidates_ = ids[kept], candidates_[kept]
            a, b, scores = cell(query_ids, queries_, ids, candidates_)
            a, b = query_ids[a], ids[b]
        else:
            a, b, scores = [], [], []
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()),
                         "score": pa.array(scores, pa.float64() if score_type == "double" else pa.int64())})

    keys = ["size", "i", "j"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(run, f"query_id bigint, vec_id bigint, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
