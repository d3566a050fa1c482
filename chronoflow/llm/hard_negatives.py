"""Mining hard negatives: rows of other labels that score nearly as high as an anchor's best rows of its own.

Scores are inner products, found by threshold joins.  An inverted index posts the candidates under their
components, those with most weight first, and omits the tail of each candidate that could not reach the
threshold by itself.  Partial scores are added up component by component, and a candidate is dropped once what
is left of both vectors cannot lift it to any anchor's threshold.  Thresholds start high and are lowered, for
the anchors that still need it, until their lists are full.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoflow.llm.segment_search import products, quantised
from chronoflow.llm.storage import stored
from chronoflow.llm.vector_grid import finite

POSITIVES = NEGATIVES = 5
#: A negative scores at least so many hundredths of the positive, and at most as much.
LEAST = 80
#: Bytes of the anchors or candidates of one task group; it has at least so many candidates if there are enough.
CELL_BYTES, LEAST_ROWS = 1 << 22, 2048
#: Anchors and candidates joined at a time, components added between two looks at the bounds, bytes of exact scores at a time.
ANCHORS, CANDIDATES, STEP, EXACT_BYTES = 64, 4096, 32, 1 << 24
#: Thresholds for positives as shares of the product of lengths; those for negatives as shares of the positive's score.
POSITIVE_LEVELS, NEGATIVE_LEVELS = (0.3, -np.inf), (0.92, 0.0)


def tail_lengths(vectors: np.ndarray) -> np.ndarray:
    """Lengths of what each vector holds from each component on (one more column than components)."""
    tails = np.sqrt(np.cumsum((vectors * vectors)[:, ::-1], axis=1)[:, ::-1])
    return np.concatenate([tails, np.zeros((len(vectors), 1))], 1)


def threshold_join(queries: np.ndarray, candidates: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs whose inner product is at least the query's threshold: (query, candidate, exact product).  Components are whole numbers."""
    order = np.argsort(-(candidates * candidates).sum(0), kind="stable")
    q, c = queries[:, order], candidates[:, order]
    width = q.shape[1]
    q_tail, c_tail = tail_lengths(q), tail_lengths(c)
    slack = 1e-9 * q_tail[:, :1] * c_tail[:, :1].max(initial=0) + 1e-6
    wanted = thresholds[:, None] - slack
    # From this component on, a candidate could not reach any threshold alone, so it is not posted there.
    posted = (c_tail * q_tail[:, 0].max(initial=0) >= wanted.min(initial=np.inf)).sum(1).clip(max=width)
    place = np.argsort(-posted, kind="stable")
    place = place[posted[place] > 0] if wanted.min(initial=np.inf) > 0 else place
    c, posted = np.where(np.arange(width) < posted[place][:, None], c[place], 0), posted[place]
    partial = np.zeros((len(q), len(place)))
    for start in range(0, width, STEP):
        end = min(start + STEP, width)
        listed = np.searchsorted(-posted, -start, "left")  # candidates that are posted under this component
        partial[:, :listed] += q[:, start:end] @ c[:listed, start:end].T
        gone = np.minimum(end, posted)
        rest = (q_tail[:, gone] if len(gone) and gone.min() < end else q_tail[:, end:end + 1]) * c_tail[place, gone]
        keep = (partial + rest >= wanted).any(0)
        if keep.mean() < 0.8 or end == width:
            place, posted, c, partial, rest = place[keep], posted[keep], c[keep], partial[:, keep], rest[:, keep]
    row, column = np.nonzero(partial + rest >= wanted) if width else np.nonzero(partial >= wanted)
    column = place[column]
    scores = np.zeros(len(row), np.int64)
    step = max(1, EXACT_BYTES // (8 * max(1, width)))
    small = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * width < 2.0 ** 53
    for s in range(0, len(row), step):
        a, b = row[s:s + step], column[s:s + step]
        scores[s:s + step] = (queries[a] * candidates[b]).sum(1) if small else [products(queries[i:i + 1], candidates[j:j + 1])[0, 0] for i, j in zip(a, b)]
    keep = scores >= thresholds[row]
    return row[keep], column[keep], scores[keep]


def least_score(positive: np.ndarray) -> np.ndarray:
    """The smallest whole number that is at least ``LEAST`` hundredths of each score."""
    more = 100 - LEAST
    return positive - (more * (positive // 100) + more * (positive % 100) // 100)


def first_of_each(group: np.ndarray, score: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` highest scores of each group, those with the smaller place first among equals."""
    order = np.lexsort((place, -score, group))
    ranked = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < most]


def _joined(queries, candidates, thresholds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = [threshold_join(queries, candidates[b:b + CANDIDATES], thresholds) for b in range(0, len(candidates), CANDIDATES)]
    return tuple(np.concatenate([f[k] + (CANDIDATES * i if k == 1 else 0) for i, f in enumerate(found)]) for k in range(3))


def positives_of(anchors: dict, rows: dict, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score): the best rows of each anchor's own label."""
    out, length = [], np.sqrt((rows["numbers"] ** 2).sum(1)).max(initial=0)
    for start in range(0, len(anchors["vec_id"]), ANCHORS):
        left = np.arange(start, min(start + ANCHORS, len(anchors["vec_id"])))
        for label in set(anchors["label"][left].tolist()):
            own, same = left[anchors["label"][left] == label], np.flatnonzero(rows["label"] == label)
            for share in POSITIVE_LEVELS:
                thresholds = share * np.maximum(1, np.sqrt((anchors["numbers"][own] ** 2).sum(1)) * length)
                a, b, score = _joined(anchors["numbers"][own], rows["numbers"][same], thresholds)
                a, b = own[a], same[b]
                other = anchors["vec_id"][a] != rows["vec_id"][b]
                a, b, score = a[other], b[other], score[other]
                full = (np.bincount(a, minlength=len(anchors["vec_id"]))[own] >= most) | (share == POSITIVE_LEVELS[-1])
                best = first_of_each(a, score, b, most)
                best = best[np.isin(a[best], own[full])]
                out.append((a[best], b[best], score[best]))
                own = own[~full]
                if not len(own):
                    break
    return tuple(np.concatenate([o[k] for o in out]) for k in range(3)) if out else (np.zeros(0, np.int64),) * 3


def negatives_of(anchors: dict, rows: dict, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score): the best rows of other labels within the window of each anchor's positive.

    An anchor stands once for each of its positives, each with a window of its own; it is joined once for all of them.
    """
    out = []
    low, high = least_score(anchors["score"]), anchors["score"]
    _, first, anchor = np.unique(anchors["vec_id"], return_index=True, return_inverse=True)
    by_anchor = np.argsort(anchor, kind="stable")
    for start in range(0, len(first), ANCHORS):
        own = by_anchor[np.searchsorted(anchor[by_anchor], start):np.searchsorted(anchor[by_anchor], start + ANCHORS)]
        own = own[low[own] <= high[own]]
        for share in NEGATIVE_LEVELS:
            if not len(own):
                break
            least = np.maximum(low[own], np.ceil(share * high[own]))
            joined, begin = np.unique(anchor[own], return_index=True)
            a, b, score = _joined(anchors["numbers"][first[joined]], rows["numbers"], np.minimum.reduceat(least, begin))
            other = (anchors["label"][first[joined]][a] != rows["label"][b]) & (anchors["vec_id"][first[joined]][a] != rows["vec_id"][b])
            a, b, score = a[other], b[other], score[other]
            windows = np.diff(np.append(begin, len(own)))
            found = []
            for k in range(windows.max()):  # the k-th window of each anchor
                at = np.flatnonzero(windows[a] > k)
                window = begin[a[at]] + k
                fits = (score[at] <= high[own[window]]) & (score[at] >= least[window])
                at, window = at[fits], window[fits]
                best = first_of_each(window, score[at], b[at], most)
                found.append((window[best], b[at[best]], score[at[best]]))
            window, b, score = (np.concatenate([f[i] for f in found]) for i in range(3))
            full = (np.bincount(window, minlength=len(own)) >= most) | (least <= low[own])
            done = full[window]
            out.append((own[window[done]], b[done], score[done]))
            own = own[~full]
    return tuple(np.concatenate([o[k] for o in out]) for k in range(3)) if out else (np.zeros(0, np.int64),) * 3


def _columns(table: pa.Table) -> dict:
    """The columns of a cell by ascending id, with the vectors as whole numbers."""
    found = {c: table.column(c).to_numpy() for c in table.column_names if c != "embedding"}
    order = np.argsort(found["vec_id"], kind="stable")
    vectors = table.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return {c: x[order] for c, x in found.items()} | {"numbers": quantised(vectors.reshape(table.num_rows, -1))[order]}


def _in_cells(anchors: DataFrame, rows: DataFrame, find: Callable, most: int, key: list[str]) -> DataFrame:
    """``find`` for every block of anchors and every block of rows: (``key`` of the anchor, row_id, row_score)."""
    total = rows.agg(F.count("*").alias("n"), F.max("size").alias("size")).first()
    fit = max(1, CELL_BYTES // (8 * max(1, total["size"] or 1)))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = max(1, math.ceil(total["n"] / fit), min(math.ceil(total["n"] / LEAST_ROWS), tasks))
    across = max(1, math.ceil(anchors.count() / fit))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("bigint"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    # Aliases tell the anchors' columns from those of the rows they were chosen from.
    anchors = anchors.select(*(F.col(c).alias(c) for c in anchors.columns)).withColumn("i", block(across)).withColumn("j", every(down))
    rows = rows.withColumn("i", every(across)).withColumn("j", block(down))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        drop = ["size", "i", "j"]
        if left.num_rows and right.num_rows:
            left, right = _columns(left.drop_columns(drop)), _columns(right.drop_columns(drop))
            a, b, score = find(left, right, most)
            found = [*(left[k][a] for k in key), right["vec_id"][b], score]
        else:
            found = [[]] * (len(key) + 2)
        return pa.table([pa.array(x, pa.int64()) for x in found], [*key, "row_id", "row_score"])

    keys = ["size", "i", "j"]
    found = anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(run, ", ".join(f"{c} bigint" for c in [*key, "row_id", "row_score"]))
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("row_score"), "row_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its best other rows of the same label.  For each of them, the result lists the best rows of
    another label that score between 80 % of the positive and as much as it; there are none if the positive scores below 0.
    A score is the inner product of floor(256 x), held at the limits of 64 bits; ties go to the smaller id.

    Rows without an id or a label, and vectors that are null or hold null or non-finite components, take no part.
    Vectors are compared with those of the same length.  Rows that share an id count as one, the smallest in order.
    """
    rows = vectors.select("vec_id", "label", "embedding", is_anchor.alias("anchor")).where(
        finite("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("embedding", "label", "anchor")).alias("row")).select("vec_id", "row.*").withColumn("size", F.size("embedding"))
    rows = stored(rows, "vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    best = stored(_in_cells(anchors, rows, positives_of, positives, ["vec_id"]), "positives")
    sought = anchors.join(best.select("vec_id", F.col("row_id").alias("positive"), F.col("row_score").alias("score")), "vec_id")
    return _in_cells(sought, rows, negatives_of, negatives, ["vec_id", "positive", "score"]).select(
        F.col("vec_id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("row_id").alias("negative_id"),
        F.col("score").alias("positive_score"), F.col("row_score").alias("negative_score"))
