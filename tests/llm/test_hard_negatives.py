"""Hard negatives against a comparison of all pairs.  All vectors here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoflow.llm import hard_negatives
from tests.conftest import data_root

SCHEMA = "vec_id bigint, embedding array<float>, label int, score double, size int"


def expected(rows, every):
    """Result rows from (vec_id, embedding, label), all usable and with ids of their own."""
    rows = sorted(rows, key=lambda r: r[0])
    numbers = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 256).astype(np.int64)
    out = []
    for i, (anchor, _, label) in enumerate(rows):
        if anchor % every:
            continue
        scores = (numbers @ numbers[i]).tolist()
        order = sorted((j for j in range(len(rows)) if j != i), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if rows[j][2] == label][:5]:
            fits = [j for j in order if rows[j][2] != label and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            out += [(anchor, rows[p][0], k + 1, rows[j][0], scores[p], scores[j]) for k, j in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("kind", ["loose", "clusters", "copies", "few", "sparse", "negative"])
def test_lists_equal_those_of_all_pairs(spark, kind):
    rng = np.random.default_rng(6)
    n, width = (30 if kind == "few" else 3000), 24
    vectors = rng.normal(size=(n, width))
    if kind == "clusters":
        vectors = vectors[rng.integers(0, 20, n)] + 0.1 * vectors
    elif kind == "copies":
        vectors = np.round(vectors[rng.integers(0, 12, n)], 1)
    elif kind == "sparse":
        vectors *= rng.random((n, width)) < 0.1
    elif kind == "negative":
        vectors = np.where(np.arange(n)[:, None] % 50 == 0, -1, 1) * (np.abs(vectors) + 0.1)
    rows = [(int(i), v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(-1, None, 1), (-50, [None] * width, 1), (-100, [float("nan")] * width, 1), (-150, [1.0] * width, None), (10 ** 6, [1.0], 1), (None, [1.0] * width, 1)]
    frame = spark.createDataFrame([(*r, 0.0, 0) for r in rows + odd], SCHEMA).repartition(4)
    assert sorted(map(tuple, hard_negatives.hard_negatives(frame, F.col("vec_id") % 50 == 0).collect())) == expected(rows, 50)


def test_whole_table(spark):
    frame = spark.read.parquet(data_root("sf0.01") + "/embeddings.parquet")
    rows = [tuple(r) for r in frame.select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, hard_negatives.hard_negatives(frame, F.col("vec_id") % 100 == 0).collect())) == expected(rows, 100)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1, 0.0, 0), (1, [1.0], 1, 0.0, 0), (2, [], 1, 0.0, 0), (3, [3e38], 2, 0.0, 0)], SCHEMA)
    assert hard_negatives.hard_negatives(alone, F.lit(True)).count() == 0


def test_threshold_join_omits_and_finds():
    """The bounds drop most pairs of long-tailed vectors, and no pair above its threshold."""
    rng = np.random.default_rng(2)
    weight = 0.8 ** np.arange(64) * 1000
    queries, candidates = (np.rint(rng.normal(size=(n, 64)) * weight) for n in (20, 3000))
    exact = queries @ candidates.T
    for share in (0.01, 0.5, 1):
        thresholds = np.quantile(exact, 1 - share, axis=1)
        a, b, score = hard_negatives.threshold_join(queries, candidates, thresholds)
        row, column = np.nonzero(exact >= thresholds[:, None])
        assert sorted(zip(a.tolist(), b.tolist(), score.tolist())) == list(zip(row.tolist(), column.tolist(), exact[row, column].tolist()))
