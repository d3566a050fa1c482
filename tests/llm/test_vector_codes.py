"""Product codes against a plain run of Lloyd's algorithm.  All vectors here are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from chronoflow.llm import vector_codes
from tests.conftest import data_root

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string"


def expected(rows):
    """Rows of the whole job from (vec_id, embedding, label), all usable and of one length divisible by 4."""
    rows = sorted(rows, key=lambda r: (r[0], tuple(r[1])))
    numbers = np.floor(np.array([r[1] for r in rows], np.float32).astype(np.float64) * 1024).astype(np.int64)
    width = numbers.shape[1] // 4
    codes, error, components = [], np.zeros(len(rows), np.int64), []
    for part in (numbers[:, k * width:(k + 1) * width] for k in range(4)):
        book = part[:256].copy()
        nearest = lambda: ((part[:, None] - book) ** 2).sum(2)
        for _ in range(4):
            code = nearest().argmin(1)
            for e in set(code.tolist()):
                book[e] = part[code == e].sum(0) // (code == e).sum()
        codes.append(nearest().argmin(1))
        error += nearest().min(1)
        components += book.reshape(-1).tolist()
    by_label = defaultdict(int)
    for r, e in zip(rows, error.tolist()):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    return sorted((r[0], "".join("%02x" % c[i] for c in codes), int(error[i]), by_label[r[2]], digest) for i, r in enumerate(rows))


def clusters(rng, n, width, spread):
    centres = rng.normal(size=(40, width))
    return (centres[rng.integers(0, 40, n)] + spread * rng.normal(size=(n, width))).astype(np.float32)


@pytest.mark.parametrize("spread", [0, 0.01, 1])
def test_cover_trees_assign_like_all_comparisons(spread):
    """Copies, tight clusters and loose points; tight clusters are assigned without looking at each point."""
    rng = np.random.default_rng(3)
    points = vector_codes.whole_numbers(clusters(rng, 2000, 8, spread))
    order, nodes = vector_codes.cover_tree(points)
    assert sorted(order.tolist()) == list(range(2000))
    for start, end, child, children, radius in nodes.tolist():
        inside = points[order[start:end]].astype(float)
        assert np.sqrt(((inside - inside[0]) ** 2).sum(1)).max() == radius
        parts = nodes[child:child + children]
        assert not children or (parts["start"][0] == start and parts["end"][-1] == end and (parts["start"][1:] == parts["end"][:-1]).all())
    entries = vector_codes.whole_numbers(clusters(rng, 50, 8, 1))
    entries[7] = entries[3]  # a tie: the smaller index wins
    code, _, single = vector_codes.assigned(points[order], nodes, entries)
    assert (code == ((points[order].astype(np.int64)[:, None] - entries) ** 2).sum(2).argmin(1)).all()
    assert len(single) < 500 or spread == 1


@pytest.mark.parametrize("n, spread", [(900, 0.02), (900, 1), (100, 1)])
def test_codes_equal_plain_rounds(spark, n, spread):
    rng = np.random.default_rng(n)
    rows = [(int(i), v.tolist(), [None, 1, 2][i % 3], "x") for i, v in enumerate(clusters(rng, n, 12, spread))]
    rows += [(-1, None, 1, "x"), (-2, [1.0, None] * 6, 1, "x"), (-3, [float("nan")] * 12, 1, "x"), (-4, [float("-inf")] * 12, 1, "x")]
    root = f"{spark.conf.get('spark.checkpoint.dir')}/codes-{n}-{spread}"
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{root}/embeddings.parquet")
    assert sorted(map(tuple, vector_codes.vector_codes(spark, root).collect())) == expected(rows[:n])


def test_whole_table(spark):
    root = data_root("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, vector_codes.vector_codes(spark, root).collect())) == expected(rows)


def test_odd_vectors(spark):
    """Huge components are held at a limit, other lengths and empty vectors are left out, widths need not divide evenly."""
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], 1, ""), (1, [1.0, 2.0, 3.0, 4.0, 5.0], 1, ""), (2, [1.0], 1, ""), (0, [], 1, ""), (3, [3e38, -3e38, 0.0, 0.0, 0.0], None, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    codes, books = vector_codes.compressed(frame, rounds=2)
    assert sorted(map(tuple, codes.collect())) == [(1, "00000000", 0), (1, "00000000", 0), (3, "02020202", 0)]
    assert [b.shape for b in books] == [(3, 2), (3, 1), (3, 1), (3, 1)]
    assert vector_codes.compressed(frame.limit(0))[0].count() == 0
