"""The exact set join against a comparison of all pairs.  All texts here are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from chronoflow.llm import set_join
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def runs(text):
    found = WORD.findall((text or "").translate(LOWER))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def expected(docs):
    """{doc_id: (n_shingles, component_id)} from all pairs; docs are (doc_id, text)."""
    sets = [runs(t) for _, t in docs]
    parent = list(range(len(docs)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return {doc_id: (len(sets[i]), least[root(i)]) for i, (doc_id, _) in enumerate(docs)}


def found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def edited(rng, words, n):
    """The words with ``n`` of them replaced, dropped or doubled."""
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + 1] = rng.choice([["new%d" % rng.randrange(10 ** 6)], [], [words[at]] * 2])
    return words


def test_components_equal_those_of_all_pairs(spark):
    """Families with few and many edits, chains, shared passages and short texts; similarities lie around the threshold."""
    rng = random.Random(4)
    word = lambda: "w%d" % rng.randrange(4000)
    passage = [word() for _ in range(60)]
    texts = []
    for family in range(12):
        base = [word() for _ in range(rng.choice([8, 30, 120, 300]))]
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 30 + family % 3)) for _ in range(25)]
        last = base
        for _ in range(10):  # a chain, whose ends have little in common
            last = edited(rng, last, 1 + len(base) // 60)
            texts.append(last)
    texts += [[word() for _ in range(rng.randrange(5, 40))] + passage for _ in range(60)]
    texts += [[word() for _ in range(rng.randrange(8))] for _ in range(40)]
    rng.shuffle(texts)
    docs = [(i, " ".join(t)) for i, t in enumerate(texts)]
    want = expected(docs)
    assert len({c for _, c in want.values()}) < len(docs) - 100
    assert found(set_join.similar_sets(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3))) == want


def test_components_do_not_depend_on_families(spark, monkeypatch):
    """Without rounds every set leads its own family, so that the lists alone have to find all links."""
    rng = random.Random(5)
    base = ["w%d" % rng.randrange(999) for _ in range(90)]
    docs = [(i, " ".join(edited(rng, base, rng.randrange(9)))) for i in range(80)]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    want = expected(docs)
    assert found(set_join.similar_sets(frame)) == want
    monkeypatch.setattr(set_join, "ROUNDS", 1)
    monkeypatch.setattr(set_join, "BLOCK", 7)
    assert found(set_join.similar_sets(frame)) == want


def test_odd_rows(spark):
    long = " ".join(f"x{i}" for i in range(60_000))
    docs = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one\vTWO"), (6, "one two three"), (7, "Étude one two three four"),
            (8, "étude one two three four"), (9, "a b c d e f"), (10, long), (11, long + " end"), (12, "")]
    rows = spark.createDataFrame([(i, t, i, "x") for i, t in docs], "doc_id bigint, text string, size long, token string")
    result = set_join.similar_sets(rows)
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert found(result) == expected(docs)
    assert set_join.similar_sets(rows.limit(0)).count() == 0
    repeated = spark.createDataFrame([(1, "a b c d e f"), (1, "q r s t u v"), (2, "q r s t u v"), (None, "q r s t u v"), (3, "a b c d e f")], "doc_id bigint, text string")
    assert sorted(map(tuple, set_join.similar_sets(repeated).collect()), key=str) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (None, 2, None)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, scale):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(data_root(scale) + "/documents.parquet").select("doc_id", "text").collect()]
    assert found(set_join.document_components(spark, data_root(scale))) == expected(docs)


def test_derived_overlaps_are_exact():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 300, 200).astype(np.uint64)) for _ in range(9)]
    want = [[len(np.intersect1d(a, b)) for b in sets[5:]] for a in sets[:5]]
    assert set_join.derived_overlaps(sets[:5], sets[5:]).tolist() == want


def test_parts_of_a_leader_reach_sets_that_it_does_not(spark):
    """A text that is part of its family's leader adds nothing to it, but can be similar to a shorter text that the leader isn't."""
    docs = []
    for length in range(60, 160, 5):
        words = [f"{length}x{i}" for i in range(length + 4)]
        for percent in (100, 80, 64, 52):
            docs.append((len(docs), " ".join(words[:4 - -length * percent // 100])))
    want = expected(docs)
    assert found(set_join.similar_sets(spark.createDataFrame(docs, "doc_id bigint, text string"))) == want


def test_blocks_of_a_frequent_shingle_meet_in_parts(spark):
    """Made-up blocks: token 1 is in 40 of them, token 2 in three, token 3 in one, and one leader has blocks of two sizes."""
    rows = [(1, i // 2, i % 2) for i in range(40)] + [(2, 5, 0), (2, 6, 0), (2, 7, 0), (3, 9, 0)]
    blocks = spark.createDataFrame(rows, "token bigint, leader bigint, size bigint")
    want = sorted((t, a, m, b, n) for t, a, m in rows for u, b, n in rows if t == u and a < b)
    for crowd in (1, 8, 100):
        met = set_join.meetings(blocks, crowd)
        assert sorted(map(tuple, met.select("token", "leader", "size", "leader_", "size_").collect())) == want
    # No group of the join holds all pairs of the frequent token.
    plan = set_join.meetings(blocks, 8)._jdf.queryExecution().optimizedPlan().toString()
    assert "part" in next(line for line in plan.splitlines() if "Join Inner" in line)
