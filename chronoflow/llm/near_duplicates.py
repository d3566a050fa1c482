"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is the set of its runs of five words.  Each shingle sends out a Poisson process of
arrivals, at a rate equal to its weight, and each arrival falls on a random register; a register
keeps the shingle that reached it first.  Two documents agree on a register with exactly their
probability Jaccard similarity, which for weights that depend on the shingle alone is the shared
weight over the total weight (plain Jaccard for equal weights).  Registers are banded, and texts
that share a band are compared exactly:

1. equal shingle sets become one node, so copies cost nothing further;
2. every node is compared with the first node of its buckets;
3. buckets that still hold unconnected nodes are cut into blocks, and each pair of blocks is one
   task group of bounded size that compares all its sets by one matrix product and returns only
   a spanning forest.  No pair list of a group exists anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.components import connected_components
from chronoflow.llm.storage import stored
from chronoflow.llm.text import mix, pieces, shingles, word_hashes
from chronoflow.sources.tables import read_table

BANDS = 24
ROWS = 6
BLOCK = 256
SIMILARITY = 0.8

Weigh = Callable[[np.ndarray], np.ndarray]


def equal_weights(shingle: np.ndarray) -> np.ndarray:
    return np.ones(len(shingle))


def distinct_by_text(values: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and where each text's begin."""
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.argsort(values)
    order = order[np.argsort(text[order], kind="stable")]
    values, text = values[order], text[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    return values[keep], np.searchsorted(text[keep], np.arange(len(begin)))


def signatures(sets: np.ndarray, begin: np.ndarray, registers: int, weigh: Weigh = equal_weights) -> np.ndarray:
    """ProbMinHash signatures, one row per text; texts without shingles keep zeros.

    Arrivals are made in waves, one per shingle and wave.  A shingle stops as soon as its next
    arrival comes after the last register of its text was reached.
    """
    texts = len(begin) - 1
    owner = np.repeat(np.arange(texts), np.diff(begin))
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    state, rate, shingle = sets.copy(), 1 / weigh(sets), sets
    time = np.zeros(len(sets))
    while len(shingle):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0 ** -52) * rate
        at = owner * registers + (mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = time == first[at]
        winner[at[won]] = shingle[won]
        last = first.reshape(texts, registers).max(axis=1)
        on = time < last[owner]
        state, rate, shingle, time, owner = state[on], rate[on], shingle[on], time[on], owner[on]
    return winner.reshape(texts, registers)


def _node(shingle_set: np.ndarray) -> bytes | None:
    """What identifies a set of shingles; null for an empty one."""
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest() if len(shingle_set) else None


def _sketch(bands: int, rows: int, weigh: Weigh):
    def run(batches):
        for piece in pieces(batches, "text"):
            sets, begin = distinct_by_text(*shingles(*word_hashes(piece.column("text"))[:2]))
            signed = signatures(sets, begin, bands * rows, weigh).reshape(-1, bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), signed.shape[:2])
            for k in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signed[:, :, k])
            nodes = [_node(sets[a:b]) for a, b in zip(begin, begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(nodes, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(0, signed.shape[0] * bands + 1, bands, dtype=np.int32),
                                          pa.array(keys.reshape(-1).view(np.int64)))], ["doc_id", "node", "keys"])
    return run


def _shingle_sets(batches):
    """The shingle set of each node; rows whose text is another node's, as a doc_id may repeat, are left out."""
    for piece in pieces(batches, "text"):
        sets, begin = distinct_by_text(*shingles(*word_hashes(piece.column("text"))[:2]))
        found = [(node, sets[a:b].tobytes()) for node, a, b in zip(piece.column("node").to_pylist(), begin, begin[1:]) if node == _node(sets[a:b])]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.binary()) for k in (0, 1)], ["node", "shingles"])


def links_between(sets: list[np.ndarray], similarity: float, weigh: Weigh = equal_weights) -> np.ndarray:
    """All pairs of sets (i < j) with at least this similarity, by a matrix product over shared shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    total = np.bincount(owner, weigh(values)[column], len(sets))
    shared = times > 1
    place = np.cumsum(shared) - 1
    common = np.zeros((len(sets), len(sets)))
    root = np.sqrt(weigh(values[shared]))
    used = shared[column]
    owner, column = owner[used], place[column[used]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, len(root), 8192):
        a, b = np.searchsorted(column, [start, start + 8192])
        part = np.zeros((len(sets), min(8192, len(root) - start)), np.float32)
        part[owner[a:b], column[a:b] - start] = root[column[a:b]]
        common += part @ part.T
    return np.argwhere(np.triu(common >= similarity * (total[:, None] + total - common) - 1e-4, 1))


def forest(pairs: np.ndarray, nodes: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs."""
    parent, kept = list(range(nodes)), []

    def root(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for a, b in pairs.tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


EDGE = pa.schema([("a", pa.binary()), ("b", pa.binary())])


def _compare(similarity: float, weigh: Weigh):
    def run(batches):
        lead, other = None, None
        for batch in batches:
            edges = []
            for node, leader, x, y in zip(*(batch.column(c) for c in ("node", "leader", "shingles", "leader_shingles"))):
                if leader.as_py() != lead:
                    lead, other = leader.as_py(), np.frombuffer(y.as_buffer(), np.uint64)
                    weight = weigh(other).sum()
                own = np.frombuffer(x.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(other, own), len(other) - 1)
                common = weigh(own[other[at] == own]).sum()
                if common >= similarity * (weigh(own).sum() + weight - common) - 1e-9:
                    edges.append((node.as_py(), lead))
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.binary()) for k in (0, 1)], schema=EDGE)
    return run


def _cell(similarity: float, weigh: Weigh):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        kept = forest(links_between(sets, similarity, weigh), len(sets)) if len(sets) > 1 else []
        return pa.Table.from_arrays([pa.array([nodes[e[k]] for e in kept], pa.binary()) for k in (0, 1)], schema=EDGE)
    return run


def open_cells(labelled: DataFrame) -> DataFrame:
    """Which texts of a bucket still have to be compared: (key, node, i, j), one cell per key, i and j.

    ``labelled`` is (key, node, root); texts with the same root are known to be connected.  So the texts of a bucket's most
    common root meet only those of its other roots, in blocks of about ``BLOCK`` texts.  Buckets with the same texts are taken once.
    """
    roots = labelled.groupBy("key", "root").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("mark"))
    buckets = roots.groupBy("key").agg(F.sum("n").alias("size"), F.sum("mark").alias("mark"), F.count("*").alias("roots"),
                                       F.max(F.struct("n", "root")).alias("main")).where("roots > 1")
    buckets = buckets.groupBy("size", "mark").agg(F.min(F.struct("key", "main")).alias("one")).select(
        "one.key", F.col("one.main.root").alias("main"), F.ceil((F.col("size") - F.col("one.main.n")) / BLOCK).alias("others"),
        F.ceil(F.col("one.main.n") / BLOCK).alias("mains"))
    common = F.col("root") == F.col("main")
    dealt = labelled.join(buckets, "key").select(
        "key", "node", F.when(common, F.col("others") + F.pmod(F.xxhash64("node"), "mains")).otherwise(F.pmod(F.xxhash64("node"), "others")).alias("block"),
        F.when(common, F.col("others")).otherwise(F.col("others") + F.col("mains")).alias("met"))
    met = dealt.select("key", "node", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("met") - 1)).alias("other"))
    return met.select("key", "node", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS,
                           weigh: Weigh = equal_weights) -> DataFrame:
    """The class of every document: (doc_id, class_id, class_size), one row per row of ``docs``.

    Documents with a similarity of at least ``similarity`` are linked, and linked documents share a
    class, named after its smallest doc_id.  ``weigh`` gives the positive weight of each shingle hash.
    Texts that are null or have no word are alone in a class, as are texts with no partner.  Rows that
    repeat a doc_id are compared like any others.  Only doc_id and text are read; other columns may
    have any name.
    """
    sketch = stored(docs.select("doc_id", "text").mapInArrow(
        _sketch(bands, rows, weigh), f"{docs.select('doc_id').schema.simpleString()[7:-1].replace(':', ' ')}, node binary, keys array<bigint>"), "sketch")
    worded = sketch.where("node IS NOT NULL")
    nodes = worded.groupBy("node").agg(F.first("keys").alias("keys"), F.min("doc_id").alias("doc_id"))
    entries = nodes.select("node", F.explode("keys").alias("key"))
    leaders = entries.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members = stored(entries.join(leaders.select("key", "leader"), "key"), "members")

    # The texts that share a bucket, as sorted shingle sets.
    wanted = members.select("node").distinct().join(nodes.select("node", "doc_id"), "node")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id").select("node", "text")
    sets = stored(texts.mapInArrow(_shingle_sets, "node binary, shingles binary"), "sets")

    stars = members.where("leader < node").groupBy("node").agg(F.min("leader").alias("leader"))
    pairs = stars.join(sets, "node").join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("leader_shingles")), "leader")
    edges = stored(pairs.mapInArrow(_compare(similarity, weigh), "a binary, b binary"), "edges")

    # Nodes linked to the same leader, or to its leader, are known to be connected.
    up = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    jump = up.join(up.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    labelled = members.select("key", "node").join(jump, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    more = open_cells(labelled).join(sets, "node").groupBy("key", "i", "j").applyInArrow(_cell(similarity, weigh), "a binary, b binary")

    roots = connected_components(edges.union(more))
    named = sketch.select("doc_id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = stored(named.select("doc_id", "root"), "roots")
    classes = named.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(classes, "root", "left").select(
        "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("bigint").alias("class_size"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))
