"""Exact Jaccard join of documents as sets of word runs, with skipping by set relations.

Two sets of n and m shingles that are similar enough share one of their rarest shingles, so every set is
posted under those only.  Relations between the sets then save most of the work:

* Equal sets are one node.
* A set that is similar to a central one joins its family.  Whatever the family's leader is known to share
  with another leader bounds what their members can share: ``|S & T| <= |R & Q| + |S - R| + |T - Q|``.
  Only families that this bound leaves open are opened.
* The posting lists are cut into blocks of one family and size, with the range of positions that the shingle
  has in them.  Blocks whose positions are too far apart for the required overlap skip each other as a whole.
* Within an open family, the answer of the first member is computed in full, and those of the others
  follow from the few shingles in which they differ from it.

The order "rarest first" comes from a table of fixed size that counts all shingles of all documents.  Any
order gives the same links; a good one keeps passages that many documents share out of the lists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.components import connected_components
from chronoflow.llm.near_duplicates import distinct_by_text, forest
from chronoflow.llm.storage import stored
from chronoflow.llm.text import pieces, shingles, word_hashes
from chronoflow.sources.tables import read_table

#: Counters of the frequency table, and in how many parts tasks hand them on.
COUNTERS, PARTS = 1 << 20, 64
#: Rounds in which sets join families; sets that find none lead one of their own.
ROUNDS = 2
#: Most sets of each family that one comparison of two open families holds.
BLOCK = 256
#: So many blocks of one shingle's list meet all the others of that list in one group.
CROWD = 64
#: Up to so many rows of ids are sent to all executors; more are joined by a shuffle.
MOST_SENT = 500_000
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BYTES = np.array([b not in b" \t\n\v\f\r" for b in range(256)])

Sets = tuple[np.ndarray, np.ndarray]


def shingle_sets(texts: pa.Array) -> Sets:
    """The distinct five-word runs of each text in ascending order of their hashes, and where each text's begin.

    A-Z are lower-cased.  A text of one to four words has one run; a text that is null or has no word has none.
    """
    return distinct_by_text(*shingles(*word_hashes(texts, pc.ascii_lower, WORD_BYTES)[:2]))


def prefix_length(size: np.ndarray) -> np.ndarray:
    """So many of its rarest shingles suffice to meet every set that is similar to one of ``size`` shingles."""
    return np.where(size > 0, size - -(-4 * size // 5) + 1, 0)


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for piece in pieces(batches, "text"):
        total += np.bincount((shingle_sets(piece.column("text"))[0] % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([x.tobytes() for x in total.reshape(PARTS, -1)])], ["part", "counts"])


def _total(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
            total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """For each counter, the number of binary digits of how often its shingles occur in all documents."""
    kind = "part int, counts binary"
    rows = docs.select("text").mapInArrow(_counts, kind).repartition("part").mapInArrow(_total, kind).collect()
    total = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows)]) if rows else np.zeros(COUNTERS, np.int64)
    return np.frexp(total.astype(np.float64))[1].astype(np.uint8)


def _sketch(levels):
    def run(batches):
        for piece in pieces(batches, "text"):
            sets, begin = shingle_sets(piece.column("text"))
            size = np.diff(begin)
            owner = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((levels.value[(sets % np.uint64(COUNTERS)).astype(np.int64)], owner))  # hashes ascend already
            length = prefix_length(size)
            rare = sets[order[np.arange(len(sets)) - begin[owner] < length[owner]]]
            same = [hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(begin, begin[1:])]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(size, pa.int64()), pa.array(same, pa.binary()),
                 pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(length)]).astype(np.int32), pa.array(rare.view(np.int64)))],
                ["doc_id", "size", "same", "rare"])
    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of postings sorted by token, those whose token has more than one."""
    last, met = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        token = batch.column("token").to_numpy()
        equal = token[1:] == token[:-1]
        keep = np.concatenate([[met], equal]) | np.concatenate([equal, [False]])
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1]))
        last, met = batch.slice(batch.num_rows - 1), bool(keep[-1])
    if met:
        yield last


def _sets_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each wanted node; rows whose text is another node's, as a doc_id may repeat, are left out."""
    for piece in pieces(batches, "text"):
        sets, begin = shingle_sets(piece.column("text"))
        found = [(node, sets[a:b].tobytes()) for node, same, a, b in zip(piece.column("node").to_pylist(), piece.column("same").to_pylist(), begin, begin[1:])
                 if hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest() == same]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())], ["node", "shingles"])


def _common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles the two sets of each row share."""
    for batch in batches:
        found = []
        for x, y in zip(batch.column("shingles"), batch.column("other_shingles")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            found.append(int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()))
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("other"), pa.array(found, pa.int64())], ["node", "other", "common"])


def derived_overlaps(similar: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many elements each of ``similar`` shares with each of ``others``.

    Only the first set's overlap is counted in full.  Another set gains what it has beyond the first and loses
    what it lacks of it.  All sets are sorted.
    """
    first = similar[0]
    gained = [np.setdiff1d(s, first, True) for s in similar]
    lost = [np.setdiff1d(first, s, True) for s in similar]
    element = np.concatenate(gained + lost)
    change = np.repeat([1.0, -1.0], [sum(map(len, gained)), sum(map(len, lost))])
    owner = np.tile(np.arange(len(similar)), 2).repeat([len(x) for x in gained + lost])
    within = lambda x, y: y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x
    return np.stack([within(first, o).sum() + np.bincount(owner, change * within(element, o), len(similar)) for o in others], 1).astype(np.int64)


def _open(table: pa.Table) -> pa.Table:
    """Links between sets of one family and others: enough of them to connect whatever is linked."""
    nodes = np.array(table.column("node").to_pylist(), np.int64)
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
    left = np.array(table.column("left").to_pylist(), bool)
    a, b = np.flatnonzero(left), np.flatnonzero(~left)
    kept = []
    if len(a) and len(b):
        common = derived_overlaps([sets[i] for i in a], [sets[i] for i in b])
        size = np.array([len(s) for s in sets])
        row, column = np.nonzero(9 * common >= 4 * (size[a][:, None] + size[b]))
        kept = forest(np.stack([a[row], b[column]], 1), len(nodes))
    return pa.table({"a": pa.array([nodes[x] for x, _ in kept], pa.int64()), "b": pa.array([nodes[y] for _, y in kept], pa.int64())})


class _Texts:
    """The shingle sets of chosen nodes, made anew from their documents."""

    def __init__(self, docs: DataFrame, nodes: DataFrame):
        self.docs, self.nodes = docs.select("doc_id", "text"), nodes.select("node", "same", "doc_id")

    def sets(self, wanted: DataFrame) -> DataFrame:
        ids = stored(self.nodes.join(wanted.distinct(), "node", "left_semi"), "wanted")
        side = F.broadcast(ids) if ids.count() <= MOST_SENT else ids
        return stored(self.docs.join(side, "doc_id").mapInArrow(_sets_of, "node bigint, shingles binary"), "sets")

    def common(self, pairs: DataFrame) -> DataFrame:
        """(node, other, common) for each pair of ``pairs`` (node, other)."""
        pairs = stored(pairs, "pairs")
        sets = self.sets(pairs.select("node").union(pairs.select("other")))
        both = pairs.join(sets, "node").join(sets.select(F.col("node").alias("other"), F.col("shingles").alias("other_shingles")), "other")
        return stored(both.select("node", "other", "shingles", "other_shingles").mapInArrow(_common, "node bigint, other bigint, common bigint"), "common")


def _families(lists: DataFrame, sizes: DataFrame, texts: _Texts) -> DataFrame:
    """(node, leader, common): the sets that are similar to a leader, and how many shingles they share with it.

    In each round the free set with the most shared shingles leads each list, and every free set is compared with
    the leader that it meets in the most lists, if those are at least a quarter of its lists.  Leaders don't join others.
    """
    degree = lists.groupBy("node").agg(F.count("*").alias("degree")).join(sizes, "node").withColumn("posted", F.expr("size - ceil(4 * size / 5) + 1"))
    lists = stored(lists.select("token", "node").join(degree.drop("size"), "node"), "degrees")
    found = None
    for _ in range(ROUNDS):
        free = lists if found is None else lists.join(found, "node", "left_anti")
        lead = free.groupBy("token").agg(F.max(F.struct("degree", "node")).getField("node").alias("other"), F.count("*").alias("n")).where("n > 1")
        votes = free.join(lead, "token").where("node <> other").groupBy("node", "posted", "other").agg(F.count("*").alias("votes"))
        if found is not None:
            votes = votes.join(found.select(F.col("leader").alias("node")), "node", "left_anti")
        best = votes.groupBy("node", "posted").agg(F.max(F.struct("votes", "other")).alias("best")).where("4 * best.votes >= posted")
        pairs = texts.common(best.select("node", F.col("best.other").alias("other")))
        pairs = pairs.join(sizes, "node").join(sizes.select(F.col("node").alias("other"), F.col("size").alias("other_size")), "other")
        pairs = pairs.where("9 * common >= 4 * (size + other_size)").select("node", F.col("other").alias("leader"), "common")
        pairs = pairs.join(pairs.select(F.col("node").alias("leader")), "leader", "left_anti").select("node", "leader", "common")
        found = stored(pairs if found is None else found.union(pairs), "families")
    return found


def meetings(blocks: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Each two of ``blocks`` with the same token and leader < leader_; the second one's columns end in ``_``.

    The pairs of a token grow with the square of its blocks.  So the blocks of a frequent token are dealt into parts of
    about ``crowd``, and each part meets all blocks of the token in a group of its own, which any task can take.
    """
    crowded = stored(blocks.groupBy("token").agg(F.ceil(F.count("*") / crowd).alias("parts")).where("parts > 1"), "crowded")
    dealt = blocks.join(F.broadcast(crowded) if crowded.count() <= MOST_SENT else crowded, "token", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = dealt.withColumn("part", F.pmod(F.xxhash64("leader", "size"), "parts")).drop("parts")
    right = dealt.select("token", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), *(F.col(c).alias(f"{c}_") for c in blocks.columns if c != "token"))
    return left.join(right, ["token", "part"]).where("leader < leader_").drop("part")


def _links(lists: DataFrame, sizes: DataFrame, texts: _Texts) -> DataFrame:
    """Links (a, b) that connect whatever similar sets connect."""
    families = _families(lists, sizes, texts)
    members = stored(sizes.join(lists.select("node").distinct(), "node", "left_semi").join(families, "node", "left").select(
        "node", F.coalesce("leader", "node").alias("leader"), "size", F.coalesce(F.col("size") - F.col("common"), F.lit(0)).alias("extra")), "members")
    leaders = members.groupBy("leader").agg(F.max("extra").alias("extra"), F.min("size").alias("least"),
                                            F.max(F.when(F.col("node") == F.col("leader"), F.col("size"))).alias("size"),
                                            F.count("*").alias("members"))

    blocks = lists.select("token", "node", "position").join(members, "node").join(leaders.select("leader", (F.col("members") == 1).alias("alone")), "leader")
    blocks = stored(blocks.groupBy("token", "leader", "size", "alone").agg(
        F.min("position").alias("first"), F.max("position").alias("last"), F.max(F.col("node") == F.col("leader")).alias("own")), "blocks")
    fits = F.expr("5 * size >= 4 * size_ AND 5 * size_ >= 4 * size"
                  " AND 9 * least(size - greatest(first - last_, 0), size_ - greatest(first_ - last, 0)) >= 4 * (size + size_)")
    # What the leaders of larger families share counts even where their own sets don't fit.
    both = F.expr("own AND own_")
    near = meetings(blocks).where(fits | both & ~F.expr("alone AND alone_"))
    near = near.groupBy("leader", "leader_").agg(F.count_if(both).alias("met"), F.max(fits).alias("fits")).where("fits").drop("fits")
    near = near.join(leaders, "leader").join(leaders.select(*(F.col(c).alias(f"{c}_") for c in leaders.columns)), "leader_")
    # Beyond the shingles under which both leaders are posted, they share at most what one of them is not posted under.
    rest = lambda size: F.ceil(4 * F.col(size) / 5) - 1
    reach = lambda common: 9 * (common + F.col("extra") + F.col("extra_")) >= 4 * (F.col("least") + F.col("least_"))
    near = stored(near.where(reach(F.col("met") + F.greatest(rest("size"), rest("size_")))), "near")

    common = texts.common(near.select(F.col("leader").alias("node"), F.col("leader_").alias("other")))
    near = stored(near.join(common.select(F.col("node").alias("leader"), F.col("other").alias("leader_"), "common"), ["leader", "leader_"]), "near")
    linked = F.expr("9 * common >= 4 * (size + size_)")
    links = families.select(F.col("node").alias("a"), F.col("leader").alias("b")).union(near.where(linked).select("leader", "leader_"))

    # Families whose leaders are not linked, but whose members may be: they have shingles of their own, or are smaller parts
    # of their leaders.  The larger family is host to the members of all the others.
    open_ = near.where(~linked & reach(F.col("common")))
    turned = lambda own, other: [F.col(f"leader{own}").alias("host"), F.col(f"leader{other}").alias("leader"), "common",
                                 F.expr(f"9 * extra{own} - 4 * least{own}").alias("host_room"), F.expr(f"9 * (common + extra{other}) - 4 * least{other}").alias("room")]
    visits = stored(open_.where("members >= members_").select(turned("", "_")).union(open_.where("members < members_").select(turned("_", ""))), "visits")
    room = visits.groupBy(F.col("host").alias("leader")).agg(F.max("room").alias("room"))
    hosts = members.join(room, "leader").where("9 * extra + room >= 4 * size").select("leader", "node", F.lit(True).alias("left"))
    guests = members.join(visits, "leader").where("9 * (common + extra) + host_room >= 4 * size").select("host", "node", F.lit(False)).distinct()
    sides = stored(hosts.union(guests), "sides")
    blocks = sides.groupBy("leader").agg(F.ceil(F.count_if("left") / BLOCK).alias("n"), F.ceil(F.count_if(~F.col("left")) / BLOCK).alias("n_")).where("n > 0 AND n_ > 0")
    own, across = (F.when(F.col("left"), F.col(a)).otherwise(F.col(b)) for a, b in (("n", "n_"), ("n_", "n")))
    cells = sides.join(blocks, "leader").withColumn("block", F.pmod(F.xxhash64("node"), own)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), across - 1)))
    cells = cells.select("leader", "node", "left", F.when(F.col("left"), F.col("block")).otherwise(F.col("other")).alias("i"),
                         F.when(F.col("left"), F.col("other")).otherwise(F.col("block")).alias("j"))
    found = cells.join(texts.sets(sides.select("node")), "node").groupBy("leader", "i", "j").applyInArrow(_open, "a bigint, b bigint")
    return links.union(found)


def similar_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs``.

    Documents are linked if their sets of five-word runs have a Jaccard similarity of at least 0.8, and
    ``component_id`` is the smallest doc_id that links lead to.  Words are separated by ASCII white space, and
    A-Z are lower-cased.  A text of one to four words is one run.  A text that is null or has no word has the empty set
    and is linked with nothing, like rows without a doc_id.  Rows that repeat a doc_id are compared like any
    others.  Only doc_id and text are read.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    levels = spark.sparkContext.broadcast(frequency_levels(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketch = stored(docs.mapInArrow(_sketch(levels), f"doc_id {kind}, size bigint, same binary, rare array<bigint>"), "sketch")
    nodes = sketch.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("rare").alias("rare")).withColumn("node", F.monotonically_increasing_id())
    nodes = stored(nodes, "nodes")
    postings = nodes.select("node", F.posexplode("rare").alias("position", "token")).repartition("token").sortWithinPartitions("token")
    lists = stored(postings.mapInArrow(_shared, "node bigint, position int, token bigint"), "lists")

    roots = connected_components(_links(lists, nodes.select("node", "size"), _Texts(docs, nodes)))
    named = nodes.select("node", "same", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = stored(named, "roots")
    first = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = named.join(first, "root").select("same", "component_id")
    alone = F.col("same").isNull() | F.col("doc_id").isNull()
    return sketch.select("doc_id", "size", "same").join(classes, "same", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """The links among all documents, as components."""
    return similar_sets(read_table(spark, root, "documents"))
