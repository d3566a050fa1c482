"""Compressing vectors to one byte per part: product codebooks by Lloyd's algorithm on cover trees.

Vectors become whole numbers and are cut into parts.  Each block of vectors gets a cover tree per part, once:
a node is a point with all points within its radius, its children have smaller radii, and the points of a
node lie side by side, so that cumulative sums give the sum of any node.  A round of Lloyd's algorithm walks
down the trees.  If the entry nearest to a node's point is nearer than the next one by more than twice the
radius, the triangle inequality gives the whole node to it.  Only nodes in doubt are entered, and single
points are compared exactly.

Tasks add up what their trees give to each entry, so only codebooks pass through the session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.storage import stored
from chronoflow.llm.vector_grid import finite
from chronoflow.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Most vectors of a block, and most bytes that they take as whole numbers.
BLOCK, BLOCK_BYTES = 2048, 1 << 24
#: Children have at most this share of their parent's radius; nodes of so few points have no children.
SHRINK, LEAF = 1 / 1.3, 16

NODE = np.dtype([("start", "i4"), ("end", "i4"), ("child", "i4"), ("children", "i4"), ("radius", "f8")])


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(1024 x) of every component, held where squared distances of whole vectors still fit 64 bits."""
    most = 2.0 ** 30 / max(1, vectors.shape[1]) ** 0.5
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -most, most).astype(np.int32)


def cut(width: int, parts: int) -> list[slice]:
    """Consecutive parts of equal width; if that is impossible, the first ones are longer by one."""
    ends = np.cumsum([0, *(len(x) for x in np.array_split(np.arange(width), parts))]).tolist()
    return [slice(a, b) for a, b in zip(ends, ends[1:])]


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors."""
    most = float(np.abs(points).max(initial=0)) + float(np.abs(entries).max(initial=0))
    if most * most * points.shape[1] < 2.0 ** 53:
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return (p * p).sum(1)[:, None] + (e * e).sum(1) - 2 * (p @ e.T)
    return np.stack([((points.astype(np.int64) - e) ** 2).sum(1) for e in entries.astype(np.int64)], 1)


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which each node's points lie side by side, its own point first, and the nodes from the root on."""
    points = points.astype(np.float64)
    away = lambda rows: np.sqrt(((points[rows] - points[rows[0]]) ** 2).sum(1))
    order, nodes = np.arange(len(points)), [(0, len(points), 0, 0, 0.0)]
    at = 0
    while at < len(nodes):
        start, end = nodes[at][:2]
        rows = order[start:end].copy()
        distance = away(rows)
        radius = distance.max(initial=0)
        first, place, left = len(nodes), start, rows
        if len(rows) > LEAF and radius > 0:
            while len(left):
                near = distance <= radius * SHRINK
                inside, left = left[near], left[~near]
                order[place:place + len(inside)] = inside
                nodes.append((place, place + len(inside), 0, 0, 0.0))
                place += len(inside)
                distance = away(left) if len(left) else distance
        nodes[at] = (start, end, first, len(nodes) - first, radius)
        at += 1
    return order.astype(np.int32), np.array(nodes, NODE)


def assigned(points: np.ndarray, nodes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """The nearest entry (the first of several) for each point of a tree.

    Also the nodes that were assigned as a whole, as their numbers and entries, and the places of the points
    that were compared one by one.
    """
    code = np.full(len(points), -1)
    lead = np.full(len(points), -1.0)  # how much nearer the nearest entry is than the next; -1: not compared yet
    choice = np.zeros(len(points), np.int64)

    def compare(places: np.ndarray) -> None:
        places = places[lead[places] < 0]
        if len(places):
            distance = squared_distances(points[places], entries)
            choice[places] = distance.argmin(1)
            two = np.sqrt(np.partition(distance, 1, axis=1)[:, :2].astype(np.float64)) if len(entries) > 1 else np.tile([0, np.inf], (len(places), 1))
            lead[places] = np.maximum(0, two[:, 1] - two[:, 0] - 1e-9 * two[:, 0])

    whole, single, level = [], [], np.arange(min(1, len(nodes)))
    if not len(points):
        return code, whole, np.zeros(0, np.int64)
    spread = lambda start, size: np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(size.sum())
    while len(level):
        compare(nodes["start"][level])
        sure = lead[nodes["start"][level]] > 2 * nodes["radius"][level]
        done = level[sure]
        size = nodes["end"][done] - nodes["start"][done]
        entry = choice[nodes["start"][done]]
        code[spread(nodes["start"][done], size)] = np.repeat(entry, size)
        whole.append((done, entry))
        level = level[~sure]
        leaf = level[nodes["children"][level] == 0]
        places = spread(nodes["start"][leaf], nodes["end"][leaf] - nodes["start"][leaf])
        compare(places)
        code[places] = choice[places]
        single.append(places)
        level = level[nodes["children"][level] > 0]
        level = spread(nodes["child"][level], nodes["children"][level])
    return code, whole, np.concatenate(single)


def _trees(parts: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = len(batch.column("embedding")[0]) if batch.num_rows else 1
            rows = max(1, min(BLOCK, BLOCK_BYTES // (8 * width)))
            for start in range(0, batch.num_rows, rows):
                block = batch.slice(start, rows)
                numbers = whole_numbers(block.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
                trees = [cover_tree(numbers[:, part]) for part in cut(width, parts)]
                kept = [c for c in block.schema.names if c != "embedding"]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.ListArray.from_arrays(np.array([0, block.num_rows], np.int32), block.column(c)) for c in kept), pa.array([numbers.tobytes()]),
                     pa.array([[order.tobytes() for order, _ in trees]]), pa.array([[nodes.tobytes() for _, nodes in trees]])], [*kept, "numbers", "orders", "nodes"])
    return run


def _walked(batches: Iterable[pa.RecordBatch], width: int, codebooks: list[np.ndarray]):
    """For every block and part: the row, the part, the points in tree order, that order, the nodes and what ``assigned`` returns."""
    for batch in batches:
        for row in range(batch.num_rows):
            numbers = np.frombuffer(batch.column("numbers")[row].as_buffer(), np.int32).reshape(-1, width)
            orders, nodes = batch.column("orders")[row], batch.column("nodes")[row]
            for k, part in enumerate(cut(width, len(codebooks))):
                order, tree = np.frombuffer(orders[k].as_buffer(), np.int32), np.frombuffer(nodes[k].as_buffer(), NODE)
                points = numbers[order, part]
                yield batch, row, k, points, order, tree, assigned(points, tree, codebooks[k])


def _sums(width: int, codebooks):
    """Sum and number of the points of each entry, over all trees of the task."""
    def run(batches):
        books = codebooks.value
        widest = max(b.shape[1] for b in books)
        total = np.zeros((len(books), len(books[0]), widest + 1), np.int64)
        for _, _, k, points, _, tree, (code, whole, single) in _walked(batches, width, books):
            running = np.zeros((len(points) + 1, points.shape[1] + 1), np.int64)
            np.cumsum(points, axis=0, out=running[1:, :-1])
            running[:, -1] = np.arange(len(running))
            columns = [*range(points.shape[1]), widest]
            nodes, entry = (np.concatenate([w[i] for w in whole]) for i in (0, 1))
            gain = running[tree["end"][nodes]] - running[tree["start"][nodes]]
            loose = np.concatenate([points[single], np.ones((len(single), 1), np.int64)], 1)
            entry, gain = np.concatenate([entry, code[single]]), np.concatenate([gain, loose])
            order = np.argsort(entry, kind="stable")
            used, first = np.unique(entry[order], return_index=True)
            total[k][np.ix_(used, columns)] += np.add.reduceat(gain[order], first, axis=0)
        k, entry = np.nonzero(total[:, :, -1])
        flat = total[k, entry]
        yield pa.RecordBatch.from_arrays(
            [pa.array(k, pa.int32()), pa.array(entry, pa.int32()),
             pa.ListArray.from_arrays(np.arange(0, flat.size + 1, widest + 1, dtype=np.int32), pa.array(flat.reshape(-1)))], ["part", "entry", "sums"])
    return run


def _codes(width: int, codebooks, kept: list[str]):
    def run(batches):
        books, codes, error = codebooks.value, None, None
        for batch, row, k, points, order, _, (code, _, _) in _walked(batches, width, books):
            if k == 0:
                codes, error = np.zeros((len(points), len(books)), np.uint8), np.zeros(len(points), np.int64)
            codes[order, k] = code
            error[order] += ((points.astype(np.int64) - books[k][code]) ** 2).sum(1)
            if k == len(books) - 1:
                text, size = codes.tobytes().hex(), 2 * len(books)
                yield pa.RecordBatch.from_arrays([*(batch.column(c)[row].values for c in kept), pa.array([text[i:i + size] for i in range(0, len(text), size)], pa.string()),
                                                  pa.array(error)], [*kept, "code", "error"])
    return run


def compressed(vectors: DataFrame, carried: list[str] = (), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, and the codebook of each part.

    The codes are (vec_id, the columns named in ``carried``, code, error): two hexadecimal digits per part, and the squared
    distance between the vector and what its code stands for.  Codebooks start as the parts of the vectors with
    the smallest ids; in each round, every entry with any parts moves to their mean, rounded down.  At most 256 entries fit a code.

    Vectors that are null, empty, or hold null or non-finite components take no part, nor do rows without a
    vec_id or with a vector of another length than the first.  Equal ids are taken in the order of their vectors.
    """
    spark = vectors.sparkSession
    kept = ["vec_id", *carried]
    usable = vectors.select(*kept, "embedding").where(finite("embedding") & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
    first = usable.agg(F.min(F.struct("vec_id", "embedding")).getField("embedding").alias("first")).first()["first"]
    width = len(first) if first else 1
    usable = usable.where(F.size("embedding") == width)
    start = usable.orderBy("vec_id", "embedding").select("embedding").limit(entries).collect()
    start = whole_numbers(np.array([r["embedding"] for r in start], np.float64).reshape(-1, width)).astype(np.int64)
    books = [start[:, part].copy() for part in cut(width, parts)]

    types = {f.name: f.dataType.simpleString() for f in usable.schema}
    trees = stored(usable.mapInArrow(_trees(parts), ", ".join(f"{c} array<{types[c]}>" for c in kept) + ", numbers binary, orders array<binary>, nodes array<binary>"), "trees")
    for _ in range(rounds if first else 0):
        sums = trees.mapInArrow(_sums(width, spark.sparkContext.broadcast(books)), "part int, entry int, sums array<bigint>")
        added = sums.groupBy("part", "entry").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(max(b.shape[1] for b in books) + 1))).alias("sums"))
        for row in added.collect():
            book = books[row["part"]]
            book[row["entry"]] = [x // row["sums"][-1] for x in row["sums"][:book.shape[1]]]
    codes = trees.mapInArrow(_codes(width, spark.sparkContext.broadcast(books), kept), ", ".join(f"{c} {types[c]}" for c in kept) + ", code string, error bigint")
    return codes, books


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.reshape(-1).tolist()).encode()).hexdigest()


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of every vector, its error, the errors of its label together, and what identifies the codebooks."""
    codes, books = compressed(read_table(spark, root, "embeddings"), ["label"])
    codes = stored(codes, "codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(2 ** 63 - 1)).cast("bigint")
    labels = codes.groupBy("label").agg(total.alias("label_error")).withColumnRenamed("label", "same")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))
