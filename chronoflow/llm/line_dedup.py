"""Reversible removal of lines that several documents share.

The exact part is a table of references, one row per (line key, document) and change: +1 when a
document is added, -1 when it is deleted.  Their sum tells which documents hold a line now.  Cuckoo
filters, one per shard of the key space, hold the keys of lines that at least two documents share.
A line that misses its shard's filter is certainly unique and never reaches the join with the exact
counts; a hit is decided by the exact counts.  Both parts support deletion, so deleting documents
restores the lines that were dropped on their account.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.cuckoo import CuckooFilter
from chronoflow.llm.storage import stored
from chronoflow.llm.text import pieces
from chronoflow.sources.tables import read_table

MIN_CHARS = 10
#: Shared keys per shard, and references that one task group tests against a shard's filter.
SHARD_KEYS = 50_000
GROUP_ROWS = 100_000
BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes | None]:
    """A digest per line, of the line without ASCII white space at its ends and A-Z in lower case.

    Lines with fewer than ``MIN_CHARS`` characters left have no key.
    """
    keys = []
    for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"):
        line = line.strip(BLANKS)
        long = len(line) >= MIN_CHARS and (line.isascii() or len(line.decode("utf-8", "surrogatepass")) >= MIN_CHARS)
        keys.append(hashlib.blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _references(batches):
    for piece in pieces(batches, "text"):
        keys = [sorted({k for k in line_keys(t) if k}) for t in piece.column("text").to_pylist()]
        owner = np.repeat(np.arange(len(keys)), [len(k) for k in keys])
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for own in keys for k in own], pa.binary()), piece.column("doc_id").take(pa.array(owner))],
            ["key", "doc_id"])


def _hashes(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


FILTERS = "shard bigint, filter binary"


def _update(filters: pa.Table, changes: pa.Table) -> pa.Table:
    shard = (filters if filters.num_rows else changes).column("shard")[0].as_py()
    held = CuckooFilter(SHARD_KEYS, filters.column("filter")[0].as_py() if filters.num_rows else None)
    if changes.num_rows:
        added = np.array(changes.column("added").to_pylist(), bool)
        hashes = _hashes(changes.column("key"))
        held.remove(hashes[~added])
        held.add(hashes[added])
    return pa.table({"shard": pa.array([shard], pa.int64()), "filter": pa.array([held.to_bytes()], pa.binary())})


def _probe(references: pa.Table, filters: pa.Table) -> pa.Table:
    references = references.select(["key", "doc_id"])
    if not references.num_rows or not filters.num_rows:
        return references.slice(0, 0)
    held = CuckooFilter(data=filters.column("filter")[0].as_py())
    return references.filter(pa.array(held.contains(_hashes(references.column("key")))))


class LineIndex:
    """Which lines the documents of a growing and shrinking corpus share."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.references: DataFrame | None = None
        self.filters: DataFrame | None = None
        self.shared: DataFrame | None = None
        self.shards = 0
        self.deletions = False

    def add(self, docs: DataFrame) -> None:
        """Add documents (doc_id, text).  Add each doc_id once; rows without a doc_id are left out."""
        found = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
        kind = found.select("doc_id").schema[0].dataType.simpleString()
        found = found.mapInArrow(_references, f"key binary, doc_id {kind}")
        self._change(found.withColumn("change", F.lit(1)))

    def delete(self, doc_ids: DataFrame) -> None:
        """Take documents (doc_id) out again."""
        gone = self._current().join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        gone = gone.select("key", "doc_id", F.lit(-1).alias("change"))
        self.deletions = True
        self._change(gone)

    def _current(self) -> DataFrame:
        """(key, doc_id) of the lines that documents hold now."""
        if self.deletions:
            return self.references.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").drop("n")
        return self.references.select("key", "doc_id")

    def _counts(self, references: DataFrame) -> DataFrame:
        """Exact count and first document of each key; hot keys are summed before the shuffle."""
        return references.groupBy("key").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))

    def _change(self, changes: DataFrame) -> None:
        changes = stored(changes, "line_references")
        old, before = self.references, self.shared
        self.references = changes if old is None else old.union(changes)
        self.shared = stored(self._counts(self._current()).where("documents > 1"), "line_counts")
        if old is None:
            moved = self.shared.select("key", F.lit(True).alias("added"))
            self.shards = max(1, math.ceil(self.shared.count() / SHARD_KEYS))
            filters = self.spark.createDataFrame([], FILTERS)
        else:
            moved = self.shared.select("key").join(before, "key", "left_anti").withColumn("added", F.lit(True)).union(
                before.select("key").join(self.shared, "key", "left_anti").withColumn("added", F.lit(False)))
            filters = self.filters
        moved = moved.withColumn("shard", self._shard())
        self.filters = stored(filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(_update, FILTERS), "line_filters")

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards).cast("bigint"))

    def dropped(self) -> DataFrame:
        """(key, doc_id): the shared lines that a document loses, being held by an earlier document too."""
        rows = self._current().withColumn("shard", self._shard())
        # A shard with a very frequent line has many references: they are dealt to groups of bounded size.
        parts = stored(rows.groupBy("shard").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts")).join(self.filters, "shard"), "line_shards")
        rows = rows.join(parts.select("shard", "parts"), "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts"))
        copies = parts.select("shard", "filter", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
        kind = self.references.schema["doc_id"].dataType.simpleString()
        hits = rows.select("shard", "part", "key", "doc_id").groupBy("shard", "part").cogroup(
            copies.groupBy("shard", "part")).applyInArrow(_probe, f"key binary, doc_id {kind}")
        return hits.join(self.shared, "key").where("doc_id <> keeper").select("key", "doc_id")


def _strip(batches):
    for piece in pieces(batches, "text"):
        texts, total, lost = [], [], []
        for text, gone in zip(piece.column("text").to_pylist(), piece.column("gone").to_pylist()):
            lines = (text or "").split("\n")
            kept = lines
            if gone:
                gone = set(gone)
                kept = [line for line, key in zip(lines, line_keys(text)) if key not in gone]
            texts.append("\n".join(kept))
            total.append(len(lines))
            lost.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [*(piece.column(i) for i in range(piece.num_columns - 1)), pa.array(texts, piece.column("text").type),
             pa.array(total, pa.int64()), pa.array(lost, pa.int64())],
            [*piece.schema.names[:-1], "kept_text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """Drop every line that an earlier document holds too: adds kept_text, n_lines and n_dropped to ``docs``.

    Of the documents that share a line of at least ``MIN_CHARS`` characters, the one with the smallest
    doc_id keeps all its occurrences.  A null text counts as one empty line.  Rows that repeat a doc_id
    are one document; rows without a doc_id keep every line and take none from others.  Columns of ``docs``
    with the names of the new ones are replaced.
    """
    docs = docs.drop("gone", "kept_text", "n_lines", "n_dropped")
    index = LineIndex(docs.sparkSession)
    index.add(docs)
    gone = index.dropped().groupBy("doc_id").agg(F.collect_set("key").alias("gone"))
    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.join(gone, "doc_id", "left").select(*docs.columns, "gone").mapInArrow(
        _strip, ", ".join([*names, "kept_text string, n_lines bigint, n_dropped bigint"]))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many were dropped as shared, and the digest of what is left."""
    done = drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


#: The same result over a table ``documents``.
DEDUPLICATED_LINES_SQL = """
WITH l AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                  generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i FROM documents),
k AS (SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
s AS (SELECT key, min(doc_id) AS keeper FROM k WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) > 1),
m AS (SELECT k.doc_id, k.i, k.line, s.keeper IS NOT NULL AND s.keeper <> k.doc_id AS gone FROM k LEFT JOIN s USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT gone), '')) AS kept_sha256
FROM m GROUP BY doc_id
"""
