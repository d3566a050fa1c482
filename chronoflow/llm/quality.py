"""Document quality by supervised subword embeddings.

Every word and every run of three or four bytes has a learned vector, found by hash.  A document is
the mean of its vectors, and a softmax layer turns that into a probability.  Both layers are trained
together by stochastic gradient descent.  For scoring, the output layer is applied to the vectors
once, so that a document costs one table look-up per feature, over its whole text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.linear import BUCKETS, counted_features, excerpt, features, hashed_share, minibatches, scatter
from chronoflow.llm.text import pieces, sums_by_text
from chronoflow.sources.tables import read_table

#: Labelled documents used for training, about, and how many characters of each; longer ones give passages.
SAMPLE = 3000
SAMPLE_CHARS = 20_000
SIZES = (3, 4)
WIDTH = 4
#: Documents below this score are rejected.
THRESHOLD = 0.3


def train(rows: pa.Table, labels: np.ndarray, epochs: int = 6, rate: float = 0.3) -> np.ndarray:
    """What each feature adds to a document's log odds of label 1; the last entry is the constant."""
    counted = counted_features(rows, SIZES, words=True)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH))
    output = rng.normal(0, 0.5, (WIDTH, 2))
    share = np.clip(np.bincount(labels, minlength=2) / max(1, len(labels)), 0.01, 0.99)
    bias = np.log(share)
    seen, seen_out = np.full((BUCKETS, 1), 1e-8), np.full((WIDTH, 2), 1e-8)
    for texts, buckets, owner, part in minibatches(counted, 64, epochs):
        mean = np.stack([np.bincount(owner, vectors[buckets, k] * part, len(texts)) for k in range(WIDTH)], axis=1)
        logits = mean @ output + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - np.eye(2)[labels[texts]]) / len(texts)
        down, down_out = scatter(buckets, (error @ output.T)[owner] * part[:, None]), mean.T @ error
        seen += (down ** 2).mean(axis=1, keepdims=True)
        seen_out += down_out ** 2
        vectors -= rate * down / np.sqrt(seen)
        output -= 0.1 * down_out / np.sqrt(seen_out)
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float32)


def score(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each text; texts without features get the constant's."""
    found, begin = features(texts, SIZES, words=True)
    odds = sums_by_text(model[found], begin) / np.maximum(np.diff(begin), 1) + model[-1]
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Train on a bounded sample of labelled documents.

    ``labels`` has doc_id and quality (0, 1 or null); of several labels for a document the largest counts.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    shares = [min(1.0, SAMPLE / 2 / counts.get(label, 1)) for label in (0, 1)]
    share = F.when(F.col("quality") == 1, shares[1]).otherwise(shares[0])
    chosen = known.where(hashed_share(F.col("doc_id"), share)).limit(2 * SAMPLE)
    rows = docs.select("doc_id", "text").where(F.char_length("text") > 0).join(
        F.broadcast(chosen), "doc_id").select(excerpt(F.col("text"), SAMPLE_CHARS).alias("text"), "quality").limit(2 * SAMPLE).toArrow().sort_by([("text", "ascending"), ("quality", "ascending")])
    if not rows.num_rows:
        return np.zeros(BUCKETS + 1, np.float32)
    model = train(rows, rows.column("quality").to_numpy().astype(np.int64))
    model[-1] += np.log(shares[0] / shares[1])  # the sample has the rarer label more often than the corpus
    return model


def quality_scores(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add or replace ``quality_score`` (0 to 1, higher is better) in every row of ``docs``; null texts score like empty ones."""
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for piece in pieces(batches, "text", 1_000_000):
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(score(piece.column("text"), shared.value), pa.float64())],
                                             [*piece.schema.names, "quality_score"])

    names = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
    return docs.mapInArrow(run, ", ".join([*names, "quality_score double"]))


def held_out(doc_id: str, parts: int, part: int):
    """True for the documents kept apart from training, by the checksum of their id."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(parts)) == part, F.lit(False))


def fitted(docs: DataFrame, root: str) -> np.ndarray:
    """A model trained on the labelled documents that are not held out."""
    return fit(docs, read_table(docs.sparkSession, root, "labels").where(~held_out("doc_id", 5, 0)))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality_scores(docs, fitted(docs, root)).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
