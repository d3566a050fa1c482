"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1.  One linear classifier over byte n-grams predicts each
position, and a text gets the language whose codeword loses least against all predictions together, so
that a few wrong positions do no harm.  Texts whose two best languages lose nearly alike are flagged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoflow.llm.linear import BUCKETS, counted_features, excerpt, features, minibatches, scatter
from chronoflow.llm.quality import held_out
from chronoflow.llm.text import pieces, sums_by_text
from chronoflow.sources.tables import read_table

#: Distinct texts used for training, shared evenly by the languages, but at least so many of each that has them.
SAMPLE = 3000
LEAST = 20
#: Longer texts are used where a language has too few others, by as many characters from passages all over the text.
SAMPLE_CHARS = 5_000
SIZES = (2, 3)
#: The best language has to be this likely against the second, or the text is ambiguous.
CLEAR = 0.6
UNDETERMINED = "und"


def codewords(languages: int) -> np.ndarray:
    """One codeword of +1 and -1 per language: all distinct two-way splits for up to 5 languages, else the random code
    with the greatest least distance among 200."""
    if languages <= 5:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return np.stack([np.where(splits >> k & 1, 1, -1) for k in range(languages)])
    rng, width = np.random.default_rng(4), math.ceil(10 * math.log2(languages))
    codes = (rng.choice([-1, 1], (languages, width)) for _ in range(200))
    return min(codes, key=lambda c: (c @ c.T - 2 * width * np.eye(languages)).max())


def train(rows: pa.Table, classes: np.ndarray, codes: np.ndarray, epochs: int = 3, rate: float = 0.5) -> np.ndarray:
    """Weights (feature, position) of the binary classifiers.  Texts of a class with fewer than ``LEAST`` are repeated."""
    counted = counted_features(rows, SIZES, words=False, lower=True)
    again = np.repeat(np.arange(len(classes)), -(-LEAST // np.minimum(np.bincount(classes), LEAST)[classes]))
    counted, classes = [counted[i] for i in again], classes[again]
    weights, seen = np.zeros((BUCKETS, codes.shape[1])), np.full((BUCKETS, 1), 1e-8)
    for texts, buckets, owner, part in minibatches(counted, 64, epochs):
        margin = np.stack([np.bincount(owner, weights[buckets, k] * part, len(texts)) for k in range(codes.shape[1])], axis=1)
        wanted = codes[classes[texts]]
        error = -wanted / (1 + np.exp(np.clip(wanted * margin, -30, 30))) / len(texts)
        down = scatter(buckets, error[owner] * part[:, None])
        seen += (down ** 2).mean(axis=1, keepdims=True)
        weights -= rate * down / np.sqrt(seen)
    return weights.astype(np.float32)


def decode(margins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The language that loses least for each text, its probability, and whether it is ambiguous."""
    losses = np.logaddexp(0, -margins[:, None, :] * codes[None]).sum(axis=2)
    chance = np.exp(losses.min(axis=1, keepdims=True) - losses)
    chance /= chance.sum(axis=1, keepdims=True)
    best = losses.argmin(axis=1)
    two = -np.sort(-chance, axis=1)[:, :2]
    return best, chance.max(axis=1), two[:, 0] < CLEAR * two.sum(axis=1) if len(codes) > 1 else np.zeros(len(best), bool)


def training_texts(docs: DataFrame, each: int) -> DataFrame:
    """Up to ``each`` distinct texts of every language in ``docs`` (text, lang), short ones first; the same on a rerun."""
    keyed = docs.select("lang", "text", F.xxhash64("text").alias("text_key"))
    order = Window.partitionBy("lang").orderBy("long", "text_key")
    # Only keys are ranked; texts follow them, one for each group of copies.
    taken = keyed.select("lang", "text_key", (F.char_length("text") > SAMPLE_CHARS).alias("long")).distinct().withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= each).select("lang", "text_key")
    found = keyed.join(F.broadcast(taken), ["lang", "text_key"]).select("lang", "text_key", excerpt(F.col("text"), SAMPLE_CHARS).alias("text"))
    return found.groupBy("lang", "text_key").agg(F.min("text").alias("text")).select("text", "lang")


def fit(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """All languages of ``docs`` (text, lang), sorted, and weights trained on a bounded sample of their texts."""
    known = docs.select("text", "lang").where(F.col("lang").isNotNull() & (F.char_length("text") > 0))
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    if not languages:
        return [], np.zeros((BUCKETS, 0), np.float32)
    rows = training_texts(known, max(LEAST, SAMPLE // len(languages))).toArrow().sort_by([("text", "ascending"), ("lang", "ascending")])
    number = {lang: k for k, lang in enumerate(languages)}
    classes = np.array([number[x] for x in rows.column("lang").to_pylist()], np.int64)
    return languages, train(rows, classes, codewords(len(languages)))


def identify(docs: DataFrame, languages: list[str], weights: np.ndarray) -> DataFrame:
    """Language of every whole text: (doc_id, lang_pred, score, ambiguous), one row per row of ``docs``.

    ``und`` with a score of 0 if the text is null or has no letter, or if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    codes, names = codewords(max(1, len(languages))), np.array([*languages, UNDETERMINED], object)

    def run(batches):
        for piece in pieces(batches, "text", 400_000):
            texts = piece.column("text")
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & bool(languages)
            best, score, unclear = np.full(len(texts), len(languages)), np.zeros(len(texts)), np.ones(len(texts), bool)
            if lettered.any():
                found, begin = features(texts, SIZES, words=False, lower=True)
                margins = sums_by_text(shared.value[found], begin) / np.maximum(np.diff(begin), 1)[:, None]
                best, score, unclear = (np.where(lettered, new, old) for new, old in zip(decode(margins, codes), (best, score, unclear)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(unclear)],
                                             ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, root, "documents")
    found = identify(docs, *fit(docs.where(~held_out("doc_id", 4, 2))))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")
