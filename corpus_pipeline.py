"""From raw documents to an encoded training mix, in stages that each write a table.

A stage takes the documents that the one before it kept; all but the last return them with the columns
of the input.  ``run`` applies all stages to the table ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.llm.line_dedup import drop_shared_lines
from chronoflow.llm.mixing import MEASURES, measured, mixed, sampling_plan
from chronoflow.llm.near_duplicates import near_duplicate_classes
from chronoflow.llm.quality import THRESHOLD, fitted, quality_scores
from chronoflow.llm.storage import stored
from chronoflow.llm.subwords import encoded
from chronoflow.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Columns that stages may read or change.
OWN = ["doc_id", "text", "lang", "source", "n_chars"]


def carrying(stage: Stage) -> Stage:
    """Keep all other columns, whatever their names, out of the stage's sight and give them back unchanged."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in OWN]
        if not others:
            return stage(spark, docs, sf_dir)
        quoted = lambda name: F.col("`" + name.replace("`", "``") + "`")
        packed = F.struct(*(quoted(c).alias(f"c{i}") for i, c in enumerate(others))).alias("carried_columns")
        done = stage(spark, docs.select(*(c for c in docs.columns if c in OWN), packed), sf_dir)
        place = {c: F.col(f"carried_columns.c{i}").alias(c) for i, c in enumerate(others)}
        return done.select(*(place.get(c, c) for c in docs.columns))
    return run


@carrying
def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, trained on the table ``labels``, rejects."""
    return quality_scores(docs, fitted(docs, sf_dir)).where(F.col("quality_score") >= THRESHOLD).select(*docs.columns)


@carrying
def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has; a document stays even if no line is left."""
    done = drop_shared_lines(docs).withColumn("text", F.col("kept_text"))
    return done.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


@carrying
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class and of all equal texts without words.

    Documents that lost all their lines are equal texts, so one of them stays.  Rows without a doc_id or a text stay.
    """
    wordless = F.coalesce(~F.col("text").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]"), F.lit(False))
    worded, bare = docs.where(~wordless), docs.where(wordless & F.col("doc_id").isNotNull())
    first = near_duplicate_classes(worded).where("doc_id = class_id").select("doc_id").distinct()
    kept = worded.join(first, "doc_id", "left_semi").select(*docs.columns)
    alone = bare.join(bare.groupBy("text").agg(F.min("doc_id").alias("doc_id")), ["text", "doc_id"], "left_semi").select(*docs.columns)
    return kept.union(alone).union(docs.where("doc_id IS NULL"))


@carrying
def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; a document is repeated as often as the mix takes it."""
    rows = measured(docs)
    plan = sampling_plan(stored(rows.select(*MEASURES), "mix_sizes"))
    return mixed(rows, plan).withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))).where(
        "copies > 0").select(*docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts with the SentencePiece vocabulary."""
    return encoded(docs)


STAGES = [
    ("quality", good_documents),
    ("shared lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("mix", target_mix),
    ("encode", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded mix of the documents under ``sf_dir``; every stage's result is a table in the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
