"""The corpus pipeline end to end, on a small corpus and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from chronoflow.llm.storage import stored
from tests.conftest import data_root


def test_every_stage_keeps_the_columns(spark):
    root = data_root("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, 0), (1, "", None, None, 0)], docs.schema)
    clashing = ["score", "quality_score", "n_lines", "n_dropped", "kept_text", "copies", "target", "source_size", "gone", "class_id", "a b"]
    docs, columns = docs.union(odd).selectExpr("*", *(f"doc_id + {i} AS `{c}`" for i, c in enumerate(clashing))), [*docs.columns, *clashing]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "stage")
        assert docs.columns == columns and docs.count() > 100
        assert docs.where(" OR ".join(f"NOT `{c}` <=> doc_id + {i}" for i, c in enumerate(clashing))).count() == 0
    last = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert last.count() == docs.count() and last.where("NOT restored").count() == 0


def test_equal_texts_without_words_are_one_group(spark):
    rows = [(4, ""), (2, ""), (3, ""), (5, " -\n"), (6, None), (7, None), (None, ""), (8, "some words"), (9, "some words")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(2, ""), (5, " -\n"), (6, None), (7, None), (None, ""), (8, "some words")], key=str)
