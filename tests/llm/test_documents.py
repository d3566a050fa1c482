"""Operators on documents: exact results, brute-force comparisons, held-out accuracy and odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chronoflow.llm import language, licenses, line_dedup, mixing, near_duplicates, quality, subwords
from chronoflow.llm.cuckoo import CuckooFilter
from tests.compare import assert_same
from tests.conftest import data_root, duck_for

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(i, t, "en", f"s{i % 2}", 0) for i, t in enumerate(texts)], schema)


@pytest.fixture(scope="module")
def duck():
    con = duck_for(data_root("sf0.001"))
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root('sf0.001')}/documents.parquet')")
    return con


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_cuckoo_filter_adds_and_removes():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 1 << 63, 20_000, dtype=np.uint64)
    held = CuckooFilter(5_000)  # overflows into further tables
    held.add(hashes)
    held = CuckooFilter(data=held.to_bytes())
    assert held.contains(hashes).all()
    held.remove(hashes[:10_000])
    assert held.contains(hashes[10_000:]).all()
    assert held.contains(hashes[:10_000]).mean() < 0.01


def test_line_dedup_matches_sql(spark, duck):
    assert_same(line_dedup.deduplicated_lines(spark, data_root("sf0.001")), duck, line_dedup.DEDUPLICATED_LINES_SQL)


def test_deleting_documents_restores_lines(spark):
    docs = documents(spark, ["a shared long line\nown line of zero", "A SHARED long line \nown line of one", "a shared long line"])
    index = line_dedup.LineIndex(spark)
    index.add(docs.where("doc_id < 2"))
    assert [r.doc_id for r in index.dropped().collect()] == [1]
    index.add(docs.where("doc_id = 2"))
    assert sorted(r.doc_id for r in index.dropped().collect()) == [1, 2]
    index.delete(docs.where("doc_id = 0"))
    assert [r.doc_id for r in index.dropped().collect()] == [2]
    index.delete(docs.where("doc_id = 1"))
    assert index.dropped().count() == 0


def test_line_dedup_of_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "the same line here\n\nshort", 5), (3, "the same line here\n\nshort", 5),
            (4, "\t The Same Line Here\r\nshort", 5), (None, "the same line here", 5)]
    done = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id bigint, text string, kept_text int"))
    got = sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.kept_text) for r in done.collect())
    assert got == [(0, 1, 0, "the same line here"), (1, 1, 0, ""), (2, 1, 0, ""), (3, 3, 0, "the same line here\n\nshort"),
                   (3, 3, 0, "the same line here\n\nshort"), (4, 2, 1, "short")]


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    base = np.sort(rng.integers(0, 1 << 63, 300, dtype=np.uint64))
    a, b = base[:200], base[100:]
    weigh = lambda s: np.where(s % np.uint64(2) == 0, 3.0, 1.0)
    signed = near_duplicates.signatures(np.concatenate([a, b]), np.array([0, 200, 400]), 4096, weigh)
    exact = weigh(base[100:200]).sum() / weigh(base).sum()
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.04


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(30):
        texts.append(own := words(rng, 150))
        for _ in range(rng.randrange(6)):
            changed = own.split()
            for _ in range(rng.randrange(8)):
                changed[rng.randrange(150)] = words(rng, 1)
            texts.append(" ".join(changed))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(146)} for t in texts]
    parent = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            low, high = sorted((parent[i], parent[j]))
            parent = [low if p == high else p for p in parent]
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == dict(enumerate(parent))


def test_near_duplicates_of_odd_rows(spark):
    text = "one two three four five six seven"
    docs = documents(spark, [None, "", text, text.upper() + "!", "!!!", "few words", "few words"]).union(
        spark.createDataFrame([(2, text, "en", "s", 0), (None, None, None, None, None)], SCHEMA))
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.class_id, r.class_size) for r in near_duplicates.near_duplicate_classes(docs).collect())
    assert got == [(-1, None, 1), (0, 0, 1), (1, 1, 1), (2, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 2), (6, 5, 2)]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_a_repeated_id_does_not_link_its_texts(spark):
    a, b, c = (words(random.Random(i), 40) for i in range(3))
    rows = [(1, a), (1, b), (2, a + " more"), (3, b + " again"), (4, c)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.class_size) for r in found) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 1)]


def test_blocks_link_across_cells(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rng = random.Random(2)
    chain = words(rng, 100).split()
    texts = []
    for i in range(20):  # each text is close to the next, the ends are far apart
        texts.append(" ".join(chain))
        chain[5 * i] = words(rng, 1)
    got = near_duplicates.near_duplicate_classes(documents(spark, texts))
    assert {r.class_id for r in got.collect()} == {0}


def test_only_texts_that_are_not_connected_meet(spark, monkeypatch):
    """A bucket of 500 connected texts with three strangers, and one in which all texts are connected."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    root = {n: "main" if n < 500 else "pair" if n < 502 else "single" for n in range(503)}
    rows = [("open", str(n), r) for n, r in root.items()] + [("done", str(n), "main") for n in range(100)]
    cells = near_duplicates.open_cells(spark.createDataFrame(rows, "key string, node string, root string")).collect()
    assert {c.key for c in cells} == {"open"} and len(cells) == 500 + 3 * 51
    places = {}
    for c in cells:
        places.setdefault(int(c.node), set()).add((c.i, c.j))
    assert all(places[a] & places[b] for a in root for b in range(500, 503))


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randrange(1, 60)), ["a", "b", "c", None][min(3, i % 7)]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    measured = mixing.measured(docs)
    got = mixing.mixed(measured, mixing.sampling_plan(measured)).toPandas()
    sizes = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    weight, total = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(sizes.values())
    target, open_ = {}, set(sizes)
    while True:
        level = (total - sum(target.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        if not full:
            target |= {s: level * weight[s] for s in open_}
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        open_ -= full
    assert got.copies.between(0, 2).all()
    for source, part in got.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert abs(part.target.iloc[0] - target[source]) < 1e-6 * total
        assert abs((part.copies * part.mix_size).sum() - target[source]) <= 60
    again = mixing.mixed(measured.repartition(5), mixing.sampling_plan(measured.repartition(7))).toPandas()
    assert dict(zip(got.doc_id, got.copies)) == dict(zip(again.doc_id, again.copies))


def test_copies_follow_the_weights_of_documents(spark):
    weights = [1.0, 2.0, 4.0, 32.0]
    rows = [(i, "one two three four five", weights[i % 4]) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, weight double").withColumn("source", F.lit("a"))
    measured = mixing.measured(docs, F.col("weight"))
    # 0.7 copies on average: the heaviest quarter is full at 2 copies, the others share 0.8 by weight.
    got = mixing.mixed(measured, mixing.sampling_plan(measured, share=0.7)).toPandas()
    assert abs(got.copies.sum() - 0.7 * len(rows)) <= 1
    copies = got.groupby("weight").copies
    for weight, expected in zip(weights, [0.8 / 7, 1.6 / 7, 3.2 / 7, 2.0]):
        assert abs(copies.mean()[weight] - expected) < 0.04
        assert copies.max()[weight] - copies.min()[weight] == (0 if expected == 2 else 1)


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None), (2, "", "a"), (3, "a b", "a"), (3, "a b", "a"), (None, "c", "b")]
    for docs in (spark.createDataFrame(rows, "doc_id bigint, text string, source string"),
                 spark.createDataFrame([], "doc_id bigint, text string, source string")):
        measured = mixing.measured(docs)
        assert mixing.mixed(measured, mixing.sampling_plan(measured)).count() == docs.count()


def test_held_out_accuracy(spark):
    root = data_root("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [(r.predicted, labels[r.doc_id]) for r in quality.document_quality(spark, root).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([a == b for a, b in held]) > 0.93
    assert np.mean([a for a, b in held if b == 1]) > 0.97
    spoken = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    held = [r.lang_pred == spoken[r.doc_id] for r in language.document_languages(spark, root).collect() if r.held_out]
    assert np.mean(held) > 0.98


def test_quality_is_learned_from_long_documents_alone(spark):
    rng = random.Random(8)
    good, bad = ([words(rng, 1) for _ in range(40)] for _ in range(2))
    texts = [" ".join(rng.choices(good if i % 2 else bad, k=4500)) for i in range(60)]
    assert min(map(len, texts)) > quality.SAMPLE_CHARS
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.quality_score for r in quality.quality_scores(docs, quality.fit(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == (i % 2 == 1) for i in range(60))


def test_classifiers_take_odd_rows(spark):
    docs = documents(spark, [None, "", "12 34 ...", "wort " * 50_000, "x"])
    trained = documents(spark, ["der die das und"] * 3 + ["the of and to"] * 3).drop("lang").selectExpr("*", "if(doc_id < 3, 'de', 'en') AS lang")
    got = {r.doc_id: r for r in language.identify(docs, *language.fit(trained)).collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3 and got[3].lang_pred in ("de", "en")
    assert {r.lang_pred for r in language.identify(docs, *language.fit(trained.limit(0))).collect()} == {"und"}
    scores = quality.quality_scores(docs, quality.fit(docs, spark.createDataFrame([], "doc_id bigint, quality int"))).collect()
    assert len(scores) == 5 and all(0 <= r.quality_score <= 1 for r in scores)


def test_every_language_is_learned(spark):
    """One language has only long texts, the others only copies of one text each."""
    rng = random.Random(11)

    def spoken(letters, n):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))

    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy", "aeiou", "bdfhj"]
    copied = spark.createDataFrame([(f"l{k}", spoken(own, 50)) for k, own in enumerate(letters)], "lang string, text string")
    books = spark.createDataFrame([("book", spoken("ckmpz", 2_000)) for _ in range(2)], copied.schema)
    model = language.fit(copied.crossJoin(spark.range(1_500)).drop("id").union(books))
    assert model[0] == ["book", *(f"l{k}" for k in range(7))]
    got = language.identify(documents(spark, [spoken(own, 30) for own in ["ckmpz", *letters]]), *model).collect()
    assert [r.lang_pred for r in sorted(got, key=lambda r: r.doc_id)] == model[0]


def test_codewords_correct_a_wrong_position():
    codes = language.codewords(40)
    assert len({tuple(c) for c in codes.tolist()}) == 40
    wrong = codes.astype(float).copy()
    wrong[:, :3] *= -1
    assert (language.decode(wrong * 3, codes)[0] == np.arange(40)).all()


def test_encoding_equals_the_sentencepiece_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL)
    rng = random.Random(1)
    texts = ["", None, " ", "a  b\tc\n d  ", " " * 40 + "x", "日本語 🎉 ça", "\0a\0", "=" * 50, "▁a x▁b", "q" * 3000]
    texts += ["".join(rng.choice("ab the  in=-\n") for _ in range(60)) for _ in range(300)]
    theirs, got = SentencePieceProcessor(model_file=model), subwords.encoded(documents(spark, texts), model).collect()
    assert {r.doc_id: r.pieces for r in got} == {i: theirs.encode(t or "") for i, t in enumerate(texts)}
    assert all(r.restored for r in got)


def test_neighbouring_pieces_fit_as_full_merging_says():
    vocabulary = subwords.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL))
    rng, count = np.random.default_rng(2), len(vocabulary.sorted)
    short = np.flatnonzero(vocabulary.lengths <= 3)
    left, right = np.append(rng.choice(short, 20_000), [count] * 500), np.append(rng.choice(short, 20_000), rng.integers(0, count, 500))
    fits = [vocabulary.stay_apart(a, b) for a, b in zip(left.tolist(), right.tolist())]
    assert vocabulary.fits(left, right).tolist() == fits and 0.5 < np.mean(fits) < 1
    vocabulary.irregular[:] = True
    assert vocabulary.fits(left, right).tolist() == fits


def test_license_notices(spark):
    filler = words(random.Random(4), 300)
    long = licenses.TEMPLATES[1][1]
    texts = [filler, f"{filler}\nReleased under the MIT license.\n{filler}", long.replace("writing", "print"), None, "",
             "This work is licensed under the GNU General Public License, version 3.", "under the MIT License"]
    got = sorted((r.doc_id, r.license, r.passage) for r in licenses.license_matches(documents(spark, texts)).collect())
    assert [g[:2] for g in got] == [(1, "MIT"), (2, "Apache-2.0"), (5, "GPL-3.0")]
    assert got[0][2] == "Released under the MIT license"


def test_every_template_finds_itself():
    index = licenses.Templates(licenses.TEMPLATES)
    rng = random.Random(8)
    for number, (_, text) in enumerate(licenses.TEMPLATES):
        for lead in range(12):
            hashed = near_duplicates.shingles(*near_duplicates.word_hashes(pa.array([f"{words(rng, lead)} {text} {words(rng, 9)}"]))[:2])
            assert number in {m[1] for m in index.matches(*hashed)}


def test_near_identical_licenses_get_their_own_names(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
           "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.
        {}THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
    third = "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from " \
            "this software without specific prior written permission.\n"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted{}"
    texts = {
        gnu.format("program", "General", 2): "GPL-2.0", gnu.format("program", "General", 3): "GPL-3.0",
        gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1", gnu.format("program", "Lesser General", 3): "LGPL-3.0",
        gnu.format("program", "Affero General", 3): "AGPL-3.0", bsd.format(""): "BSD-2-Clause", bsd.format(third): "BSD-3-Clause",
        isc.format(", provided that the above copyright notice and this permission notice appear in all copies."): "ISC",
        isc.format('.\nTHE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'): "0BSD",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "See https://creativecommons.org/licenses/by-nd/4.0/.": "CC-BY-ND-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "https://creativecommons.org/publicdomain/zero/1.0/": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: MIT-0": "MIT-0"}
    filler = words(random.Random(6), 40)
    got = licenses.license_matches(documents(spark, [f"{filler}\n{text}\n{filler}" for text in texts])).collect()
    assert sorted((r.doc_id, r.license) for r in got) == list(enumerate(texts.values()))


def test_notices_shorter_than_a_shingle(spark):
    filler = words(random.Random(7), 40)
    texts = [f"{filler}. All rights reserved. {filler}", "All Rights Reserved", "all rights", f"{filler} all other rights reserved"]
    got = licenses.license_matches(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.passage) for r in got) == [(0, "All rights reserved"), (1, "All Rights Reserved")]


def test_repeated_notices_are_all_kept(spark):
    filler, notice = words(random.Random(9), 60), licenses.TEMPLATES[1][1]
    text = f"{notice}\n{notice}\n{filler}\nReleased under the MIT License. {filler} {notice} Released under the MIT License."
    got = licenses.license_matches(documents(spark, [text])).collect()
    assert sorted(r.passage for r in got) == ["Released under the MIT License"] * 2 + [notice.rstrip(".")] * 3
