"""Vector searches against SQL over all pairs, and web archives against what was written."""

from __future__ import annotations

import io
import zipfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoflow.llm import quantised_search, segment_search, web_archives, zip_reader
from tests.compare import assert_same
from tests.conftest import data_root

PAGES = "page_id bigint, url string, html string"


@pytest.mark.parametrize("search, sql", [(segment_search.nearest_exact, segment_search.NEAREST_EXACT_SQL),
                                         (quantised_search.nearest_neighbours, quantised_search.NEAREST_NEIGHBOURS_SQL)])
def test_searches_match_sql(spark, tmp_path, search, sql):
    root = data_root("sf0.01")
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    # A third of the rows are copies of one vector, so that ties go by id.
    vectors.selectExpr("vec_id", "if(vec_id % 3 = 1, transform(embedding, x -> 0.125f), embedding) AS embedding").write.parquet(f"{tmp_path}/embeddings.parquet")
    con = duckdb.connect()
    for folder in (root, str(tmp_path)):
        files = f"{folder}/embeddings.parquet" + ("/*.parquet" if folder != root else "")
        con.execute(f"CREATE OR REPLACE VIEW embeddings AS SELECT * FROM read_parquet('{files}')")
        assert_same(search(spark, folder), con, sql)


def test_searches_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, None), (2, [1.0, None]), (3, [nan, 0.0]), (4, [inf, 1.0]), (5, [0.0, 0.0]), (6, [2.0, 1.0]),
            (6, [2.0, 1.0]), (7, [1.0, 1.0, 1.0]), (8, []), (9, [1e30, 0.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    ids = lambda found: [r.vec_id for r in found.orderBy("rank").collect()]
    assert ids(segment_search.top_by_product(vectors, F.col("vec_id") == 0)) == [9, 6, 5]
    assert ids(quantised_search.neighbours(vectors, F.col("vec_id") == 0)) == [9, 6]
    for search in (segment_search.top_by_product, quantised_search.neighbours):
        assert search(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_archives_give_back_every_page(spark):
    rows = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "u", ""), (5, "u", "own\r\n\r\ntext"),
            (None, "u", "<p>é</p>")]
    folder, packages = web_archives.write_archives(spark.createDataFrame(rows, PAGES))
    got = {r.page_id: r for r in web_archives.read_archives(packages, folder).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes, r.html) for k, r in got.items()} == {
        1: ("revisit", 2, 9, None), 2: ("response", None, 9, "<p>é</p>"), 3: ("revisit", 4, 0, None), 4: ("response", None, 0, ""),
        5: ("response", None, 11, "own\r\n\r\ntext"), None: ("response", None, 9, "<p>é</p>")}
    assert got[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # SHA-1 of nothing
    assert web_archives.read_archives(*reversed(web_archives.write_archives(spark.createDataFrame([], PAGES)))).count() == 0


@pytest.mark.parametrize("limit", [None, 10])
def test_stored_members_are_found_in_place(monkeypatch, limit):
    if limit:  # everything larger goes into ZIP64 fields
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a", b"0123456789abcdef")
        package.writestr("ü/b", b"second member of the archive")
        package.comment = b"note"
    members = zip_reader.stored_members(file)
    assert {name: zip_reader.read_at(file, *place) for name, place in members.items()} == {
        "a": b"0123456789abcdef", "ü/b": b"second member of the archive"}
    with pytest.raises(ValueError, match="not a ZIP"):
        zip_reader.stored_members(io.BytesIO(b"no archive"))


def test_recomputing_takes_bounded_memory():
    """One large component that all vectors share makes every pair survive the 8-bit bounds."""
    import tracemalloc

    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2048, 768))
    vectors[:, 0] = 1e4
    ids = np.arange(2048)
    tracemalloc.start()
    rows, places, scores = quantised_search.search(3)(ids[:256], vectors[:256], ids, vectors)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6  # all pairs at once would take 3.2 GB for each array
    exact = vectors[:256] @ vectors.T
    exact[ids[:256], ids[:256]] = -np.inf
    assert sorted(zip(rows.tolist(), places.tolist())) == sorted((i, int(j)) for i in range(256) for j in np.argsort(-exact[i], kind="stable")[:3])


def test_segment_bounds_hold_and_exclude(monkeypatch):
    random = np.random.default_rng(5)
    centres = random.normal(size=(20, 48))
    vectors = centres[np.arange(3000) % 20] + random.normal(scale=0.05, size=(3000, 48))
    vectors[100:110] = vectors[0]  # ties
    whole = segment_search.quantised(vectors)
    exact = whole[:40] @ whole.T
    for segments in (1, 3, 12, 24, 48):
        bound = segment_search.segment_statistics(whole[:40], segments) @ segment_search.segment_statistics(whole, segments).T
        assert (bound >= exact - 1e-3).all()
    computed, products = [], segment_search.pair_products
    monkeypatch.setattr(segment_search, "pair_products", lambda q, c, row, column: computed.append(len(row)) or products(q, c, row, column))
    ids = np.arange(3000)
    rows, places, scores = segment_search.search(5)(ids[:40], vectors[:40], ids, vectors)
    exact[np.arange(40), np.arange(40)] = -np.inf
    want = np.argsort(-exact, axis=1, kind="stable")[:, :5]
    assert (rows == np.repeat(np.arange(40), 5)).all() and (places == want.ravel()).all()
    assert (scores == np.take_along_axis(exact, want, 1).ravel()).all()
    assert sum(computed) < 0.2 * exact.size


def test_products_of_large_whole_numbers_are_exact():
    left, right = np.array([[2.0 ** 30, 1.0], [2.0 ** 40, 0.0]]), np.array([[2.0 ** 30, 1.0], [2.0 ** 40, 3.0]])
    pairs = np.array([0, 0, 1]), np.array([0, 1, 1])
    assert segment_search.pair_products(left, right, *pairs).tolist() == [2 ** 60 + 1, 2 ** 63 - 1, 2 ** 63 - 1]


def test_archive_folders_are_named_for_tasks(spark):
    assert web_archives.shared_folder(spark, "/data/x").startswith("file:/")
    assert web_archives.shared_folder(spark, "s3a://bucket/x") == "s3://bucket/x"
    assert web_archives.shared_folder(spark, "hdfs://name/x") == "hdfs://name/x"
    with pytest.raises(ValueError, match="dbfs:/x"):
        web_archives.shared_folder(spark, "dbfs:/x")
