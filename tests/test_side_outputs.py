"""Jobs that write a second output: what they keep out of their result is stored, and nothing is lost."""

from __future__ import annotations

import os

import pytest

from chronoflow.plans import ticks, visits
from chronoflow.session import work_dir
from chronoflow.sources.tables import read_table
from tests.conftest import data_root


def newest(spark, name: str) -> str:
    """The folder that the last run of a job wrote."""
    parent = os.path.join(work_dir(spark), name)
    return max((os.path.join(parent, run) for run in os.listdir(parent)), key=os.path.getmtime)


@pytest.mark.parametrize("job,table,folder", [
    (ticks.ingest_tick_lines, "tick_lines", "tick_line_rejects"),
    (visits.ingest_visit_lines, "visit_lines", "visit_line_rejects"),
])
def test_result_and_rejects_make_up_the_input(spark, job, table, folder):
    root = data_root("sf0.01")  # the smaller tables do not all have unreadable lines
    good = job(spark, root).count()
    bad = spark.read.parquet(newest(spark, folder)).count()
    assert bad > 0 and good + bad == read_table(spark, root, table).count()


def test_late_ticks_are_kept(spark, small_root):
    counted = ticks.window_late_output(spark, small_root).groupBy().sum("cnt").first()[0]
    late = spark.read.parquet(newest(spark, "late_ticks"))
    assert late.count() > 0 and counted + late.count() == ticks.tick_lines(spark, small_root).valid.count()


def test_last_window_result_equals_the_final_count(spark, small_root):
    results, counts = ticks.window_result_updates(spark, small_root), ticks.allowed_lateness_counts(spark, small_root)
    last = results.groupBy("key", "window_start").agg({"cnt": "max", "result_no": "max"}).toDF("key", "window_start", "a", "b")
    final = counts.select("key", "window_start", "cnt")
    assert {(r.key, r.window_start, max(r.a, r.b)) for r in last.collect()} == {tuple(r) for r in final.collect()}
