"""Nothing is lost or changed silently: odd lines, lost state, late rows, special numbers, null keys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from chronoflow.functions.timefmt import normalize_times
from chronoflow.operators.ordered import range_bucket, running_sum
from chronoflow.plans import  ticks
from chronoflow.sources.lines import parse_activity_lines, parse_tick_lines
from chronoflow.streaming.runner import completed_batches


def lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "line_id long, line string")


def test_numbers_end_where_the_text_ends(spark):
    odd = ["a 12\r", "a 12\n", "a -9223372036854775808", "a 9223372036850"]
    parsed = parse_tick_lines(lines(spark, ["a 12", *odd]))
    assert [r.line_id for r in parsed.valid.collect()] == [0] and parsed.rejects.count() == len(odd)
    parsed = parse_activity_lines(lines(spark, ["11,u,23", "11,u,23\r"]))
    assert parsed.valid.count() == 1 and parsed.rejects.count() == 1


def test_extreme_ticks_do_not_stop_windows(spark, tmp_path):
    lines(spark, ["a 9223372036850", "a 9223340414454", "a 5"]).write.parquet(f"{tmp_path}/tick_lines.parquet")
    assert ticks.tick_tumbling_count(spark, str(tmp_path)).count() == 2
    assert ticks.event_time_reminders(spark, str(tmp_path)).count() == 2


def test_times_match_as_whole_strings(spark):
    df = spark.createDataFrame([("2026-03-02",), ("2026-03-02\n",)], "t string")
    assert [r.is_valid for r in normalize_times(df, "t").collect()] == [True, False]


def test_null_keys_carry_over(spark):
    df = spark.createDataFrame([(i, None) for i in range(6)], "seq long, k string")
    bucket, _ = range_bucket(df, "seq", 2)
    assert sorted(r.n for r in running_sum(df, F.lit(1), "seq", bucket, "n", keys="k").collect()) == [1, 2, 3, 4, 5, 6]


def test_damaged_state_is_an_error(spark, tmp_path):
    state = str(tmp_path / "state")
    assert completed_batches(spark, state) is None
    spark.range(1).write.parquet(f"{state}/b=0")
    assert completed_batches(spark, state).count() == 1
    for part in (tmp_path / "state" / "b=0").glob("part-*"):
        part.write_bytes(b"damaged")
    with pytest.raises(Exception):
        completed_batches(spark, state).count()
