"""Golden boundary cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from chronoflow.operators.joins import interval_join, window_join
from chronoflow.operators.timers import _many_groups, buffer_and_flush, early_firing_counts, reminders
from chronoflow.operators.windows import tumbling
from chronoflow.plans import logins, ticks, visits
from chronoflow.sources.lines import parse_click_lines, parse_tick_lines

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def logins_df(spark, rows):
    data = [(i + 1, "u", outcome, ip, at(t)) for i, (t, outcome, ip) in enumerate(rows)]
    return spark.createDataFrame(data, "attempt_seq long, user_name string, outcome string, ip string, login_ts timestamp")


def test_adjacent_failures_overlap(spark):
    df = logins_df(spark, [(1, "fail", "a"), (2, "fail", "a"), (3, "fail", "a"), (4, "fail", "a")])
    got = sorted(r.first_seq for r in logins.adjacent_failures(df).collect())
    assert got == [1, 2]


def test_adjacent_failures_broken_by_success(spark):
    df = logins_df(spark, [(1, "fail", "a"), (2, "fail", "a"), (3, "success", "a"), (4, "fail", "a")])
    assert logins.adjacent_failures(df).count() == 0


def test_adjacent_failures_bound_is_strict(spark):
    df = logins_df(spark, [(0, "fail", "a"), (5, "fail", "a"), (10, "fail", "a")])
    assert logins.adjacent_failures(df).count() == 0


def test_adjacent_failures_other_outcome_spellings_break(spark):
    df = logins_df(spark, [(1, "fail", "a"), (2, "FAIL", "a"), (3, "fail", "a"), (4, None, "a")])
    assert logins.adjacent_failures(df).count() == 0


def test_failure_burst_skips_successes(spark):
    df = logins_df(spark, [(0, "fail", "a"), (1, "fail", "a"), (1.5, "success", "a"), (2, "fail", "a"),
                           (3, "fail", "a"), (4, "fail", "a")])
    rows = logins.failure_bursts(df).collect()
    assert len(rows) == 1 and rows[0].first_seq == 1 and len(rows[0].fail_times) == 5


def test_ip_hopping_counts_changes(spark):
    ips = ["A", "B", "A", "B", "A", "B"]
    df = logins_df(spark, [(0.5 * i, "success", ip) for i, ip in enumerate(ips)])
    rows = logins.ip_hopping(df).collect()
    assert [r.ips for r in rows] == [["B", "A", "B", "A", "B"]]


def test_patterns_across_time_slices(spark):
    # Failures straddle a slice boundary (slices are 600 s for a 10 s bound).
    df = logins_df(spark, [(596, "fail", "a"), (599, "fail", "a"), (601, "fail", "a"), (603, "fail", "a")])
    assert sorted(r.first_seq for r in logins.adjacent_failures(df).collect()) == [1, 2]


def test_tumbling_bounds_are_half_open(spark):
    df = spark.createDataFrame([("k", at(0)), ("k", at(9.999)), ("k", at(10))], "key string, ts timestamp")
    rows = tumbling(df, "ts", 10, ["key"], [F.count(F.lit(1)).alias("cnt")]).orderBy("window_start").collect()
    assert [(r.window_start, r.cnt) for r in rows] == [(at(0).replace(tzinfo=None), 2),
                                                       (at(10).replace(tzinfo=None), 1)]


def events_df(spark, times):
    data = [(i + 1, 1, 1, 1, "pv", at(t)) for i, t in enumerate(times)]
    return spark.createDataFrame(data, "event_seq long, user_id long, item_id long, category_id int, "
                                       "behavior string, event_ts timestamp")


def ticks_df(spark, times, key="k"):
    return spark.createDataFrame([(i + 1, key, at(t)) for i, t in enumerate(times)],
                                 "line_id long, key string, ts timestamp")


def test_window_late_output(spark):
    counts, late = ticks.window_late_split(ticks_df(spark, [1, 8, 6, 8, 2]), 5)
    assert [r.line_id for r in late.collect()] == [5]
    got = sorted((r.window_start, r.cnt) for r in counts.collect())
    assert got == [(at(0).replace(tzinfo=None), 1), (at(5).replace(tzinfo=None), 3)]


def test_allowed_lateness_updates_then_drops(spark):
    rows = ticks.allowed_lateness(ticks_df(spark, [1, 2, 11, 3, 16, 4])).collect()
    first = [r for r in rows if r.window_start == at(0).replace(tzinfo=None)][0]
    assert (first.cnt, first.late_updates, first.dropped) == (3, 1, 1)


def test_early_firing_ticks(spark):
    kept = spark.createDataFrame([("k", at(7.2)), ("k", at(7.8)), ("k", at(9.5))], "key string, ts timestamp")
    rows = early_firing_counts(kept, "key", "ts", 10, 1).orderBy("tick").collect()
    assert [(r.tick, r.cnt, r.is_final) for r in rows] == [
        (at(8).replace(tzinfo=None), 2, False), (at(9).replace(tzinfo=None), 2, False),
        (at(10).replace(tzinfo=None), 3, True)]


def test_event_time_reminders_fire_once(spark):
    rows = reminders(ticks_df(spark, [1, 1, 4]), ["key"], "ts", 10).orderBy("fire_ts").collect()
    assert [r.fire_ts for r in rows] == [at(11).replace(tzinfo=None), at(14).replace(tzinfo=None)]


def test_buffer_and_flush_chain(spark):
    rows = buffer_and_flush(ticks_df(spark, [3, 9, 12, 13, 30]), "key", "ts", 10).orderBy("buffer_start").collect()
    assert [(r.buffer_start, r.cnt) for r in rows] == [
        (at(3).replace(tzinfo=None), 3), (at(13).replace(tzinfo=None), 1), (at(30).replace(tzinfo=None), 1)]


def test_running_distinct_urls(spark):
    day1, day2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    df = spark.createDataFrame([(1, "u", day1, "x"), (2, "u", day1, "y"), (3, "u", day1, "x"), (4, "u", day2, "x")],
                               "line_id long, user_id string, day date, url string")
    rows = visits.running_distinct_urls(df, rows_per_bucket=1).orderBy("line_id").collect()
    assert [r.distinct_urls for r in rows] == [1, 2, 2, 1]


def test_tick_line_parsing(spark):
    lines = spark.createDataFrame([(1, "a 1"), (2, "a"), (3, "a x"), (4, "a 1 x"), (5, "a  1"), (6, "a 1.5")],
                                  "line_id long, line string")
    parsed = parse_tick_lines(lines)
    assert sorted(r.line_id for r in parsed.valid.collect()) == [1, 4]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [2, 3, 5, 6]


def test_click_line_parsing(spark):
    lines = spark.createDataFrame([
        (1, "userId,itemId,categoryId,behavior,timestamp"), (2, "1,2,3,pv,100\r"), (3, "1, 2,3,pv,100"),
        (4, "1,2,3,pv"), (5, "1,2,3,pv,100,7"), (6, "1,2,99999999999,pv,100"), (7, "1,2,3,,100"),
        (8, ""), (9, "1,2,3, PV,100"), (10, "1,2,3,pv,2026-03-02")], "line_id long, line string")
    parsed = parse_click_lines(lines)
    valid = {r.line_id: r for r in parsed.valid.collect()}
    assert sorted(valid) == [2, 9]
    assert valid[9].behavior == " PV"
    assert parsed.valid.count() + parsed.rejects.count() == 10


def test_interval_join_inclusive_bounds(spark):
    left = spark.createDataFrame([(5, at(1000)), (6, at(9000))], "k long, cts timestamp")
    offsets = (-251, -250, 0, 40, 41)  # the first and the last lie just outside
    right = spark.createDataFrame([(5, at(1000 + t)) for t in offsets] + [(6, at(1000))], "bk long, bts timestamp")
    assert interval_join(left, right, "k", "bk", "cts", "bts", -250, 40).count() == 3


def test_window_join_multiplies_duplicates(spark):
    left = spark.createDataFrame([("x", at(20)), ("x", at(29)), ("y", at(31))], "k string, lts timestamp")
    right = spark.createDataFrame([("x", at(25))] * 4 + [("x", at(30)), ("y", at(39))], "rk string, rts timestamp")
    assert window_join(left, right, "k", "rk", "lts", "rts", 10).count() == 2 * 4 + 1


def test_buffer_and_flush_across_segments(spark):
    import random

    rnd = random.Random(7)
    times = sorted(rnd.choice(range(0, 400)) for _ in range(300))
    df = ticks_df(spark, times)
    got = [(r.buffer_start, r.cnt) for r in
           buffer_and_flush(df, "key", "ts", 10, segment_seconds=37).orderBy("buffer_start").collect()]
    want, i = [], 0
    while i < len(times):
        s = times[i]
        j = i
        while j < len(times) and times[j] < s + 10:
            j += 1
        want.append((at(s).replace(tzinfo=None), j - i))
        i = j
    assert got == want


def test_count_changelog_over_several_buckets(spark):
    from chronoflow.operators.changelog import count_changelog

    # Key k appears k times, in turn; one key is null.
    keys = [k for turn in range(5) for k in (1, 2, 3, 4, None) if turn < (k or 5)]
    log = count_changelog(spark.createDataFrame(list(enumerate(keys)), "seq long, id long"), "id", "seq", rows_per_bucket=2).collect()
    assert sum(r.is_add for r in log) == 15 and sum(not r.is_add for r in log) == 10
    assert {k: max(r.cnt for r in log if r.id == k) for k in set(keys)} == {1: 1, 2: 2, 3: 3, 4: 4, None: 5}


def test_many_keys_share_one_call_of_the_buffers():
    """Groups are slices of one sorted batch, whatever the order of its rows; rows without a key are left out."""
    rows = pd.DataFrame({"_key": ["b", None, "a", "b", "a"], "_t": [7, 1, 5, 2, 3], "_seg": [0, 0, 0, 0, 1]})
    spans = _many_groups(lambda g: ([g["_t"][0]], [g["_t"][-1]]), ["_key", "_seg"], ["_t"], ["first", "last"])(rows)
    assert sorted(spans.itertuples(index=False, name=None)) == [("a", 3, 3), ("a", 5, 5), ("b", 2, 7)]
