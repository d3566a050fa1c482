"""Bucketed ordered scans against plain sequential scans on random rows (made up for the test)."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from chronoflow.operators.ordered import partitions_for, previous_row, range_bucket, running_max_before, running_sum


def random_rows(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    seq = 0
    for _ in range(n):
        seq += rnd.randint(1, 50)
        # One hot key holds about half the rows; values may be null.
        key = "hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 5)}"
        value = None if rnd.random() < 0.1 else rnd.randint(-20, 20)
        rows.append((seq, key, value))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scans_match_sequential(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "seq long, key string, v int")
    bucket, n_buckets = range_bucket(df, "seq", rows_per_bucket=7)
    assert n_buckets > 10

    got_max = {r.seq: r.m for r in running_max_before(df, "v", "seq", bucket, "m", n_buckets=n_buckets).collect()}
    dealt = running_max_before(df, "v", "seq", bucket, "m", n_buckets=n_buckets, partitions=3)
    assert {r.seq: r.m for r in dealt.collect()} == got_max and dealt.rdd.getNumPartitions() == 3
    got_sum = {r.seq: r.s for r in running_sum(df, F.coalesce("v", F.lit(0)), "seq", bucket, "s",
                                                keys="key").collect()}
    got_prev = {r.seq: (r.p.v if r.p is not None else "none")
                for r in previous_row(df, ["v"], "seq", bucket, "p", keys="key").collect()}

    best = None
    sums: dict[str, int] = {}
    last: dict[str, object] = {}
    for seq, key, v in rows:
        assert got_max[seq] == best
        if v is not None:
            best = v if best is None else max(best, v)
        sums[key] = sums.get(key, 0) + (v or 0)
        assert got_sum[seq] == sums[key]
        assert got_prev[seq] == last.get(key, "none")
        last[key] = v


def test_partitions_follow_the_rows(spark):
    """More rows make more partitions, not larger ones."""
    assert [partitions_for(spark.range(n), 100) for n in (0, 100, 250, 2500)] == [1, 1, 3, 25]
