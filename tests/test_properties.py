"""Property tests: the sliced pattern matcher against a plain sequential model on random rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from chronoflow.operators.patterns import sliding_matches

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

# Random login-like rows made up for the test: (user, seconds, failed?).
rows_strategy = st.lists(st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 400), st.booleans()),
                         min_size=0, max_size=60)


def model(rows, n, within):
    out = set()
    for user in {r[0] for r in rows}:
        seq = sorted((t, i, ok) for i, (u, t, ok) in enumerate(rows) if u == user)
        for j in range(len(seq)):
            cand = seq[j:j + n]
            if len(cand) == n and all(c[2] for c in cand) and cand[-1][0] - cand[0][0] < within:
                out.add(cand[0][1])
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, n=st.integers(2, 4), within=st.integers(1, 30))
def test_sliced_matches_equal_sequential_model(spark, rows, n, within):
    data = [(i, u, EPOCH + dt.timedelta(seconds=t), ok) for i, (u, t, ok) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, user string, ts timestamp, ok boolean")
    # Small slices force many slice boundaries.
    got = sliding_matches(df, "user", "ts", "seq", n, within, require=F.col("ok"), slice_seconds=within + 7)
    assert {r.first_seq for r in got.collect()} == model(rows, n, within)
