"""Watching logins live for three abuse patterns, with one alert feed.

Logins wait in the state until the watermark has passed them.  A timer then takes them in the
order of their time, so that matches don't depend on how the stream is cut into micro-batches.  Of what has been taken,
only each user's last login and those of the last seconds are kept; the state does not grow with a user's history.
Users are dealt into buckets, each of which is matched as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from chronoflow.plans.logins import FAIL

#: Steps of each pattern, and the seconds from the first to the last of them that a match stays below.
PATTERNS = {"fail_run": (3, 10), "fail_burst": (5, 5), "ip_hopping": (5, 5)}
ALERTS = "pattern string, first_seq bigint, user_name string, login_seqs array<bigint>, last_ts timestamp"
LOGIN = pa.schema([("user_name", pa.string()), ("us", pa.int64()), ("attempt_seq", pa.int64()), ("failed", pa.bool_()), ("ip", pa.string())])
TAKEN = LOGIN.append(pa.field("moved", pa.bool_()))


def _packed(rows: pd.DataFrame, schema: pa.Schema) -> tuple[bytes]:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, schema) as writer:
        writer.write_table(pa.Table.from_pandas(rows, schema, preserve_index=False))
    return (sink.getvalue().to_pybytes(),)


def _unpacked(state, schema: pa.Schema) -> pd.DataFrame:
    return (pa.ipc.open_stream(state.get()[0]).read_all() if state.exists() else schema.empty_table()).to_pandas()


def take(taken: pd.DataFrame, ready: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The matches that the logins ``ready`` complete, and all logins in order, with whether each ``moved`` to another address.

    ``taken`` holds earlier logins: the last one of each user, and all that can still be steps of a match.
    """
    rows = pd.concat([taken.assign(new=False), ready.assign(moved=False, new=True)] if len(taken) else [ready.assign(moved=False, new=True)])
    user = pd.factorize(rows["user_name"])[0]
    order = np.lexsort((rows["attempt_seq"], rows["us"], user))
    rows, user = rows.iloc[order].reset_index(drop=True), user[order]
    us, seq, new, failed = (rows[c].to_numpy() for c in ("us", "attempt_seq", "new", "failed"))
    before = rows["ip"].shift().where(np.r_[False, user[1:] == user[:-1]])
    moved = np.where(new, rows["ip"].notna() & before.notna() & (rows["ip"] != before), rows["moved"]).astype(bool)
    found = []
    for name, steps in (("fail_run", np.arange(len(rows))), ("fail_burst", np.flatnonzero(failed)), ("ip_hopping", np.flatnonzero(moved))):
        size, seconds = PATTERNS[name]
        if len(steps) < size:
            continue
        match = np.lib.stride_tricks.sliding_window_view(steps, size)
        first, last = match[:, 0], match[:, -1]
        fits = new[last] & (user[first] == user[last]) & (us[last] - us[first] < seconds * 1_000_000)
        if name == "fail_run":
            fits &= failed[match].all(1)
        match, first, last = match[fits], first[fits], last[fits]
        found.append(pd.DataFrame({"pattern": name, "first_seq": seq[first], "user_name": rows["user_name"].to_numpy()[last],
                                   "login_seqs": list(seq[match]), "last_ts": pd.to_datetime(us[last], unit="us", utc=True)}))
    found = [f for f in found if len(f)]
    return pd.concat(found) if found else pd.DataFrame(), rows.assign(moved=moved)


class LoginWatch(StatefulProcessor):
    """Per bucket of users: the logins ahead of the watermark, and those behind it that matter for later ones."""

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getValueState("waiting", "logins binary")
        self.taken = handle.getValueState("taken", "logins binary")

    def _wait(self, rows: pd.DataFrame) -> None:
        """Keep ``rows`` and wake up when the watermark has passed the first of them."""
        self.waiting.update(_packed(rows, LOGIN))
        self.handle.registerTimer(int(rows["us"].min()) // 1000 + 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [frame[LOGIN.names] for frame in rows]
        self._wait(pd.concat([_unpacked(self.waiting, LOGIN), *new] if self.waiting.exists() else new))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        waiting = _unpacked(self.waiting, LOGIN)
        is_ready = waiting["us"] <= passed
        if not is_ready.any():  # an earlier timer took them
            return
        alerts, rows = take(_unpacked(self.taken, TAKEN), waiting[is_ready])
        recent = rows["us"] > passed - max(seconds for _, seconds in PATTERNS.values()) * 1_000_000
        self.taken.update(_packed(rows[recent | ~rows["user_name"].duplicated(keep="last")], TAKEN))
        if is_ready.all():
            self.waiting.clear()
        else:
            self._wait(waiting[~is_ready])
        if len(alerts):
            yield alerts

    def close(self) -> None:
        pass


def login_alerts(attempts: DataFrame, delay_seconds: float = 10, buckets: int = 256) -> DataFrame:
    """A stream of alerts (pattern, first_seq, user_name, login_seqs, last_ts) for a stream of logins.

    The patterns are those of :mod:`chronoflow.plans.logins`.  Logins that are more than ``delay_seconds`` behind the newest
    one of earlier micro-batches are left out.  Start the stream within :func:`chronoflow.streaming.runner.keyed_state`.
    A micro-batch rewrites the last logins of all users in the ``buckets`` that it meets, so many millions of users need more of them.
    """
    rows = attempts.where("user_name IS NOT NULL").withWatermark("login_ts", f"{delay_seconds} seconds").select(
        F.pmod(F.xxhash64("user_name"), F.lit(buckets)).alias("bucket"), "user_name", "login_ts", "attempt_seq", "ip",
        F.unix_micros("login_ts").alias("us"), F.coalesce(F.col("outcome") == FAIL, F.lit(False)).alias("failed"))
    return rows.groupBy("bucket").transformWithStateInPandas(LoginWatch(), ALERTS, "append", "eventTime")
