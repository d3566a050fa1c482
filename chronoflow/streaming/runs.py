"""Runs of rising values on a stream, in the order of event time, with the same runs as the batch form.

Each key's rows wait in the state until the watermark has passed them, so that no row can still arrive between them.
Of what has been taken in order, only the current run is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor


class RisingRuns(StatefulProcessor):
    """Per key: the rows ahead of the watermark, and the run that the last row behind it belongs to."""

    def __init__(self, min_ms: int):
        self.min_ms = min_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", "ms bigint, seq bigint, value double")
        self.run = handle.getValueState("run", "run_start bigint, run_end bigint, n bigint, value double")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = [r for frame in rows for r in zip(frame["ms"].tolist(), frame["seq"].tolist(), frame["value"].astype(float).tolist())]
        self.waiting.appendList(new)
        self.handle.registerTimer(min(r[0] for r in new) + 1)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs()
        waiting = sorted((tuple(r) for r in self.waiting.get()), key=lambda r: r[:2])
        ready = [r for r in waiting if r[0] <= passed]
        if not ready:  # an earlier timer took them
            return
        run, done = tuple(self.run.get()) if self.run.exists() else None, []
        for ms, _, value in ready:
            if run is not None and value > run[3]:  # a missing value is NaN here, which is never higher
                run = (run[0], ms, run[2] + 1, value)
                continue
            if run is not None and run[1] - run[0] >= self.min_ms:
                done.append((key[0], *run[:3]))
            run = (ms, ms, 1, value)
        self.run.update(run)
        if len(ready) < len(waiting):
            self.waiting.put(waiting[len(ready):])
            self.handle.registerTimer(waiting[len(ready)][0] + 1)
        else:
            self.waiting.clear()
        if done:
            yield pd.DataFrame(done, columns=["key", "run_start", "run_end", "n_readings"])

    def close(self) -> None:
        pass


def rising_runs_stream(stream: DataFrame, key: str, ms_col: str, seq_col: str, value_col: str, min_ms: int,
                       delay_seconds: float) -> DataFrame:
    """A stream of runs (``key``, run_start, run_end, n_readings) of strictly rising values that last ``min_ms`` or more.

    ``ms_col`` is the event time in epoch milliseconds; ``seq_col`` orders rows of the same time.  A run comes out once
    the watermark has passed the row that ends it.  A null or NaN value starts a new run.  Rows more than ``delay_seconds`` behind the newest one
    of earlier micro-batches are left out.  Start the stream within :func:`chronoflow.streaming.runner.keyed_state`.
    """
    rows = stream.select(F.col(key).alias("key"), F.col(ms_col).alias("ms"), F.col(seq_col).alias("seq"), F.col(value_col).alias("value"),
                         F.timestamp_millis(ms_col).alias("ts")).withWatermark("ts", f"{delay_seconds} seconds")
    kind = stream.schema[key].dataType.simpleString()
    return rows.groupBy("key").transformWithStateInPandas(
        RisingRuns(min_ms), f"key {kind}, run_start bigint, run_end bigint, n_readings bigint", "append", "eventTime").withColumnRenamed("key", key)
