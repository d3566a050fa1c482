"""Live alerts for sensors whose temperature keeps rising, with one small state row per sensor."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

RUN = "first_reading_id bigint, start_us bigint, end_us bigint, n_readings bigint"


def _extend(key, batches, state):
    """The runs of one sensor in this micro-batch; the last one stays open in the state."""
    rows = pd.concat(list(batches), ignore_index=True).sort_values("reading_id")
    ids, times = rows["reading_id"].to_numpy(np.int64), rows["_us"].to_numpy(np.int64)
    values = rows["temperature"].to_numpy(np.float64)  # null becomes NaN, which never compares as higher
    known = state.getOption
    before = np.nan if known is None or known[4] is None else known[4]
    rises = values > np.concatenate([[before], values[:-1]])
    begins = np.flatnonzero(~rises)
    goes_on = known is not None and bool(rises[0])
    if goes_on:
        begins = np.concatenate([[0], begins])
    ends = np.append(begins[1:], len(ids))
    first, start, count = ids[begins], times[begins], ends - begins
    if goes_on:
        first[0], start[0], count[0] = known[0], known[1], count[0] + known[3]
    end = times[ends - 1]
    state.update((int(first[-1]), int(start[-1]), int(end[-1]), int(count[-1]), float(values[-1])))
    yield pd.DataFrame({"sensor_id": key[0], "first_reading_id": first, "start_us": start, "end_us": end, "n_readings": count})


def live_rising_runs(readings: DataFrame, min_seconds: float = 1) -> DataFrame:
    """Runs of strictly rising temperatures per sensor that have lasted ``min_seconds`` of arrival time.

    ``readings`` is a stream in order of reading_id.  An alert comes as soon as its run is long enough, and again,
    with the same ``first_reading_id``, in each later micro-batch that prolongs the run; :func:`latest_runs` keeps the
    last word on each.  A null or NaN temperature, or one not above the reading before, starts a new run.
    """
    rows = readings.select("sensor_id", "reading_id", "temperature", F.unix_micros("ingest_ts").alias("_us"))
    runs = rows.groupBy("sensor_id").applyInPandasWithState(
        _extend, f"sensor_id string, {RUN}", f"{RUN}, temperature double", "append", GroupStateTimeout.NoTimeout)
    long_enough = F.col("end_us") - F.col("start_us") >= F.lit(int(min_seconds * 1_000_000))
    return runs.where(long_enough).select(
        "first_reading_id", "sensor_id", F.timestamp_micros("start_us").alias("run_start"),
        F.timestamp_micros("end_us").alias("run_end"), "n_readings")


def latest_runs(alerts: DataFrame) -> DataFrame:
    """One row per run, as its last alert told it."""
    last = F.max_by(F.struct("sensor_id", "run_start", "run_end", "n_readings"), "n_readings").alias("_run")
    return alerts.groupBy("first_reading_id").agg(last).select("first_reading_id", "_run.*")
