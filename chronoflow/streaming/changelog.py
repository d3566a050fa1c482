"""Retraction changelog of per-key running counts on a stream, with the same changes as the batch form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

from chronoflow.operators.changelog import changes


class RunningCount(StatefulProcessor):
    """Per key: how many of its rows have been counted."""

    def init(self, handle) -> None:
        self.counted = handle.getValueState("counted", "n bigint")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        places = np.sort(np.concatenate([frame["place"].to_numpy(np.int64) for frame in rows]))
        before = self.counted.get()[0] if self.counted.exists() else 0
        self.counted.update((before + len(places),))
        yield pd.DataFrame({"place": places, "key": key[0], "k": before + 1 + np.arange(len(places))})

    def close(self) -> None:
        pass


def count_changelog_stream(stream: DataFrame, key: str, order_col: str) -> DataFrame:
    """A stream of changes (``order_col``, is_add, ``key``, cnt), one or two for each row that has a key.

    ``order_col`` is a whole number that rises from micro-batch to micro-batch; within one it sets the order.  Start the
    stream within :func:`chronoflow.streaming.runner.keyed_state`.
    """
    kind = stream.schema[key].dataType.simpleString()
    rows = stream.where(F.col(key).isNotNull()).select(F.col(order_col).cast("bigint").alias("place"), F.col(key).alias("key"))
    counted = rows.groupBy("key").transformWithStateInPandas(RunningCount(), f"place bigint, key {kind}, k bigint", "append", "none")
    return counted.select("place", "key", F.explode(changes(F.col("k"))).alias("c")).select(
        F.col("place").alias(order_col), "c.is_add", F.col("key").alias(key), "c.cnt")
