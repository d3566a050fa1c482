"""Running distinct counts per group on a stream: exact, or with a state of fixed size per group."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

#: Bits that each value sets in a Bloom filter.
PROBES = 5


def add_to_filter(bits: bytearray, value_hash: int) -> bool:
    """Set the bits of a value; whether one of them was not set before, so that the value is new for certain."""
    low, high, new = value_hash & 0xFFFFFFFF, value_hash >> 32 & 0xFFFFFFFF | 1, False
    for i in range(PROBES):
        byte, bit = divmod((low + i * high) % (8 * len(bits)), 8)
        new |= not bits[byte] >> bit & 1
        bits[byte] |= 1 << bit
    return new


def _count(order_col: str, value_col: str, filter_bytes: int | None):
    def run(key, batches, state) -> Iterator[pd.DataFrame]:
        """Number the new values of one group; the state holds their count and all of them, or a filter of them."""
        found = pd.concat(list(batches), ignore_index=True).sort_values(order_col, ignore_index=True)
        firsts = found.drop_duplicates(value_col)
        before, seen = state.getOption or (0, None)
        if filter_bytes:
            seen = bytearray(base64.b64decode(seen)) if seen else bytearray(filter_bytes)
            new = [add_to_filter(seen, h) for h in firsts["value_hash"].tolist()]
            seen = base64.b64encode(seen).decode()
        else:
            known = set(seen or ())
            new = [value not in known for value in firsts[value_col]]
            seen = [*(seen or ()), *firsts[value_col][new]]
        found["new"] = 0
        found.loc[firsts.index, "new"] = [int(x) for x in new]
        found["total"] = before + found["new"].cumsum()
        state.update((int(found["total"].iloc[-1]), seen))
        yield found.drop(columns=["new", "value_hash"])
    return run


def running_distinct_stream(stream: DataFrame, groups: Sequence[str], value_col: str, order_col: str, out_col: str = "distinct_count",
                            filter_bytes: int | None = None) -> DataFrame:
    """A stream of (``order_col``, ``groups``, ``value_col``, ``out_col``): the distinct values of the row's group up to this row.

    Rows without a value are left out.  ``order_col`` rises from micro-batch to micro-batch; within one it sets the order.
    With ``filter_bytes``, a group's state has that size however many values it sees, and the count may be a little too
    low: at ten bits per value, about one value in a hundred is taken for a known one.  Without it, the
    state holds the group's distinct values.
    """
    columns = [order_col, *groups, value_col]
    rows = stream.where(F.col(value_col).isNotNull()).select(*columns, F.xxhash64(value_col).alias("value_hash"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    counted = rows.groupBy(*groups).applyInPandasWithState(
        _count(order_col, value_col, filter_bytes), ", ".join(f"`{c}` {types[c]}" for c in columns) + ", total bigint",
        "n bigint, seen string" if filter_bytes else f"n bigint, seen array<{types[value_col]}>", "append",
        GroupStateTimeout.NoTimeout)
    return counted.withColumnRenamed("total", out_col)
