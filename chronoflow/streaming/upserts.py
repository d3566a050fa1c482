"""Streaming upserts: each micro-batch is merged into a database table by key.

A stored row never gives way to an older one, so a batch that is replayed after
a failure, or much later, leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chronoflow.sources.jdbc import upsert_jdbc


def upsert_stream(stream: DataFrame, url: str, table: str, keys: Sequence[str], order_col: str | None,
                  checkpoint: str, text_length: int | None = None, available_now: bool = True,
                  user: str | None = None, password: str | None = None):
    """Start a query that upserts every micro-batch of ``stream`` into ``table``."""
    def merge(batch: DataFrame, _batch_id: int) -> None:
        upsert_jdbc(batch, url, table, keys, order_col=order_col, text_length=text_length, user=user, password=password)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
