"""Reading the raw event tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Parquet carries its own schema; filters and projections applied later are
    pushed into the scan by Catalyst.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
