"""Intermediate tables in the cluster's shared folder, which survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronoflow.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder in the shared work folder and read it back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
