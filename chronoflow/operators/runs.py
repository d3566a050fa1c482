"""Runs of consecutive rows per key: strictly rising values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoflow.operators.ordered import previous_row, running_sum


def rising_run_ids(df: DataFrame, key: str, time_col: str, seq_col: str, value_col: str,
                   slice_width: float) -> DataFrame:
    """Every row with ``_run``: the number of its strictly rising run within its key (1-based)."""
    bucket = F.floor(F.col(time_col) / F.lit(slice_width)).cast("long")
    order = [time_col, seq_col]
    with_prev = previous_row(df, [value_col], order, bucket, "_prev", keys=key)
    rising = (F.col(value_col).isNotNull() & F.col("_prev").isNotNull()
              & F.col(f"_prev.{value_col}").isNotNull() & (F.col(value_col) > F.col(f"_prev.{value_col}")))
    starts = with_prev.withColumn("_start", F.when(F.coalesce(rising, F.lit(False)), 0).otherwise(1)).drop("_prev")
    return running_sum(starts, "_start", order, bucket, "_run", keys=key).drop("_start")


def rising_runs(df: DataFrame, key: str, time_col: str, seq_col: str, value_col: str,
                min_duration: float, slice_width: float) -> DataFrame:
    """One row per maximal run of strictly rising values per key lasting at least ``min_duration``.

    Rows are ordered per key by ``(time_col, seq_col)``; ``time_col`` is
    numeric (for example epoch milliseconds) and ``min_duration`` and
    ``slice_width`` are in its unit.  A null value, or one not above the
    previous row's, ends the run and starts the next.  Rows are shuffled once,
    by key and time slice, so a hot key is spread over its slices.  Only the first
    and the last run of each slice can go on in another one; these few are
    put together per key.
    """
    rows = df.select(key, time_col, seq_col, value_col, F.floor(F.col(time_col) / F.lit(slice_width)).alias("_slice"))
    in_slice = Window.partitionBy(key, "_slice")
    in_order = in_slice.orderBy(time_col, seq_col)
    rises = F.coalesce(F.col(value_col) > F.lag(value_col).over(in_order), F.lit(False))
    numbered = rows.withColumn("_start", F.when(rises, 0).otherwise(1)).withColumn(
        "_part", F.sum("_start").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    place = F.struct(time_col, seq_col)
    parts = numbered.groupBy(key, "_slice", "_part").agg(
        F.min(time_col).alias("run_start"), F.max(time_col).alias("run_end"), F.count(F.lit(1)).alias("n_readings"),
        F.min_by(value_col, place).alias("_low"), F.max_by(value_col, place).alias("_high"))
    parts = parts.withColumn("_inside", (F.col("_part") > 1) & (F.col("_part") < F.max("_part").over(in_slice)))
    per_key = Window.partitionBy(key).orderBy("_slice", "_part")
    goes_on = (F.col("_part") == 1) & F.coalesce(F.col("_low") > F.lag("_high").over(per_key), F.lit(False))
    edges = parts.where(~F.col("_inside")).withColumn("_start", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_run", F.sum("_start").over(per_key.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy(key, "_run").agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                                            F.sum("n_readings").alias("n_readings")).drop("_run")
    runs = parts.where("_inside").select(*joined.columns).unionByName(joined)
    return runs.where(F.col("run_end") - F.col("run_start") >= F.lit(min_duration))
