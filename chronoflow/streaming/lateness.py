"""Exact per-row lateness on a stream.

Structured Streaming advances its watermark once per micro-batch and drops
late rows before user code sees them.  To judge every row against the
largest event time of the rows that arrived before it, each micro-batch is
tagged with the batch form (a bucketed running maximum in arrival order),
seeded with the largest event time of all earlier batches.  That maximum is
kept as a one-row file per batch id next to the outputs, so a replayed batch
reads the same seed and rewrites the same output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoflow.operators.watermarks import with_event_time_watermark
from chronoflow.streaming.runner import completed_batches


def _previous_max(spark, state: str, batch_id: int):
    done = completed_batches(spark, state)
    return done.where(F.col("batch") < batch_id).agg(F.max("max_us").alias("m")).first().m if done is not None else None


def tag_late_stream(stream: DataFrame, ts_col: str, arrival_col: str, output: str, state: str, checkpoint: str,
                    delay_seconds: float = 0.0, available_now: bool = True, max_files_per_trigger=None):
    """Start a query writing every row with ``watermark`` and ``is_late`` under ``output/batch=<id>``."""
    def tag(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seed = _previous_max(spark, state, batch_id)
        seed_col = F.timestamp_micros(F.lit(seed)) if seed is not None else None
        tagged = with_event_time_watermark(batch, ts_col, arrival_col, delay_seconds, initial_max=seed_col)
        tagged = tagged.withColumn("is_late", F.coalesce(F.col(ts_col) < F.col("watermark"), F.lit(False)))
        tagged.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        batch_max = batch.agg(F.max(F.unix_micros(F.col(ts_col))).alias("m")).first().m
        new_max = max([v for v in (seed, batch_max) if v is not None], default=None)
        spark.createDataFrame([(new_max,)], "max_us long").write.mode("overwrite").parquet(f"{state}/batch={batch_id}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(tag)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
