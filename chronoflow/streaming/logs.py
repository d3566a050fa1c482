"""Streaming log collector: stamp, archive by day and route every micro-batch.

Each micro-batch is stamped and routed with the batch functions, then
archived as JSON lines under ``archive/dt=<day>/batch=<id>`` and published to
its topic.  A replayed batch rewrites only its own archive folders (dynamic
partition overwrite), so the archive holds every log exactly once; topic
delivery is at least once, as with Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoflow.plans.logs import stamp_and_route
from chronoflow.sources.topics import write_topic


def log_collector_stream(stream: DataFrame, archive: str, topic_folder: str, quarantine: str, checkpoint: str,
                         available_now: bool = True):
    """Start a query that stamps, archives, routes and quarantines application logs."""
    def run(batch: DataFrame, batch_id: int) -> None:
        stamped, rejects = stamp_and_route(batch)
        stamped = stamped.withColumn("batch", F.lit(batch_id)).persist()
        (stamped.select("value", F.col("dt").cast("string").alias("dt"), "batch").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch").text(archive))
        write_topic(stamped.select("topic", "value", F.col("log_id").alias("offset")), topic_folder,
                    offset_col="offset")
        rejects.withColumn("batch", F.lit(batch_id)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(quarantine)
        stamped.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
