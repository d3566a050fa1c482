"""Run streaming queries over table files and collect their final results.

A table stored as Parquet files is replayed as a stream with the file source
(optionally a few files per micro-batch).  Results go to a sink that is safe
to replay: each complete-mode batch writes its full result to its own
folder (a replayed batch rewrites only that folder), and append-mode results
use the exactly-once file sink.  State and progress live in a
checkpoint folder, so a restarted query resumes without loss or double
counting.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.session import run_dir
from chronoflow.sources.files import show_console


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay ``<root>/<name>.parquet`` (a file or a folder of files) as a stream with the table's schema."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root) if _is_file(spark, path) \
        else reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isFile()


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which timers and keyed lists need."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def run_complete(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start a complete-mode query writing each batch's full result to ``output/batch=<id>``.

    A replayed batch rewrites only its own folder; :func:`latest_complete`
    reads the newest full result.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    writer = stream.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_append(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Start an append-mode query into an exactly-once Parquet file sink at ``output``."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def latest_complete(spark: SparkSession, output: str) -> DataFrame:
    """The newest full result written by :func:`run_complete`."""
    df = spark.read.parquet(output)
    last = df.agg(F.max("batch")).first()[0]
    return df.where(F.col("batch") == last).drop("batch")


def final_result(spark: SparkSession, stream: DataFrame, name: str, mode: str = "complete") -> DataFrame:
    """Run ``stream`` over all available input and return its final result as a batch DataFrame."""
    base = run_dir(spark, name)
    output, checkpoint = f"{base}/output", f"{base}/checkpoint"
    query = (run_complete if mode == "complete" else run_append)(stream, output, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if mode == "complete":
        return latest_complete(spark, output).select(*stream.columns)
    return spark.read.schema(stream.schema).parquet(output)


def run_console(stream: DataFrame, mode: str = "append", checkpoint: str | None = None):
    """Print all rows of each micro-batch to standard output (for interactive runs)."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(lambda rows, number: show_console(rows, f"batch {number}"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def completed_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table of what completed batches wrote under ``folder``; None if no batch has completed yet.

    Errors of the storage are raised, so that a query never starts again from an empty state by mistake.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    done = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return spark.read.parquet(folder) if done else None
