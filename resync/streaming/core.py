"""Stream sources, sinks and the run-to-completion helper."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from resync.plans.workspace import path_exists


def read_stream(spark: SparkSession, location: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files with a declared schema.

    ``location`` is a landing folder, or a single file, in which case its
    folder is watched for files of that name only.  ``max_files_per_trigger``
    bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if location.endswith(".parquet") and not _is_folder(spark, location):
        reader = reader.option("pathGlobFilter", os.path.basename(location))
        location = os.path.dirname(location)
    return reader.parquet(location)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume its input, surfacing any failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


# Trigger of the run-to-completion jobs: consume what has landed, then stop.
AVAILABLE_NOW = {"availableNow": True}


def start(writer: DataStreamWriter, trigger: dict | None = None, path: str | None = None) -> StreamingQuery:
    """Start a configured writer with ``DataStreamWriter.trigger`` keywords.

    ``None`` means ``availableNow``; pass e.g. ``{"processingTime": "5 minutes"}``
    to keep the query running.
    """
    writer = writer.trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if path else writer.start()


def append_to_files(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start an append-mode query into a Parquet file sink (exactly once per checkpoint)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return start(writer, trigger, sink)


def batch_writer(target: str, mode: str = "overwrite"):
    """A ``foreachBatch`` function storing each micro-batch under ``target/batch-<id>``.

    Writing by batch id makes a replayed micro-batch replace its own output.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode(mode).parquet(os.path.join(target, f"batch-{batch_id:09d}"))
    return write


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Everything a :func:`batch_writer` stored (empty with ``schema`` when nothing was)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(target)
