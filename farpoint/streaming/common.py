"""Shared pieces of the streaming jobs: sources, sinks and their folders.

Streams read a table folder with a file source and write Parquet file sinks.
A file sink commits each micro-batch through its own log, and the source
offsets live in the checkpoint, so a stopped query restarted with the same
checkpoint resumes where it left off: no line is lost and none is written
twice. Readers of a sink folder see only committed batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farpoint.workspace import artifacts_root


# Part of a stream's folder name. Raise it when a parsing or scoring rule
# changes, so that no sink mixes rows of both rules.
RULES_VERSION = 3


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream.

    A table stored as a folder of part files is streamed as that folder, so
    new part files are picked up as they land. A table stored as one file is
    streamed from its parent folder, filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    # The file system that holds the table, which need not be this machine's.
    files = target.getFileSystem(context._jsc.hadoopConfiguration())
    if files.exists(target) and files.getFileStatus(target).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def stream_folder(spark: SparkSession, job: str, source: str, folder: str | None = None) -> str:
    """Stable folder for one stream's sinks and checkpoints.

    The same job over the same source always gets the same folder, which is
    what lets a restarted query resume instead of starting over. A stream reads
    each file once: after replacing a file in place, pass a new ``folder``.
    """
    if folder:
        return folder.rstrip("/")
    key = hashlib.sha256(f"{RULES_VERSION}|{source}".encode()).hexdigest()[:16]
    return f"{artifacts_root(spark).rstrip('/')}/streams/{job}-{key}"


def start_file_sink(df: DataFrame, path: str, checkpoint: str, name: str | None = None,
                    available_now: bool = True, processing_time: str | None = None,
                    by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append ``df`` to a Parquet sink, parted ``by`` some columns, with exactly-once commits."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if by:
        writer = writer.partitionBy(*by)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination(timeout)
    for q in queries:
        exc = q.exception()
        if exc is not None:
            raise exc
