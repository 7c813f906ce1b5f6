"""Structured Streaming forms of the jobs.

Each stream keeps its progress in a checkpoint folder. Sinks that write more than one
output per micro-batch use ``foreachBatch`` and write every output under the batch id
(:func:`feedlake.sources.sinks.append_batch`), so a batch replayed after a failure
replaces its own rows instead of adding copies; single-output streams use Spark's
file sink, which is exactly-once by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, a file or a folder of files, read as a stream.

    Parts that arrive as ``<name>-<part>.parquet`` belong to it too.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    # Written as a pattern: a stream takes a plain path for a folder, and a pattern for either.
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until a stream started with ``availableNow`` has processed all input; re-raise failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
