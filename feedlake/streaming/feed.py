"""Streaming feed loads: parsed rows and dead letters as lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions import errors as E
from feedlake.functions.time import utc_text
from feedlake.operators import feed as ops
from feedlake.session import run_folder, unique_name
from feedlake.sources import sinks
from feedlake.streaming import run_available, table_stream

BOOK_LINES_SCHEMA = "source_file string, line_no bigint, line string"


def feed_batch_writer(table: str, dead_letter_table: str, root: str,
                      layouts: dict[str, ops.Layout] = ops.ORDER_BOOK_LAYOUTS):
    """A ``foreachBatch`` function that loads one micro-batch of feed lines.

    Loaded rows go to ``table`` and rejects to ``dead_letter_table``, both under the
    batch id, so replaying a batch replaces exactly its own rows. Lines are parsed and
    written in one pass, and no batch is held in memory.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = ops.tag_feed_lines(batch, layouts=layouts)
        rejected = F.col(ops.ERROR).isNotNull()
        kept = tagged.where(F.col(ops.ROUTE).isin(*layouts) | rejected)
        outcome = F.when(rejected, F.lit("rejected")).otherwise(F.lit("loaded"))
        location = sinks.write_split(ops.with_outcome(kept, outcome), root, f"{table}_parsed")
        for name, value, columns in ((table, "loaded", ops.FEED_COLUMNS), (dead_letter_table, "rejected", ops.REJECT_COLUMNS)):
            schema = tagged.select(*columns).schema
            sinks.attach_batch(spark, name, schema, root, batch_id, sinks.outcome_folder(location, value))
    return write


def start_feed_stream(lines: DataFrame, table: str, dead_letter_table: str, root: str, checkpoint: str,
                      trigger: dict | None = None):
    """Start loading a stream of feed lines ``(source_file, line_no, line)``."""
    writer = lines.writeStream.foreachBatch(feed_batch_writer(table, dead_letter_table, root))
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def load_book_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The feed loaded as a stream over ``book_lines``; the table once all input is processed."""
    root = run_folder(spark, "book_stream")
    table, dead = unique_name("book"), unique_name("book_rejects")
    lines = table_stream(spark, folder, "book_lines", BOOK_LINES_SCHEMA)
    run_available(start_feed_stream(lines, table, dead, root, f"{root}/checkpoint"))
    return sinks.read_batches(spark, table).select(*ops.FEED_COLUMNS)


def start_dead_letter_stream(lines: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Stream rejected feed lines as messages to a file sink (exactly-once through its log).

    Each message carries the original line's bytes and the attributes ``timestamp``
    (when its batch was processed, UTC) and ``errorMessage``.
    """
    tagged = ops.tag_feed_lines(lines)
    rejected = tagged.where(F.col(ops.ERROR).isNotNull())
    stamp = utc_text(F.current_timestamp(), E.ATTRIBUTE_TIME_FORMAT)
    messages = rejected.select(
        F.encode(F.col("line"), "UTF-8").alias("payload"),
        E.dead_letter_attributes(stamp, F.col(ops.ERROR)).alias("attributes"),
    )
    return (messages.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def publish_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected feed lines streamed to a dead-letter sink; the sink read back."""
    root = run_folder(spark, "dead_letter_stream")
    lines = table_stream(spark, folder, "book_lines", BOOK_LINES_SCHEMA)
    run_available(start_dead_letter_stream(lines, f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/sink")
