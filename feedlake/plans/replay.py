"""Replay of the feed's dead letters: repair rejected lines and load those that now parse.

The feed table consists of batches, and the dead letters are a table that is replaced as a whole.
A replay's rows form the batch named after the dead letters they came from. If the replay stops
before the dead letters are replaced, the next one names its batch alike and takes its place, so no
row is lost or loaded twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import feed as ops
from feedlake.plans.feed import book_lines, load_feed
from feedlake.session import run_folder, unique_name
from feedlake.sources import sinks

LETTER_SCHEMA = "source_file string, line_no bigint, line string, error_message string"


def publish_load(lines: DataFrame, table: str, dead_letters: str, root: str) -> None:
    """Load feed lines into ``table`` as its first batch, and the rejected lines into ``dead_letters``."""
    spark = lines.sparkSession
    load = load_feed(lines, unique_name(f"{table}_load"), root)
    sinks.attach_batch(spark, table, ops.FEED_SCHEMA, root, "load", sinks.outcome_folder(load.location, "loaded"))
    sinks.point_table(spark, dead_letters, sinks.outcome_folder(load.location, "rejected"), load.rejects.schema)


def trim_fields(line: Column) -> Column:
    """``line`` without the spaces around its comma-separated fields."""
    return F.regexp_replace(F.trim(line), " *, *", ",")


def replay_dead_letters(
    spark: SparkSession, table: str, dead_letters: str, root: str, repair: Callable[[Column], Column], **options
) -> DataFrame:
    """Repair every dead letter and load those that now parse; the rest stay as they were.

    Returns ``(source_file, line_no, line, repaired, loaded)`` for each dead letter there was.
    ``options`` are those of :func:`feedlake.operators.feed.tag_feed_lines` that the load used.
    """
    letters = spark.table(dead_letters).select(*ops.REJECT_COLUMNS)
    batch = "replay-" + hashlib.sha1(sinks.table_location(spark, dead_letters).encode()).hexdigest()
    kept = letters.withColumnsRenamed({"line": "original", ops.ERROR: "original_error"})
    tagged = ops.tag_feed_lines(kept.withColumn("line", repair(F.col("original"))), **options)
    loaded = F.col(ops.ROUTE).isin(*options.get("layouts", ops.ORDER_BOOK_LAYOUTS)) & F.col(ops.ERROR).isNull()
    location = sinks.write_split(
        tagged.select(
            *ops.FEED_COLUMNS, "source_file", "line_no", F.col("line").alias("repaired"), F.col("original").alias("line"),
            F.col("original_error").alias(ops.ERROR), F.when(loaded, "loaded").otherwise("rejected").alias("outcome"),
        ),
        root, f"{table}_replay",
    )
    sinks.attach_batch(spark, table, ops.FEED_SCHEMA, root, batch, sinks.outcome_folder(location, "loaded"))
    sinks.point_table(spark, dead_letters, sinks.outcome_folder(location, "rejected"), letters.schema)
    written = spark.read.schema(f"{LETTER_SCHEMA}, repaired string, outcome string").parquet(location)
    return written.select("source_file", "line_no", "line", "repaired", (F.col("outcome") == "loaded").alias("loaded"))


def replay_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed, then its dead letters again with the spaces around their fields removed."""
    table, dead_letters, root = unique_name("book"), unique_name("book_dead_letters"), run_folder(spark, "replay")
    publish_load(book_lines(spark, folder), table, dead_letters, root)
    return replay_dead_letters(spark, table, dead_letters, root, trim_fields)
