"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedlake.llm.tables import saved
from feedlake.sources.tables import read_table

SHARDS = 24
ROW_BYTES = 8


def text_size(text: str = "text", row_bytes: int = ROW_BYTES) -> Column:
    """Bytes a row takes in a shard: its text in UTF-8 (none for NULL) and a fixed overhead."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + F.lit(row_bytes)


def contiguous_shards(rows: DataFrame, order: list[str], size: str = "size", shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place in the shard, from 0).

    Shards are contiguous in the order of the ``order`` columns and their sizes differ by
    little more than one row. The rows are dealt to parts by range and written once; the
    parts' total sizes (one row a part) give each part its global offset, and each row goes
    where the middle of its bytes falls among equal targets. No part holds more than its
    range, whatever the sizes or ties: fully tied rows are dealt over several parts.

    NULL order values come first. Repeated rows are separate rows. Columns ``shard`` and
    ``slot`` are replaced. An empty table gives an empty result.
    """
    keys = [F.col(c) for c in order]
    rows = rows.drop("shard", "slot")
    parts = rows.withColumn("_tie", F.monotonically_increasing_id())
    parts = parts.repartitionByRange(*keys, "_tie").withColumn("_part", F.spark_partition_id())
    parts = saved(parts, "shard_parts")
    ahead = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    totals = parts.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(ahead), F.lit(0)).alias("_bytes_ahead"),
        F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_rows_ahead"),
        F.greatest(F.sum("_bytes").over(W.partitionBy()), F.lit(1)).alias("_all_bytes"),
    )
    inside = W.partitionBy("_part").orderBy(*keys, "_tie")
    begin = F.col("_bytes_ahead") + F.sum(size).over(inside.rowsBetween(W.unboundedPreceding, 0)) - F.col(size)
    placed = (
        parts.join(offsets, "_part")
        .withColumn("_twice_middle", 2 * begin + F.col(size))
        .withColumn("shard", F.expr(f"int(least(_twice_middle * {shards} div (2 * _all_bytes), {shards - 1}))"))
        .withColumn("_place", F.col("_rows_ahead") + F.row_number().over(inside) - 1)
    )
    starts = placed.groupBy("shard").agg(F.min("_place").alias("_start"))  # one row a shard
    out = placed.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_place") - F.col("_start"))
    return out.select(*rows.columns, "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    The texts stay where they are; only ids, sizes and checksums are dealt. A NULL text has
    no bytes and a NULL checksum.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", text_size().alias("size"), F.crc32(F.col("text").cast("binary")).alias("text_crc32")
    )
    return contiguous_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
