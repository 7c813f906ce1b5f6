"""Streaming message jobs: parse and route, throttle per key, and stage-then-merge CDC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import cdc
from feedlake.operators import evolve as ev
from feedlake.operators import messages as M
from feedlake.plans import messages as message_jobs
from feedlake.session import run_folder, unique_name
from feedlake.sources import sinks
from feedlake.sources.tables import read_table, saved
from feedlake.streaming import run_available, table_stream

MESSAGE_SCHEMA = "message_id string, publish_time timestamp, attributes map<string,string>, payload binary"


def message_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "inbound_messages", MESSAGE_SCHEMA, files_per_batch)


def parse_batch_writer(rows_table: str, dead_letter_table: str, root: str):
    """A ``foreachBatch`` function writing routed rows and dead letters under the batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        routed = saved(M.route_messages(M.parse_messages(batch)), "routed_messages")
        sinks.append_batch(M.routed_rows(routed), rows_table, root, batch_id)
        sinks.append_batch(M.message_dead_letters(M.failed_messages(routed), "failure"), dead_letter_table, root, batch_id)
    return write


def stream_parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages parsed and routed as a stream; the routed rows once all input is processed."""
    root = run_folder(spark, "message_stream")
    rows, dead = unique_name("routed"), unique_name("message_dead_letters")
    query = (message_stream(spark, folder).writeStream.foreachBatch(parse_batch_writer(rows, dead, root))
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    return sinks.read_batches(spark, rows)


def throttle_writer(keys: list[str], value: str, table: str, root: str):
    """A ``foreachBatch`` function keeping one arbitrary value per key present in the batch.

    Nothing is remembered between batches: a key emits again whenever it reappears.
    The per-key pick is an aggregation, combined map-side before the shuffle.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        picked = batch.groupBy(*keys).agg(F.min(value).alias(value))
        sinks.append_batch(picked.withColumn("batch", F.lit(batch_id)), table, root, batch_id)
    return write


def start_throttle(stream: DataFrame, keys: list[str], value: str, table: str, root: str, checkpoint: str,
                   interval: str | None = None):
    """Emit at most one value per active key per ``interval`` (per micro-batch when ``None``
    on bounded input)."""
    writer = stream.writeStream.foreachBatch(throttle_writer(keys, value, table, root)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)
    return writer.start()


def throttle_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One message id per destination table per micro-batch of the message stream."""
    root = run_folder(spark, "throttle")
    table = unique_name("throttled")
    routed = M.routed_rows(M.route_messages(M.parse_messages(message_stream(spark, folder))))
    keyed = routed.select(F.concat_ws(".", "dataset", "table_name").alias("key"), "message_id")
    run_available(start_throttle(keyed, ["key"], "message_id", table, root, f"{root}/checkpoint"))
    return sinks.read_batches(spark, table)


REPLICA_COLUMNS = [*M.CHANGE_KEYS, cdc.TS, cdc.DELETED, "fields"]


def replica_rows(table: DataFrame, dataset: str, name: str) -> DataFrame:
    """A replica table's rows in the form that holds the rows of every replica."""
    pairs = [x for c in table.columns for x in (F.lit(c), F.col(c).cast("string"))]
    return table.select(F.lit(dataset).alias("dataset"), F.lit(name).alias("table_name"), F.col("ID").cast("string"),
                        cdc.TS, cdc.DELETED, F.create_map(*pairs).alias("fields"))


def cdc_merge_writer(replicas: str, changes: str, root: str, staging_prefix: str, dead_letter_table: str, days: int):
    """A ``foreachBatch`` function: stage the batch's messages into evolving per-destination
    tables, then merge every replica that received changes once, publishing a new version.

    ``replicas`` holds the rows of all replicas and ``changes`` all changes so far, dated by
    the UTC day their batch ran. A merge takes the whole batch, however old its messages, and
    the changes that came in the ``days`` before, so that a late change cannot bring back a row
    deleted since. A replayed batch replaces what it staged and leaves the replicas as they
    were, but for rows with a NULL ID, which never match.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        today = dt.datetime.now(dt.timezone.utc).date()
        message_jobs.stage_routed(spark, batch, root, staging_prefix, dead_letter_table, batch_id)
        accepted = M.checked_messages(batch, ev.CDC_HINTS).where("failure IS NULL")
        rows = M.change_rows(M.routed_rows(accepted, keep=("publish_time",)))
        sinks.append_batch(rows.withColumn(cdc.INGEST, F.lit(today)), changes, root, batch_id)
        arrived = spark.table(changes).where(F.col(sinks.BATCH_COLUMN) == str(batch_id))
        if arrived.isEmpty():
            return
        retained = cdc.retention_filter(sinks.read_batches(spark, changes), today, days).join(
            F.broadcast(arrived.select("dataset", "table_name").distinct()), ["dataset", "table_name"], "left_semi")
        merged = cdc.merge_changes(spark.table(replicas), retained, M.CHANGE_KEYS, columns=REPLICA_COLUMNS,
                                   tiebreak=["publish_time", "message_id"])
        sinks.replace_table(merged, replicas, root)
    return write


def read_replicas(spark: SparkSession, replicas: str) -> DataFrame:
    """The newest version of the replicas; a stream publishes versions from a session of its own."""
    spark.catalog.refreshTable(replicas)
    return spark.table(replicas)


def start_cdc_merge(stream: DataFrame, writer, checkpoint: str, interval: str | None = None):
    """Merge once per ``interval``, or once per micro-batch of the input at hand when ``None``."""
    started = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    return (started.trigger(processingTime=interval) if interval else started.trigger(availableNow=True)).start()


def cdc_stream_merge(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Streaming CDC into one replica per destination; the replicas' rows after all input is
    processed. The order replica starts from ``order_replica``, the others empty."""
    root = run_folder(spark, "cdc_stream")
    replicas, prefix = unique_name("replicas"), unique_name("stg") + "__"
    sinks.replace_table(replica_rows(read_table(spark, folder, "order_replica"), "oms", "orders"), replicas, root)
    writer = cdc_merge_writer(replicas, prefix + "changes", root, prefix, prefix + "dead_letters", days)
    run_available(start_cdc_merge(message_stream(spark, folder), writer, f"{root}/checkpoint"))
    return read_replicas(spark, replicas)
