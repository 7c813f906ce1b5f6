"""CDC jobs over the staged order changes (``order_changes``) and the order replica
(``order_replica``): retention, newest change per key, merge, audit and daily replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import cdc
from feedlake.session import run_folder, unique_name
from feedlake.sources import sinks
from feedlake.sources.tables import read_query, read_table

AS_OF = "2026-03-31"
RETENTION_DAYS = 3
KEYS = ["ID"]
TIEBREAK = ["change_id"]
FIRST_RUN, LAST_RUN = "2026-03-02", "2026-04-05"


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_changes")


def _replica(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_replica")


def retention_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Staged changes still inside the retention window or not yet given an ingestion day."""
    return cdc.retention_filter(_changes(spark, folder), AS_OF, RETENTION_DAYS)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest staged change per order ID (a non-delete wins a timestamp tie)."""
    return cdc.latest_per_key(_changes(spark, folder), KEYS, tiebreak=TIEBREAK)


def _retained(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.retention_filter(_changes(spark, folder), AS_OF, RETENTION_DAYS)


def merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The order replica after applying the newest retained change per order."""
    return cdc.merge_changes(_replica(spark, folder), _retained(spark, folder), KEYS, tiebreak=TIEBREAK)


def merge_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per merge outcome (insert, update, delete, stale, ignored, untouched)."""
    return cdc.merge_outcome_counts(_replica(spark, folder), _retained(spark, folder), KEYS, tiebreak=TIEBREAK)


def publish_merge(spark: SparkSession, replica_table: str, changes: DataFrame, root: str, *,
                  as_of: str = AS_OF, days: int = RETENTION_DAYS, keys: list[str] = KEYS,
                  tiebreak: list[str] | None = TIEBREAK) -> DataFrame:
    """Merge retained ``changes`` into ``replica_table`` and publish the result as its new contents.

    The merged rows are written to a new folder and the table is repointed afterwards,
    so a failed run leaves the previous replica readable and unchanged.
    """
    current = spark.table(replica_table)
    merged = cdc.merge_changes(current, cdc.retention_filter(changes, as_of, days), keys, tiebreak=tiebreak)
    return sinks.replace_table(merged, replica_table, root)


def cdc_merge_replica(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CDC job: publish the order replica as a table, merge the retained changes into it."""
    root = run_folder(spark, "replica")
    table = unique_name("order_replica")
    sinks.replace_table(_replica(spark, folder), table, root)
    return publish_merge(spark, table, _changes(spark, folder), root)


def cdc_merge_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after replaying one scheduled merge per day over the whole span."""
    return cdc.replay_daily_merges(
        _replica(spark, folder), _changes(spark, folder), KEYS, FIRST_RUN, LAST_RUN,
        days=RETENTION_DAYS, tiebreak=TIEBREAK,
    )


def replica_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose row after all daily merges is missing, left over or outdated by the full change log."""
    return cdc.replica_drift(cdc_merge_daily(spark, folder), _replica(spark, folder), _changes(spark, folder), "ID",
                             tiebreak=TIEBREAK)


def replica_history(spark: SparkSession, folder: str) -> DataFrame:
    """The replica as of every scheduled merge, one row per day and order."""
    return cdc.replica_history(
        _replica(spark, folder), _changes(spark, folder), KEYS, FIRST_RUN, LAST_RUN,
        days=RETENTION_DAYS, tiebreak=TIEBREAK,
    )


ORDERS_BY_SYMBOL_SQL = (
    "SELECT symbol, COUNT(*) AS orders, SUM(qty) AS qty FROM order_replica "
    "WHERE status <> 'cancelled' GROUP BY symbol"
)


def read_query_source(spark: SparkSession, folder: str, query: str = ORDERS_BY_SYMBOL_SQL) -> DataFrame:
    """The rows of a SQL query over the replica, passed to Spark SQL as written."""
    return read_query(spark, query, {"order_replica": _replica(spark, folder)})


def ensure_table(spark: SparkSession, folder: str) -> DataFrame:
    """Staged changes appended to a table partitioned by ingestion day (created on first use).

    Returns the rows per ingestion day read back from the table.
    """
    changes = _changes(spark, folder)
    table = unique_name("order_changes_staging")
    sinks.append_table(changes, table, run_folder(spark, "staging"), partition_by=[cdc.INGEST])
    return spark.table(table).groupBy(cdc.INGEST).agg(F.count(F.lit(1)).alias("rows"))
