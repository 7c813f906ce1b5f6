"""Jobs over topic messages carrying CDC events as JSON (``inbound_messages``).

Messages are parsed once into ``ok``/``fields``/``error_message`` rows
(:func:`feedlake.operators.messages.parse_messages`), routed to their
``dataset.table`` destination, and either staged, merged or dead-lettered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import errors as E
from feedlake.functions.convert import from_text
from feedlake.functions.json import format_template as fill_template
from feedlake.functions.time import from_utc_text, utc_hour
from feedlake.operators import cdc
from feedlake.operators import evolve as ev
from feedlake.operators import messages as M
from feedlake.operators.as_of import state_at
from feedlake.session import run_folder, unique_name
from feedlake.sources import destinations, sinks
from feedlake.sources.tables import read_table, saved, spread

AS_OF = "2026-03-31"
RETENTION_DAYS = 3

# Schema list of the routed ``oms.fills`` rows: name, type and mode per column.
FILLS_SCHEMA_DOCUMENT = """{"BigQuery Schema": [
  {"name": "ID", "type": "INT64", "mode": "REQUIRED"},
  {"name": "order_id", "type": "INT64"},
  {"name": "fill_qty", "type": "INT64"},
  {"name": "fill_price", "type": "FLOAT64"},
  {"name": "venue", "type": "STRING"},
  {"name": "fee_bps", "type": "FLOAT64"},
  {"name": "_metadata_timestamp", "type": "TIMESTAMP"},
  {"name": "_metadata_deleted", "type": "BOOL"}
]}"""


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "inbound_messages"))


def parsed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.parse_messages(messages(spark, folder))


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    return M.route_messages(parsed_messages(spark, folder))


MESSAGE_COLUMNS = ("publish_time", "attributes", "payload", "original")


def destination_rows(spark: SparkSession, folder: str, dataset: str, table: str,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    rows = M.routed_rows(routed_messages(spark, folder), keep=keep)
    return rows.where((F.col("dataset") == dataset) & (F.col("table_name") == table))


def write_conversion_dead_letters(rejected: DataFrame, table: str, root: str, batch_id: int | str = 0) -> None:
    """Dead-letter rows (original payload kept) for routed messages whose values do not
    convert; ``rejected`` carries the message columns and ``convert_error``."""
    sinks.append_batch(M.message_dead_letters(rejected, "convert_error"), table, root, batch_id)


# ---------------------------------------------------------------------------
# Parsing and routing


def json_to_rows_failsafe(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload parsed into named values, or set aside with an error."""
    return parsed_messages(spark, folder).select("message_id", "original", "ok", "fields", "error_message")


def json_to_rows_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload parsed into a row; the job fails at the first payload that is not an object."""
    return M.strict_rows(parsed_messages(spark, folder)).select("message_id", "fields")


def extract_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Each routable message's dataset and table, with the routing fields removed."""
    return M.routed_rows(routed_messages(spark, folder))


def format_template(spark: SparkSession, folder: str) -> DataFrame:
    """A name template filled from each accepted message's own string fields."""
    ok = parsed_messages(spark, folder).where("ok")
    template = "{_metadata_schema}.{_metadata_table}_{ID}_{nope}"
    return ok.select("message_id", fill_template(template, F.col("original")).alias("formatted"))


def merge_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Each staging/replica table pair that incoming changes name, with their column union."""
    ok = parsed_messages(spark, folder).where("ok")
    text = F.col("original")
    staging = F.concat(fill_template("{_metadata_schema}_staging", text), F.lit("."),
                       fill_template("{_metadata_table}_log", text))
    replica = F.concat(fill_template("{_metadata_schema}", text), F.lit("."),
                       fill_template("{_metadata_table}", text))
    return cdc.merge_targets(ok, staging, replica)


def attributes_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's attributes as a sorted list of key/value pairs (empty when missing)."""
    attrs = E.attributes_to_rows(F.col("attributes"))
    return messages(spark, folder).select("message_id", attrs.alias("attributes"), F.size(attrs).alias("n"))


# ---------------------------------------------------------------------------
# Failures


def message_dead_letter_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dead-letter rows for messages whose payload is not a JSON object."""
    failed = parsed_messages(spark, folder).where(~F.col("ok"))
    return M.message_dead_letters(failed)


def write_message_dead_letters(spark: SparkSession, msgs: DataFrame, table: str, root: str,
                               batch_id: int | str = 0) -> DataFrame:
    """Append every message failing parsing or routing to ``table`` (created if missing),
    under ``batch_id`` so a replayed batch replaces its own rows instead of doubling them."""
    failed = M.failed_messages(M.route_messages(M.parse_messages(msgs)))
    sinks.append_batch(M.message_dead_letters(failed, "failure"), table, root, batch_id)
    return sinks.read_batches(spark, table)


def messages_to_dead_letter_table(spark: SparkSession, folder: str) -> DataFrame:
    """Whole error path: every failed message appended once to the dead-letter table."""
    return write_message_dead_letters(spark, messages(spark, folder), unique_name("message_dead_letters"),
                                      run_folder(spark, "dead_letters"))


def error_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each parse failure as a JSON error record of message, stack trace and data."""
    failed = parsed_messages(spark, folder).where(~F.col("ok"))
    js = E.error_json(F.col("error_message"), F.col("original"))
    return failed.select("message_id", js.alias("error_json")).select(
        "message_id", "error_json", E.parse_error_json(F.col("error_json"))["data"].alias("data_back")
    )


def failsafe_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's original text beside its current form through a three-step chain."""
    return M.failsafe_chain(messages(spark, folder))


def combine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted JSON texts joined per source and publish hour, in message order."""
    ok = parsed_messages(spark, folder).where("ok")
    source = F.try_element_at(F.col("attributes"), F.lit("source"))
    hour = utc_hour(F.col("publish_time"))
    out = M.combine_lines(ok, "original", [source.alias("source"), hour.alias("publish_hour")],
                          order=["message_id"])
    return out.select("source", "publish_hour", "combined", "n")


def write_windowed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted message texts written per one-minute publish window; files and lines per window."""
    # Inside a JSON text a line break can only be blank space, so a space keeps the text on one line.
    line = F.translate("original", "\r\n", "  ").alias("line")
    ok = parsed_messages(spark, folder).where("ok").select(line, "publish_time", "message_id")
    out = run_folder(spark, "windowed")
    sinks.write_windowed_text(ok, "publish_time", out, window="1 minute", shards=1,
                              prefix="changes-", suffix=".json", key_cols=["message_id"])
    return read_windowed_files(spark, out, "1 minute")


def read_windowed_files(spark: SparkSession, folder: str, window: str) -> DataFrame:
    """Per window folder written by :func:`sinks.write_windowed_text`: bounds, files and lines."""
    lines = spark.read.text(folder).select(F.col("_metadata.file_name").alias("path"))
    start_text = F.regexp_extract("path", r"(\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2})-\d+-of-\d+", 1)
    start = from_utc_text(start_text, sinks.WINDOW_TIME_FORMAT)
    per = lines.groupBy(start.alias("window_start")).agg(
        F.count_distinct("path").alias("files"), F.count(F.lit(1)).alias("lines")
    )
    return per.select("window_start", (F.col("window_start") + F.expr(f"INTERVAL {window}")).alias("window_end"),
                      "files", "lines")


# ---------------------------------------------------------------------------
# Schemas and evolving loads


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Routed ``oms.fills`` rows loaded under a schema list; rows that do not fit are set aside."""
    schema, required = ev.parse_schema_document(FILLS_SCHEMA_DOCUMENT)
    rows = destination_rows(spark, folder, "oms", "fills", keep=MESSAGE_COLUMNS)
    converted = ev.convert_fields(rows, schema, keep=["message_id", *MESSAGE_COLUMNS], required=required)
    write_conversion_dead_letters(converted.where(F.col("convert_error").isNotNull()),
                                  unique_name("fills_dead_letters"), run_folder(spark, "conform"))
    return converted.where(F.col("convert_error").isNull()).select("message_id", *schema.names)


def evolve_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Columns the routed ``oms.orders`` rows carry that the replica lacks, with hinted types."""
    target = read_table(spark, folder, "order_replica").columns
    rows = destination_rows(spark, folder, "oms", "orders")
    return ev.new_columns(rows, target, ev.CDC_HINTS)


def load_evolving(spark: SparkSession, rows: DataFrame, table: str, hints: dict[str, str] | None = None,
                  root: str | None = None, batch_id: int | str = 0) -> tuple[DataFrame, DataFrame]:
    """Add the rows' new columns to ``table``, then append the rows converted to its types.

    The table keeps its rows per batch (:func:`sinks.append_batch`), so loading a batch
    again replaces its rows. Returns ``(appended, dead_letters)``: this batch's rows read
    back, and the rows whose values do not convert, with their non-field columns.
    """
    ev.evolve_table(spark, table, ev.added_fields(rows, spark.table(table).drop(sinks.BATCH_COLUMN).schema, hints))
    schema = T.StructType([f for f in spark.table(table).schema.fields if f.name != sinks.BATCH_COLUMN])
    keep = [c for c in rows.columns if c != "fields" and c not in schema.names]
    converted = ev.convert_fields(rows, schema, keep=keep)
    sinks.append_batch(converted.where(F.col("convert_error").isNull()).select(*schema.names), table, root, batch_id)
    appended = spark.table(table).where(F.col(sinks.BATCH_COLUMN) == str(batch_id)).select(
        *[F.col(sinks.quote_part(f.name)).alias(ev.field_name(f)) for f in schema.fields])
    return appended, converted.where(F.col("convert_error").isNotNull())


def load_evolving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Routed ``oms.orders`` rows loaded into a copy of the replica that gains new columns."""
    root = run_folder(spark, "evolving")
    table = unique_name("orders_copy")
    sinks.append_batch(read_table(spark, folder, "order_replica"), table, root, "replica")
    rows = destination_rows(spark, folder, "oms", "orders", keep=MESSAGE_COLUMNS)
    appended, rejected = load_evolving(spark, rows, table, ev.CDC_HINTS, root, "messages")
    write_conversion_dead_letters(rejected, f"{table}_dead_letters", root)
    return appended


def load_evolving_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed instrument rows loaded through their JSON form into a table that gains columns."""
    instruments = read_table(spark, folder, "instruments")
    as_json = F.to_json(F.struct(*[F.col(c) for c in instruments.columns]),
                        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    rows = instruments.select(F.from_json(as_json, "map<string,string>").alias("fields"))
    root = run_folder(spark, "records")
    table = unique_name("instrument_records")
    sinks.append_batch(instruments.select("instrument_id", "ticker").limit(0), table, root, "first")
    load_evolving(spark, rows, table, root=root, batch_id="records")
    return sinks.read_batches(spark, table)


def write_routed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed message written to its own destination in one pass; rows and columns per table."""
    rows = M.routed_rows(routed_messages(spark, folder))
    tables = destinations.write_tables(rows, run_folder(spark, "routed"), unique_name("routed") + "__")
    return destinations.summarize_tables(spark, tables)


def stage_routed(spark: SparkSession, msgs: DataFrame, root: str, prefix: str,
                 dead_letter_table: str, batch_id: int | str = 0,
                 hints: dict[str, str] | None = None) -> dict[tuple[str, str], str]:
    """Stage messages into one evolving table per destination; failures become dead letters.

    A message fails when it does not parse, names no usable destination, or has a hinted
    field that does not convert. Every message is in one output, once. Returns the staging
    table of every destination in ``msgs``.
    """
    hints = ev.CDC_HINTS if hints is None else hints
    checked = saved(M.checked_messages(msgs, hints), "checked_messages")
    sinks.append_batch(M.message_dead_letters(checked.where("failure IS NOT NULL"), "failure"), dead_letter_table, root, batch_id)
    return destinations.write_tables(M.routed_rows(checked.where("failure IS NULL")), root, prefix, hints, batch_id)


def stage_changes_routed(spark: SparkSession, folder: str) -> DataFrame:
    """Whole staging job: parse, route to per-destination evolving tables, dead-letter failures."""
    prefix = unique_name("stg") + "__"
    tables = stage_routed(spark, messages(spark, folder), run_folder(spark, "staging"), prefix, prefix + "dead_letters")
    return destinations.summarize_tables(spark, tables)


def messages_merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Batch CDC: routed ``oms.orders`` messages typed, staged under the day of the run and
    merged into the replica, however old they are."""
    root = run_folder(spark, "merge_batch")
    replica = read_table(spark, folder, "order_replica")
    rows = destination_rows(spark, folder, "oms", "orders", keep=MESSAGE_COLUMNS)
    converted = ev.convert_fields(rows, replica.schema, keep=["message_id", *MESSAGE_COLUMNS])
    write_conversion_dead_letters(converted.where(F.col("convert_error").isNotNull()),
                                  unique_name("orders_dead_letters"), root)
    typed = converted.where(F.col("convert_error").isNull()).select("message_id", "publish_time", *replica.columns)
    staging = sinks.append_table(typed.withColumn(cdc.INGEST, F.lit(AS_OF).cast("date")),
                                 unique_name("orders_staging"), root, partition_by=[cdc.INGEST])
    return cdc.merge_changes(replica, cdc.retention_filter(staging, AS_OF, RETENTION_DAYS), ["ID"],
                             columns=replica.columns, tiebreak=["publish_time", "message_id"])


def replicate_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CDC job for every table: all messages staged, merged day by day into one replica
    table per destination, and the replicas' rows read back.

    The daily merges are replayed per key in one pass instead of one job per day and table.
    """
    root = run_folder(spark, "replicas")
    staging, replicas = unique_name("staging") + "__", unique_name("replica") + "__"
    msgs = messages(spark, folder)
    stage_routed(spark, msgs, root, staging, staging + "dead_letters")
    accepted = M.checked_messages(msgs, ev.CDC_HINTS).where("failure IS NULL")
    # Maps cannot be ordered, which the replay needs, so it carries their entries.
    changes = M.change_rows(M.routed_rows(accepted, keep=("publish_time",))).withColumn(
        "fields", F.map_entries("fields"))
    empty = spark.createDataFrame([], changes.drop("publish_time", "message_id", cdc.INGEST).schema)
    merged = cdc.replay_daily_merges(
        empty, changes, M.CHANGE_KEYS, "0001-01-01", "9999-12-31", days=RETENTION_DAYS,
        tiebreak=["publish_time", "message_id"], tables=["dataset", "table_name"])
    rows = merged.select("dataset", "table_name", F.map_from_entries("fields").alias("fields"))
    tables = destinations.write_tables(rows, root, replicas, ev.CDC_HINTS)
    return destinations.read_tables(
        spark, tables, {"ID": "string", cdc.TS: "timestamp", cdc.DELETED: "boolean"}, root)


ORDER_STATE = ["change_id", "account", "symbol", "side", "status", "limit_price"]


def fills_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every fill message with the state that its order had at the moment of the fill."""
    value = {c: F.try_element_at("fields", F.lit(c)) for c in ("order_id", cdc.TS, cdc.DELETED)}
    rows = M.routed_rows(routed_messages(spark, folder)).where("table_name = 'fills'").dropDuplicates(["message_id"])
    fills = rows.where(F.coalesce(value[cdc.DELETED] != "true", F.lit(True))).select(
        "message_id", "dataset", from_text(value["order_id"], "bigint").alias("order_id"),
        from_text(value[cdc.TS], "timestamp").alias("fill_time"),
    )
    changes = read_table(spark, folder, "order_changes").select(F.col("ID").alias("order_id"), *ORDER_STATE, cdc.TS, cdc.DELETED)
    # Of changes at one time those without a delete flag win, then those that don't delete.
    kept = F.when(F.col(cdc.DELETED).isNull(), 2).when(~F.col(cdc.DELETED), 1).otherwise(0)
    known = state_at(fills, changes, "order_id", "fill_time", cdc.TS, [kept, F.col("change_id")])
    return known.select("message_id", "dataset", "order_id", "fill_time", *[f"state.{c}" for c in ORDER_STATE],
                        F.col(f"state.{cdc.DELETED}").alias("order_deleted"))
