"""Topic messages carrying JSON change events: parsing, routing, envelopes and dead letters.

A message is ``(message_id, publish_time, attributes map, payload bytes)``. Its payload
is a JSON object naming its destination in ``_metadata_schema`` (dataset) and
``_metadata_table`` (table). The operators keep failures as rows with an error column
instead of throwing, so one bad message never stops a batch, and the original payload
travels with every failure to the dead-letter output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions import errors as E
from feedlake.functions.convert import from_text
from feedlake.functions.json import decode_payload, json_error, json_fields
from feedlake.functions.time import utc_date
from feedlake.operators import cdc
from feedlake.operators.evolve import conversion_error

SCHEMA_FIELD = "_metadata_schema"
TABLE_FIELD = "_metadata_table"
SAFE_NAME = r"^[A-Za-z0-9_]+\z"


def parse_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``original`` (payload as UTF-8 text), ``ok``, ``fields`` and ``error_message``.

    ``ok`` is true when the text is one JSON object; ``fields`` then maps each top-level
    name to its value as text, and ``error_message`` is NULL. Other rows keep NULL
    fields and an error. The parsed values leave through a one-row generator so later
    filters on ``ok`` do not re-run the JSON parse inside the scan.
    """
    decoded = messages.select("*", decode_payload(F.col(payload)).alias("original"))
    staged = decoded.select("*", json_fields(F.col("original")).alias("_fields"))
    err = json_error(F.col("original"), F.col("_fields"))
    parsed = F.struct(
        err.isNull().alias("ok"),
        F.when(err.isNull(), F.col("_fields")).alias("fields"),
        err.alias("error_message"),
    )
    return staged.select(*[F.col(c) for c in decoded.columns], F.inline(F.array(parsed)))


def strict_rows(parsed: DataFrame) -> DataFrame:
    """Fail the job at the first payload that is not a JSON object; otherwise pass every row.

    The check is a filter, so it runs even when a caller only counts rows.
    """
    return parsed.where(
        F.when(~F.col("ok"), F.raise_error(F.format_string(
            "message %s: %s", F.col("message_id"), F.col("error_message")))).otherwise(F.lit(True))
    )


def _field(fields: Column, name: str) -> Column:
    return F.try_element_at(fields, F.lit(name))


def route_error(dataset: Column, table: Column) -> Column:
    """Why a destination is unusable: missing, NULL, empty, or not letters, digits and ``_``."""
    def bad(value: Column, what: str) -> Column:
        return (
            F.when(value.isNull(), F.lit(f"{what} is missing or NULL"))
            .when(value == "", F.lit(f"{what} is empty"))
            .when(~value.rlike(SAFE_NAME), F.concat(F.lit(f"{what} is not a safe name: "), value))
        )
    return F.coalesce(bad(dataset, "dataset"), bad(table, "table"))


def route_messages(parsed: DataFrame, dataset: str | None = None,
                   schema_field: str = SCHEMA_FIELD, table_field: str = TABLE_FIELD) -> DataFrame:
    """Add ``dataset``, ``table_name``, ``routed`` (fields without the two routing names)
    and ``route_error`` to parsed messages; ``dataset`` may be a constant.

    Only ``ok`` rows are routed; others keep NULL routing columns.
    """
    fields = F.col("fields")
    ds = F.lit(dataset) if dataset else _field(fields, schema_field)
    tb = _field(fields, table_field)
    ok = F.col("ok")
    return parsed.select(
        "*",
        F.when(ok, ds).alias("dataset"),
        F.when(ok, tb).alias("table_name"),
        F.when(ok, F.map_filter(fields, lambda k, v: ~k.isin(schema_field, table_field))).alias("routed"),
        F.when(ok, route_error(ds, tb)).alias("route_error"),
    )


def routed_rows(routed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages with a usable destination: ``(message_id, *keep, dataset, table_name, fields)``."""
    return routed.where(F.col("ok") & F.col("route_error").isNull()).select(
        "message_id", *keep, "dataset", "table_name", F.col("routed").alias("fields")
    )


def failure_message(routed: DataFrame) -> Column:
    return F.coalesce(F.col("error_message"), F.col("route_error"))


def failed_messages(routed: DataFrame) -> DataFrame:
    """Messages that failed parsing or routing, with ``failure`` holding the reason."""
    return routed.where(~F.col("ok") | F.col("route_error").isNotNull()).withColumn(
        "failure", failure_message(routed)
    )


def checked_messages(messages: DataFrame, hints: dict[str, str]) -> DataFrame:
    """Messages parsed and routed, with ``failure`` saying why one cannot be staged: it does
    not parse, names no usable destination, or has a hinted field of another type."""
    routed = route_messages(parse_messages(messages))
    return routed.withColumn("failure", F.coalesce(failure_message(routed), conversion_error(F.col("routed"), hints)))


CHANGE_KEYS = ["dataset", "table_name", "ID"]


def change_rows(rows: DataFrame) -> DataFrame:
    """Routed rows (with ``publish_time``) as changes to merge: keyed by destination and ``ID``
    as sent, with the change's time and delete flag, all ``fields``, and the UTC publish day
    as ingestion day."""
    fields = F.col("fields")
    return rows.select(
        "dataset", "table_name", _field(fields, "ID").alias("ID"),
        from_text(_field(fields, cdc.TS), "timestamp").alias(cdc.TS),
        from_text(_field(fields, cdc.DELETED), "boolean").alias(cdc.DELETED),
        "fields", "publish_time", "message_id",
        F.coalesce(utc_date(F.col("publish_time")), F.lit("1970-01-01").cast("date")).alias(cdc.INGEST),
    )


def message_dead_letters(failed: DataFrame, error_col: str = "error_message") -> DataFrame:
    """Dead-letter table rows for failed messages: publish time, payload as text and bytes,
    sorted attributes, error and (no) stack trace."""
    return failed.select(*E.dead_letter_row(
        F.col("publish_time"),
        F.col("original"),
        F.col("payload"),
        E.attributes_to_rows(F.col("attributes")),
        F.col(error_col),
    ))


def upper_table_step(text: Column, table_field: str = TABLE_FIELD) -> Column:
    """The JSON object ``text`` re-written with its table name upper-cased (other values kept)."""
    values = F.from_json(text, "map<string,variant>")

    def upper(k: Column, v: Column) -> Column:
        quoted = F.to_json(F.array(F.upper(F.try_variant_get(v, "$", "string"))))
        return F.when((k == table_field) & (F.schema_of_variant(v) == "STRING"),
                      F.variant_get(F.parse_json(quoted), "$[0]", "variant")).otherwise(v)

    return F.to_json(F.transform_values(values, upper))


def failsafe_chain(messages: DataFrame, allowed_tables: tuple[str, ...] = ("ORDERS", "FILLS"),
                   table_field: str = TABLE_FIELD) -> DataFrame:
    """Carry each message's original text beside its current form through three steps.

    1. the payload must decode to a JSON object;
    2. the payload becomes that object's JSON text with the table name upper-cased;
    3. the upper-cased table name must be one of ``allowed_tables``.

    ``failed_step`` is the first failing step (NULL if none) and later steps do not run;
    ``payload`` is the latest successful form and ``original`` never changes.
    """
    parsed = parse_messages(messages)
    step2 = upper_table_step(F.col("original"), table_field)
    table = F.upper(_field(F.col("fields"), table_field))
    step3_ok = F.coalesce(table.isin(*allowed_tables), F.lit(False))
    failed_step = F.when(~F.col("ok"), F.lit(1)).when(~step3_ok, F.lit(3))
    error = (
        F.when(~F.col("ok"), F.col("error_message"))
        .when(~step3_ok, F.concat(F.lit("table is not one of " + ", ".join(allowed_tables) + ": "),
                                  F.coalesce(table, F.lit("NULL"))))
    )
    return parsed.select(
        "message_id",
        "original",
        F.when(F.col("ok"), step2).otherwise(F.col("original")).alias("payload"),
        failed_step.cast("int").alias("failed_step"),
        error.alias("error_message"),
    )


def combine_lines(rows: DataFrame, text: str, keys: list[Column], order: list[str]) -> DataFrame:
    """Join each group's texts with ``,`` (no brackets) in ``order``; empty input gives no rows.

    The group is the unit of output, so its texts are gathered in one task by design;
    groups are bounded by their keys (here a source and an hour).
    """
    ordered = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(text).alias("_t"))))
    return rows.groupBy(*keys).agg(
        F.array_join(F.transform(ordered, lambda e: e["_t"]), ",").alias("combined"),
        F.count(F.lit(1)).alias("n"),
    )
