"""Column expressions for error records, dead letters and message attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTE_LIST = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))

# Columns of a dead-letter table row, in order.
DEAD_LETTER_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("payloadString", T.StringType()),
    T.StructField("payloadBytes", T.BinaryType()),
    T.StructField("attributes", ATTRIBUTE_LIST),
    T.StructField("errorMessage", T.StringType()),
    T.StructField("stacktrace", T.StringType()),
])

ERROR_RECORD = "message string, stacktrace string, data string"

# Text form of the timestamp attribute of republished failures.
ATTRIBUTE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def attributes_to_rows(attributes: Column) -> Column:
    """A map's entries as ``[{key, value}]`` sorted by key; a NULL map gives ``[]``."""
    return F.coalesce(F.array_sort(F.map_entries(attributes)), F.array().cast(ATTRIBUTE_LIST))


def utf8_text(payload: Column) -> Column:
    """Bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD; NULL stays NULL."""
    return F.make_valid_utf8(payload.cast("string"))


def dead_letter_row(
    timestamp: Column,
    payload_string: Column,
    payload_bytes: Column,
    attributes: Column,
    error: Column,
    stacktrace: Column | None = None,
) -> list[Column]:
    """The six dead-letter columns, typed as :data:`DEAD_LETTER_SCHEMA`."""
    values = [timestamp, payload_string, payload_bytes, attributes, error,
              stacktrace if stacktrace is not None else F.lit(None)]
    return [v.cast(f.dataType).alias(f.name) for v, f in zip(values, DEAD_LETTER_SCHEMA.fields)]


def error_json(message: Column, data: Column, stacktrace: Column | None = None) -> Column:
    """``{"message", "stacktrace", "data"}`` as JSON text, NULLs written as ``null``."""
    record = F.struct(
        message.cast("string").alias("message"),
        (stacktrace if stacktrace is not None else F.lit(None)).cast("string").alias("stacktrace"),
        data.cast("string").alias("data"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def parse_error_json(text: Column) -> Column:
    """The struct ``(message, stacktrace, data)`` read back from :func:`error_json` text."""
    return F.from_json(text, ERROR_RECORD)


def dead_letter_attributes(timestamp_text: Column, error: Column) -> Column:
    """Attributes of a republished failure: ``timestamp`` and, when present, ``errorMessage``."""
    m = F.create_map(F.lit("timestamp"), timestamp_text, F.lit("errorMessage"), error)
    return F.map_filter(m, lambda k, v: v.isNotNull())
