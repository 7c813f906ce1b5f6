"""Text jobs: user functions over message texts and feed lines.

The functions below are the user-side transforms these jobs apply; any function with
the same signature (or one loaded from a file with
:func:`feedlake.operators.text.function_from_file`) can be passed instead.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.json import decode_payload
from feedlake.operators import text as ops
from feedlake.sources.tables import read_table, spread


def upper_json_objects(t: str) -> str | None:
    """Upper-case texts that look like JSON objects, blank out arrays, drop the rest."""
    if t.startswith("{"):
        return t.upper()
    if t.startswith("["):
        return ""
    return None


def checked_upper(t: str):
    """Upper-case a text; reject broken objects, return a number for risk messages."""
    if "{bad" in t:
        raise ValueError("text holds a broken JSON object")
    if t.startswith('{"_metadata_schema": "risk"'):
        return len(t)
    if t.startswith("["):
        return ""
    return t.upper()


_ASCII_WORD = re.compile(r"^[A-Za-z]+$")


def alphabetic_fields(line: str):
    """Yield, in order, each comma-separated field made only of ASCII letters."""
    for value in line.split(","):
        if _ASCII_WORD.match(value):
            yield value


def message_texts(spark: SparkSession, folder: str) -> DataFrame:
    msgs = spread(read_table(spark, folder, "inbound_messages")).where(F.col("payload").isNotNull())
    return msgs.select("message_id", decode_payload(F.col("payload")).alias("text"))


def transform_text(spark: SparkSession, folder: str) -> DataFrame:
    """A user function over every message text, dropping rows it returns nothing for."""
    return ops.transform_text(message_texts(spark, folder), "text", upper_json_objects)


def transform_text_failsafe(spark: SparkSession, folder: str) -> DataFrame:
    """A user function over message texts, with failing rows kept as failures."""
    texts = message_texts(spark, folder).withColumnRenamed("text", "original")
    out = ops.transform_text_failsafe(texts, "original", checked_upper)
    return out.select("message_id", "ok", "original", "payload", "error_message")


def flat_map_text(spark: SparkSession, folder: str) -> DataFrame:
    """A user function over every feed line; each line it yields is a row."""
    lines = spread(read_table(spark, folder, "book_lines"))
    out = ops.flat_map_text(lines.select("source_file", "line_no", "line"), "line", alphabetic_fields)
    return out.select("source_file", "line_no", "value")
