"""Convert text values to typed columns, reporting values that do not convert.

Schemas arrive as warehouse-style type names (``INT64``, ``FLOAT64``, ``BOOL``,
``TIMESTAMP``...) or Spark SQL type names; both map to one Spark type here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.fields import DECIMAL_PATTERN, INTEGER_PATTERN

# Warehouse type names and the Spark types that hold them.
TYPE_NAMES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "TIMESTAMP": T.TimestampType(),
    "DATETIME": T.TimestampNTZType(),
    "DATE": T.DateType(),
    "TIME": T.StringType(),
    "BYTES": T.BinaryType(),
}


# ISO-8601 date and time with a zone: a moment is only known with one.
ZONED_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"


def spark_type(name: str | T.DataType) -> T.DataType:
    """The Spark type for a warehouse or Spark SQL type name."""
    if isinstance(name, T.DataType):
        return name
    upper = name.strip().upper()
    if upper in TYPE_NAMES:
        return TYPE_NAMES[upper]
    return T._parse_datatype_string(name)


def from_text(text: Column, target: str | T.DataType) -> Column:
    """``text`` converted to ``target``; NULL when it does not convert.

    Integers are optional sign and digits; floats decimal numbers; booleans ``true`` or
    ``false`` (any case); timestamps ISO-8601 with a zone.
    """
    t = spark_type(target)
    if isinstance(t, T.StringType):
        return text.cast("string")
    if isinstance(t, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(t))
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(t))
    if isinstance(t, T.BooleanType):
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(t, T.TimestampType):
        return F.when(text.rlike(ZONED_TIME), text.try_cast(t))
    if isinstance(t, (T.TimestampNTZType, T.DateType)):
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), text.try_cast(t))
    if isinstance(t, T.BinaryType):
        return F.try_to_binary(text, F.lit("base64"))
    return text.try_cast(t)


def converts(text: Column, value: Column) -> Column:
    """True when a NULL text stayed NULL or a non-NULL text gave a value."""
    return text.isNull() | value.isNotNull()
