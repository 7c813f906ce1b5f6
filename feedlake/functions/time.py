"""Time expressions that read and write UTC text whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_text(ts: Column, fmt: str) -> Column:
    """``ts`` (a timestamp) formatted as UTC wall-clock time."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, fmt)


def from_utc_text(text: Column, fmt: str) -> Column:
    """The timestamp whose UTC wall-clock time ``text`` spells in ``fmt``."""
    wall = F.to_timestamp_ntz(text, F.lit(fmt))
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), wall).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
