"""Column expressions for reading fields out of delimited text.

Everything here is a plain Spark expression: it never throws under ANSI mode (``get``
and ``try_cast`` instead of indexing and casts) and reports invalid input as NULL so
that callers can build an error column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits only: blanks, decimal points and exponents are not integers.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on ``sep`` after removing trailing separators, as Java's ``String.split`` does.

    No quoting and no trimming: ``'A, 5'`` keeps the blank in its second field.
    """
    return F.split(F.regexp_replace(line, f"{_re_escape(sep)}+$", ""), _re_escape(sep))


def to_integer(text: Column, sql_type: str = "bigint") -> Column:
    """``text`` as an integer of ``sql_type`` when it is sign and digits and fits; else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def shortest_double(value: Column) -> Column:
    """A 32-bit float as the double of the shortest decimal that names it.

    ``25.10`` read as a float gives ``25.1`` and ``123456.789`` gives ``123456.79``;
    widening the float directly would give ``25.100000381469727``. The JVM's float text
    is the starting point; it is sometimes one digit longer than needed (2147483647
    becomes ``2.14748365E9``), so forms with one and two significant digits fewer,
    rounded from the float's exact value, are tried and the shortest one that still
    reads back as the same float wins.
    """
    f = value.cast("float")
    text = f.cast("string")
    exact = f.cast("double")
    magnitude = F.floor(F.log10(F.abs(exact)))

    def rounded(digits: int) -> Column:
        # ``exact`` rounded to ``digits`` significant digits, as the double nearest to
        # that decimal: scale by a power of ten, round to an integer, scale back.
        decimals = F.lit(digits - 1) - magnitude
        power = F.pow(F.lit(10.0), F.abs(decimals))
        scaled = F.rint(F.when(decimals >= 0, exact * power).otherwise(exact / power))
        return F.when(decimals >= 0, scaled / power).otherwise(scaled * power)

    # A float needs at most nine significant digits, and its exact value lies within
    # half a unit in the last place (about 6e-8 relative) of its shortest decimal. That
    # is far below the rounding step at six significant digits, so rounding to six
    # already reproduces any shorter form; the first of 6..9 digits that reads back as
    # the same float is the shortest decimal.
    search = None
    for digits in range(6, 10):
        candidate = rounded(digits)
        hit = candidate.cast("float") == f
        search = F.when(hit, candidate) if search is None else search.when(hit, candidate)
    search = search.otherwise(text.try_cast("double"))
    # Short texts (up to six significant digits, such as 251.77) are already the
    # shortest form; only longer ones are searched.
    return F.when(f.isNotNull(), F.when(F.length(text) >= 8, search).otherwise(text.try_cast("double")))


def session_start_from_path(path: Column) -> Column:
    """Midnight (``timestamp_ntz``) of the first ``yyyyMMdd`` run of digits in a file path;
    NULL when there is none or it is not a calendar day."""
    digits = F.regexp_extract(path, r"(\d{8})", 1)
    return F.try_make_timestamp_ntz(
        F.substring(digits, 1, 4).try_cast("int"), F.substring(digits, 5, 2).try_cast("int"),
        F.substring(digits, 7, 2).try_cast("int"), F.lit(0), F.lit(0), F.lit(0),
    )


def session_date_from_path(path: Column) -> Column:
    """The first ``yyyyMMdd`` run of digits in a file path, as a date (NULL if none)."""
    return session_start_from_path(path).cast("date")


def _re_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in sep)
