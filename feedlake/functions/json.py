"""Column expressions for JSON payloads: validity, top-level fields, name templates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.errors import utf8_text

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A JSON object, possibly surrounded by JSON whitespace.
_OBJECT_SHAPE = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*\z"


def decode_payload(payload: Column) -> Column:
    """Payload bytes as text; invalid UTF-8 sequences become U+FFFD, NULL stays NULL."""
    return utf8_text(payload)


# What stands before the next number of a JSON text (its strings whole), and the number.
_NEXT_NUMBER = (
    r'(?s)(\G(?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*+[,\]}])"
)
# Marks a number that is carried as a string, in a JSON text and in the value read from it.
_MARK, _MARKED = r"\\u0001number:", r'^\x01number:|"\\u0001number:([^"]*+)"'


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object (blanks around it allowed)."""
    return F.coalesce(text.rlike(_OBJECT_SHAPE) & json_fields(text).isNotNull(), F.lit(False))


def json_error(text: Column, parsed: Column | None = None) -> Column:
    """Why ``text`` is not a JSON object (NULL when it is one).

    ``parsed`` may be the text already read by :func:`json_fields`; its NULL then marks
    invalid JSON, so the text is not parsed a second time.
    """
    stripped = F.trim(text)
    valid = is_json_object(text) if parsed is None else (
        F.coalesce(text.rlike(_OBJECT_SHAPE), F.lit(False)) & parsed.isNotNull())
    return (
        F.when(text.isNull(), F.lit("payload is NULL"))
        .when(F.regexp_replace(text, r"[ \t\r\n]", "") == "", F.lit("payload is empty"))
        .when(stripped.startswith("["), F.lit("payload is a JSON array, not an object"))
        .when(~valid, F.lit("payload is not a valid JSON object"))
    )


def json_fields(text: Column) -> Column:
    """Top-level names of a JSON object mapped to their values as text.

    Strings lose their quotes, JSON null becomes NULL, numbers and booleans keep their
    text, nested objects and arrays become their JSON text. NULL for anything but one
    object in standard JSON.
    """
    # The parser would write numbers anew (1.10 as 1.1), so they pass through it as marked strings.
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"{_MARK}$2"')
    # Read as a list of one: the parser would not look at what follows a single object.
    listed = F.concat(F.lit("["), marked, F.lit("]"))
    objects = F.from_json(listed, "array<map<string,string>>", STANDARD_JSON)
    fields = F.transform_values(F.get(objects, F.lit(0)), lambda _, value: F.regexp_replace(value, _MARKED, "$1"))
    return F.when(F.size(objects) == 1, fields)


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def json_string_field(doc: Column, name: str) -> Column:
    """The value of top-level ``name`` in a parsed JSON document (variant) when it is a
    JSON string; NULL when missing, null, or of any other type."""
    value = F.variant_get(doc, _path(name), "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(doc, _path(name), "string"))


_PLACEHOLDER = re.compile(r"\{([^{}]*)\}")


def format_template(template: str, text: Column) -> Column:
    """Fill ``{name}`` placeholders of ``template`` from a JSON object's string fields.

    A placeholder whose field is missing, NULL or not a JSON string stays as written;
    text outside placeholders is copied. Names match case-sensitively.
    """
    doc = F.try_parse_json(text)
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        pieces.append(F.coalesce(json_string_field(doc, m.group(1)), F.lit(m.group(0))))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")
