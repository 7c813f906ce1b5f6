"""Schema-evolving loads: find new columns in arriving rows, add them, convert and append.

Arriving rows are ``map<string,string>`` field maps (from JSON). A target table only
ever gains columns, at the end, in name order; a new column's type comes from a hint
or is ``string``. Existing columns are never removed, renamed or retyped. Column
discovery is one distributed ``explode``/``distinct`` over the field names, so only the
short list of names reaches the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.convert import converts, from_text, spark_type
from feedlake.sources import sinks

# Type hints for change-data-capture metadata fields.
CDC_HINTS = {"_metadata_deleted": "boolean", "_metadata_timestamp": "timestamp"}

# Starts the comment of a column that could not have its field's name.
_HOLDS = "field "


def new_columns(rows: DataFrame, existing: list[str], hints: dict[str, str] | None = None,
                fields: str = "fields") -> DataFrame:
    """Field names the rows carry that match no existing column exactly (case-sensitive),
    in name order, with their hinted type (else ``string``) and 1-based position after
    the existing columns: ``(column_name, column_type, position)``."""
    hints = hints or {}
    names = rows.select(F.explode(F.map_keys(F.col(fields))).alias("column_name")).distinct()
    if existing:
        names = names.where(~F.col("column_name").isin(*existing))
    hint_map = F.create_map(*[x for k, v in sorted(hints.items()) for x in (F.lit(k), F.lit(v))]) if hints else None
    ctype = F.coalesce(F.try_element_at(hint_map, F.col("column_name")), F.lit("string")) if hint_map is not None \
        else F.lit("string")
    # The distinct name list is as wide as the schema, not as long as the data.
    pos = F.row_number().over(Window.orderBy("column_name")) + F.lit(len(existing))
    return names.select("column_name", ctype.alias("column_type"), pos.cast("int").alias("position"))


def field_name(column: T.StructField) -> str:
    """The field that a table's column holds: its comment names it where the column could not."""
    comment = column.metadata.get("comment", "")
    return comment.removeprefix(_HOLDS) if comment.startswith(_HOLDS) else column.name


def added_fields(rows: DataFrame, existing: T.StructType, hints: dict[str, str] | None = None,
                 fields: str = "fields") -> list[T.StructField]:
    """:func:`new_columns` as columns to add to a table of schema ``existing`` (names only reach the driver).

    Catalogs ignore case, so a field whose name differs only in case from another's gets a column of
    another name, and a comment that tells the field's own (see :func:`field_name`).
    """
    taken = {c.name.lower() for c in existing.fields}
    added = []
    for row in new_columns(rows, [field_name(c) for c in existing.fields], hints, fields).orderBy("position").collect():
        name = column = row["column_name"]
        while column.lower() in taken:
            column += "_"
        taken.add(column.lower())
        about = {} if column == name else {"comment": _HOLDS + name}
        added.append(T.StructField(column, spark_type(row["column_type"]), metadata=about))
    return added


def evolve_table(spark: SparkSession, table: str, added: list[T.StructField]) -> None:
    """Append ``added`` columns to ``table`` in the given order."""
    if not added:
        return
    def definition(column: T.StructField) -> str:
        comment = column.metadata.get("comment", "").replace("\\", "\\\\").replace("'", "\\'")
        return f"{sinks.quote_part(column.name)} {column.dataType.simpleString()}" + (f" COMMENT '{comment}'" if comment else "")

    cols = ", ".join(map(definition, added))
    spark.sql(f"ALTER TABLE {sinks.quote(table)} ADD COLUMNS ({cols})")
    spark.catalog.refreshTable(table)


def convert_fields(rows: DataFrame, schema: T.StructType, fields: str = "fields",
                   keep: list[str] | None = None, required: list[str] | None = None) -> DataFrame:
    """Typed columns of ``schema`` read from the field map, plus ``convert_error``.

    ``convert_error`` names the first column whose text does not convert, or a
    ``required`` column that is NULL or absent; it is NULL for a row that fits.
    """
    keep = keep or []
    texts = {f.name: F.try_element_at(F.col(fields), F.lit(field_name(f))) for f in schema.fields}
    values = {f.name: from_text(texts[f.name], f.dataType) for f in schema.fields}
    problems: list[Column] = []
    for f in schema.fields:
        if required and f.name in required:
            problems.append(F.when(texts[f.name].isNull(), F.lit(f"required field {f.name} is NULL or absent")))
        problems.append(F.when(~converts(texts[f.name], values[f.name]),
                               F.concat(F.lit(f"field {f.name} is not a valid {f.dataType.simpleString()}: "),
                                        texts[f.name])))
    error = F.coalesce(*problems) if problems else F.lit(None).cast("string")
    staged = rows.select(*[F.col(c) for c in keep], F.col(fields))
    out = F.struct(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema.fields],
                   error.alias("convert_error"))
    return staged.select(*[F.col(c) for c in keep], F.inline(F.array(out)))


def conversion_error(fields: Column, hints: dict[str, str]) -> Column:
    """The first hinted field whose text does not convert to its type; NULL when all do."""
    problems = []
    for name, kind in hints.items():
        text = F.try_element_at(fields, F.lit(name))
        problems.append(F.when(~converts(text, from_text(text, kind)),
                               F.concat(F.lit(f"field {name} is not a valid {kind}: "), text)))
    return F.coalesce(*problems, F.lit(None).cast("string"))


def parse_schema_document(text: str) -> tuple[T.StructType, list[str]]:
    """A schema list ``[{name, type, mode}]`` (bare, or under ``"fields"`` or
    ``"BigQuery Schema"``) as a Spark schema and the names of its REQUIRED fields."""
    doc = json.loads(text)
    items = doc if isinstance(doc, list) else doc.get("BigQuery Schema", doc.get("fields"))
    fields, required = [], []
    for item in items:
        mode = (item.get("mode") or "NULLABLE").upper()
        dtype = spark_type(item["type"])
        if mode == "REPEATED":
            dtype = T.ArrayType(dtype)
        fields.append(T.StructField(item["name"], dtype, mode != "REQUIRED"))
        if mode == "REQUIRED":
            required.append(item["name"])
    return T.StructType(fields), required


def read_schema_file(spark: SparkSession, path: str) -> tuple[T.StructType, list[str]]:
    """:func:`parse_schema_document` of a small JSON schema file on any Spark file system."""
    text = spark.read.text(path, wholetext=True).first()[0]
    return parse_schema_document(text)
