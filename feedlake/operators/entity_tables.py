"""Schemaless entities as analytics tables, one per namespace and kind.

The columns come from the data: a property whose values all have one scalar tag gets its type,
any other is text. Names that differ only in case are different columns, so the tables are
written and read with ``spark.sql.caseSensitive`` on.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.sources import sinks

COLUMN_TYPES = {
    "integerValue": "bigint", "doubleValue": "double", "stringValue": "string", "booleanValue": "boolean",
    "timestampValue": "timestamp",
}
# The column of an entity's key path. Properties can't be named like this.
KEY_COLUMN = "__key__"
SUMMARY = "namespace string, kind string, property string, column_type string, rows bigint, filled bigint"


def _tag(value: Column) -> Column:
    """The tag of a property's JSON value; other members, such as index settings, are no tags."""
    return F.get(F.filter(F.json_object_keys(value), lambda name: name.endswith("Value")), 0)


def _text(value: Column) -> Column:
    """A property's value as text, lists and nested entities as JSON; NULL for the null value."""
    tag = _tag(value)
    return F.when(tag != "nullValue", F.element_at(F.from_json(value, "map<string,string>"), tag))


def property_columns(entities: DataFrame) -> DataFrame:
    """``(namespace, kind, property, column_type)`` for every property of each namespace and kind.

    A value that its column's type can't hold makes the column text, so none is lost.
    """
    kind = F.element_at("path", -1)["kind"]
    values = entities.select("namespace", kind.alias("kind"), F.explode("properties").alias("property", "value"))
    text = _text(F.col("value"))
    tagged = values.select("namespace", "kind", "property", _tag(F.col("value")).alias("tag"), text.alias("text"))
    held = F.lit(False)
    for tag, dtype in COLUMN_TYPES.items():
        held = F.when(F.col("tag") == tag, F.col("text").try_cast(dtype).isNotNull()).otherwise(held)
    found = tagged.groupBy("namespace", "kind", "property").agg(
        F.collect_set(F.when(F.col("tag") != "nullValue", F.col("tag"))).alias("tags"),
        F.bool_and(held | (F.col("tag") == "nullValue")).alias("held"),
    )
    types = F.create_map(*[F.lit(x) for pair in COLUMN_TYPES.items() for x in pair])
    own = F.when((F.size("tags") == 1) & F.col("held"), F.try_element_at(types, F.get("tags", 0)))
    return found.select("namespace", "kind", "property", F.coalesce(own, F.lit("string")).alias("column_type"))


def write_entity_tables(entities: DataFrame, root: str, prefix: str) -> dict[tuple[str, str], str]:
    """Write one table per namespace and kind; returns the catalog name of each.

    The entities are first split into a folder per table. Each table is then written from its own folder,
    with the key path and one typed column per property.
    """
    spark = entities.sparkSession
    kind = F.element_at("path", -1)["kind"]
    names = F.sha1(F.to_json(F.struct("namespace", kind.alias("kind")), {"ignoreNullFields": "false"}))
    location = f"{root.rstrip('/')}/{prefix}entities"
    entities.select("namespace", "path", "properties", names.alias("name")).write.partitionBy("name").parquet(location)
    split = spark.read.schema(T.StructType([entities.schema[c] for c in ("namespace", "path", "properties")] + [
        T.StructField("name", T.StringType())])).parquet(location)

    columns: dict[tuple, list] = {}
    for row in property_columns(split).collect():  # as many rows as the tables have columns
        columns.setdefault((row.namespace, row.kind), []).append((row.property, row.column_type))
    tables = {}
    with sinks.session_setting(spark, "spark.sql.caseSensitive", "true"):
        for row in split.select("name", "namespace", kind.alias("kind")).distinct().collect():
            found = sorted(columns.get((row.namespace, row.kind), []))
            value = {name: _text(F.try_element_at("properties", F.lit(name))) for name, _ in found}
            own = split.where(F.col("name") == row.name).select(
                F.col("path").alias(KEY_COLUMN), *[value[name].cast(dtype).alias(name) for name, dtype in found]
            )
            table = tables[row.namespace, row.kind] = f"{prefix}{row.name}"
            sinks.replace_table(own, table, root)
    return tables


def summarize_entity_tables(spark: SparkSession, tables: dict[tuple[str, str], str]) -> DataFrame:
    """For each table's property columns: type, rows of the table, and rows where the column is filled."""
    found = []
    with sinks.session_setting(spark, "spark.sql.caseSensitive", "true"):
        for (namespace, kind), table in tables.items():
            written = spark.table(table)
            fields = [f for f in written.schema.fields if f.name != KEY_COLUMN]
            counts = written.agg(F.count(F.lit(1)), *[F.count(sinks.quote_part(f.name)) for f in fields]).first()
            found += [(namespace, kind, f.name, f.dataType.simpleString(), counts[0], n) for f, n in zip(fields, counts[1:])]
    return spark.createDataFrame(found, SUMMARY)
