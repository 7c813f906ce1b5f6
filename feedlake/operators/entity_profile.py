"""Which value types the properties of schemaless entities hold, at every depth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.entities import VALUE_TAGS
from feedlake.session import run_folder

ELEMENT = "[]"
_ENTITY, _ARRAY = "ENTITY_VALUE", "ARRAY_VALUE"
_JSON_MAP = "map<string,string>"


def _tag(typed: Column) -> Column:
    """The type name of a tagged value, read as a map from its tag to the value."""
    tags = {"entityValue": _ENTITY, "arrayValue": _ARRAY} | VALUE_TAGS
    found = [F.when(F.map_contains_key(typed, tag), F.lit(name)) for tag, name in tags.items()]
    return F.coalesce(*found, F.lit("UNKNOWN_VALUE"))


def _tagged_level(values: DataFrame) -> DataFrame:
    """Values of one depth, written and read back: their tags, and the JSON text of those that hold others."""
    typed = values.withColumn("typed", F.from_json("value", _JSON_MAP))
    inner = F.coalesce(F.element_at("typed", "entityValue"), F.element_at("typed", "arrayValue"))
    level = typed.select("entity", "kind", "path", _tag(F.col("typed")).alias("tag"), inner.alias("inner"))
    folder = run_folder(values.sparkSession, "entity_values")
    level.write.parquet(folder)
    return values.sparkSession.read.schema(level.schema).parquet(folder)


def _held_values(level: DataFrame) -> DataFrame:
    """The values one step further down: properties of nested entities and elements of arrays."""
    properties = F.from_json("inner", f"properties {_JSON_MAP}")["properties"]
    elements = F.from_json("inner", "values array<string>")["values"]
    named = F.transform(F.map_entries(properties), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    numbered = F.transform(elements, lambda v: F.struct(F.lit(ELEMENT).alias("name"), v.alias("value")))
    held = F.when(F.col("tag") == _ENTITY, named).when(F.col("tag") == _ARRAY, numbered)
    found = level.where("inner IS NOT NULL").select("entity", "kind", "path", F.inline(held))
    return found.withColumn("path", F.concat("path", F.array("name"))).drop("name")


def property_profile(entities: DataFrame) -> DataFrame:
    """``(kind, path, tag, value_count, entity_count)``: how often each type occurs at each property path.

    ``entities`` has ``path`` and ``properties`` as :func:`feedlake.functions.entities.parse_entity` gives
    them. ``path`` lists the names down to the value, ``[]`` standing for an array's elements. Nested
    values are unfolded one depth at a time, each a table of its own, until none holds another.
    """
    kind = F.try_element_at("path", F.lit(-1))["kind"].alias("kind")
    top = entities.select(F.monotonically_increasing_id().alias("entity"), kind, F.explode("properties").alias("name", "value"))
    values, counts = top.withColumn("path", F.array("name")).drop("name"), []
    while True:
        level = _tagged_level(values)
        same = ["kind", "path", "tag"]
        per_entity = level.groupBy(*same, "entity").agg(F.count(F.lit(1)).alias("n"))
        counts.append(per_entity.groupBy(*same).agg(F.sum("n").alias("value_count"), F.count(F.lit(1)).alias("entity_count")))
        values = _held_values(level)
        if values.isEmpty():
            return reduce(DataFrame.unionAll, counts)
