"""Column expressions for keyed entities: proto3 JSON in and out, property values, shapes.

An entity has a key -- project, namespace and a path of ``{kind, id or name}`` elements
-- and schemaless properties. Property values keep their tagged JSON form
(``{"integerValue":"7"}``, ``{"entityValue":{"properties":{...}}}``...), because
nested entities can recurse and a Spark struct cannot. Stored entities therefore are:

    project string, namespace string,
    path array<struct<kind string, id bigint, name string>>,
    properties map<string, string>      -- name -> tagged JSON text
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.json import is_json_object
from feedlake.functions.time import utc_text

PATH_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
]))

# How proto3 JSON entities are read: ids as text (quoted 64-bit integers), values as raw JSON.
ENTITY_JSON_SCHEMA = (
    "key struct<partitionId: struct<projectId: string, namespaceId: string>, "
    "path: array<struct<kind: string, id: string, name: string>>>, "
    "properties map<string, string>, _corrupt_record string"
)

# Largest string, in UTF-8 bytes, that can name an entity or be indexed.
MAX_INDEXED_BYTES = 1500

# Value tags of entity properties and the type names a shape reports for them.
VALUE_TAGS = {
    "nullValue": "NULL_VALUE",
    "booleanValue": "BOOLEAN_VALUE",
    "integerValue": "INTEGER_VALUE",
    "doubleValue": "DOUBLE_VALUE",
    "timestampValue": "TIMESTAMP_VALUE",
    "stringValue": "STRING_VALUE",
    "keyValue": "KEY_VALUE",
    "blobValue": "BLOB_VALUE",
    "geoPointValue": "GEO_POINT_VALUE",
}


def parse_entity(text: Column, blank_project: bool = True) -> Column:
    """Entity JSON text as ``struct<ok, keyed, project, namespace, path, properties>``.

    ``ok`` is false for text that is not one JSON object of the entity form, such as one whose
    ``key`` or ``properties`` is no object; every other field is then NULL. A keyless entity has NULL project, namespace and path. Ids are
    read from their quoted text as 64-bit integers. ``blank_project`` sets the project
    to ``''`` as an import does.
    """
    # Naming the column keeps Spark from reading it without the others, which would never find a fault.
    doc = F.from_json(text, ENTITY_JSON_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt_record"})
    tagged = F.forall(F.map_values(doc["properties"]), lambda value: value.isNull() | value.startswith("{"))
    ok = is_json_object(text) & doc["_corrupt_record"].isNull() & F.coalesce(tagged, F.lit(True))
    key = doc["key"]
    keyed = ok & key.isNotNull()
    path = F.transform(key["path"], lambda e: F.struct(
        e["kind"].alias("kind"),
        F.when(e["id"].rlike(r"^[+-]?[0-9]+\z"), e["id"].try_cast("bigint")).alias("id"),
        e["name"].alias("name"),
    ))
    project = F.lit("") if blank_project else key["partitionId"]["projectId"]
    return F.struct(
        ok.alias("ok"),
        F.when(ok, keyed).alias("keyed"),
        F.when(keyed, project).alias("project"),
        F.when(keyed, F.coalesce(key["partitionId"]["namespaceId"], F.lit(""))).alias("namespace"),
        F.when(keyed, F.coalesce(path, F.array().cast(PATH_TYPE))).alias("path"),
        F.when(ok, F.coalesce(doc["properties"], F.create_map().cast("map<string,string>"))).alias("properties"),
    )


def key_text(namespace: Column, path: Column) -> Column:
    """One comparable text per key (namespace and whole path, case kept)."""
    return F.to_json(F.struct(namespace.alias("n"), path.alias("p")), {"ignoreNullFields": "false"})


def property_names(properties: Column) -> Column:
    return F.array_sort(F.map_keys(properties))


def entity_json(project: Column, namespace: Column, path: Column, properties: Column) -> Column:
    """Compact proto3 JSON of an entity: quoted ids, namespace only when not empty,
    properties as their tagged values."""
    key = F.struct(
        F.struct(project.alias("projectId"),
                 F.when(namespace != "", namespace).alias("namespaceId")).alias("partitionId"),
        F.transform(path, lambda e: F.struct(
            e["kind"].alias("kind"), e["id"].cast("string").alias("id"), e["name"].alias("name")
        )).alias("path"),
    )
    props = F.transform_values(properties, lambda k, v: F.parse_json(v))
    return F.to_json(F.struct(key.alias("key"), props.alias("properties")))


def _canonical(shape) -> str:
    return json.dumps(shape, separators=(",", ":"), ensure_ascii=False)


def _value_shape(value):
    if not isinstance(value, dict):
        return "UNKNOWN_VALUE"
    if "entityValue" in value:
        return _properties_shape((value["entityValue"] or {}).get("properties") or {})
    if "arrayValue" in value:
        elements = [_value_shape(v) for v in ((value["arrayValue"] or {}).get("values") or [])]
        distinct = {_canonical(e): e for e in elements}
        groups = [
            sorted(k for k, e in distinct.items() if isinstance(e, dict)),
            sorted(k for k, e in distinct.items() if isinstance(e, str)),
            sorted(k for k, e in distinct.items() if isinstance(e, list)),
        ]
        return [distinct[k] for group in groups for k in group]
    for tag, name in VALUE_TAGS.items():
        if tag in value:
            return name
    return "UNKNOWN_VALUE"


def _properties_shape(properties: dict) -> dict:
    return {name: _value_shape(properties[name]) for name in sorted(properties)}


def shape_of_properties(properties: dict) -> str:
    """Canonical shape JSON of a property dict (names sorted by code point; arrays as the
    distinct shapes of their elements: entity shapes, then tags, then array shapes)."""
    return _canonical(_properties_shape(properties))


@F.pandas_udf(T.StringType())
def entity_shape(properties: pd.Series) -> pd.Series:
    """Shape JSON of each entity's properties (a map of tagged JSON texts).

    Shapes recurse through nested entities and arrays to any depth, which SQL
    expressions cannot, so this one step runs in Python on Arrow batches.
    """
    def one(props):
        if props is None:
            return None
        items = props.items() if isinstance(props, dict) else props
        return shape_of_properties({k: json.loads(v) if v is not None else None for k, v in items})

    return properties.map(one)


# ---------------------------------------------------------------------------
# Typed columns -> property values


def warehouse_type(dtype: T.DataType) -> str:
    """The warehouse type name reported in conversion errors."""
    if isinstance(dtype, T.StringType):
        return "STRING"
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return "INTEGER"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return "FLOAT"
    if isinstance(dtype, T.BooleanType):
        return "BOOLEAN"
    if isinstance(dtype, T.TimestampType):
        return "TIMESTAMP"
    if isinstance(dtype, T.TimestampNTZType):
        return "DATETIME"
    if isinstance(dtype, T.DateType):
        return "DATE"
    if isinstance(dtype, T.BinaryType):
        return "BYTES"
    if isinstance(dtype, T.StructType):
        return "RECORD"
    if isinstance(dtype, T.ArrayType):
        return "ARRAY"
    return dtype.simpleString().upper()


_KEY_TYPES = {"STRING", "INTEGER", "FLOAT", "BOOLEAN", "TIMESTAMP", "DATE", "DATETIME"}


def key_error(value: Column, name: str, dtype: T.DataType) -> Column:
    """Why a column value cannot name an entity: NULL, over 1,500 UTF-8 bytes, or an
    unsupported type; NULL when it can."""
    wtype = warehouse_type(dtype)
    err = F.when(value.isNull(), F.lit(f"Column [{name}] with NULL value cannot be set as Entity name."))
    if wtype == "STRING":
        err = err.when(F.octet_length(value) > MAX_INDEXED_BYTES,
                       F.lit(f"Column [{name}] exceeding {MAX_INDEXED_BYTES} bytes cannot be set as Entity name."))
    if wtype not in _KEY_TYPES:
        err = err.otherwise(F.lit(f"Column [{name}] of type {wtype} cannot be set as Entity name."))
    return err


def plain_decimal(value: Column) -> Column:
    """A double's shortest decimal text without an exponent: ``0.0001``, not ``1.0E-4``."""
    text = value.cast("string")
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    power = F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).try_cast("int")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 2, F.length(digits)), "0")
    large = F.concat(sign, F.substring(padded, F.lit(1), power + 1), F.lit("."),
                     F.substring(padded, power + 2, F.length(padded)))
    return F.when(power < 0, small).when(power >= 0, large).otherwise(text)


def property_value(value: Column, name: str, dtype: T.DataType) -> Column:
    """``struct<value_type, value, exclude_from_indexes, error>`` for one typed value.

    NULL of any type is ``NULL_VALUE``. Strings over 1,500 bytes are kept but excluded
    from indexes; timestamps are cut toward zero to milliseconds; dates and datetimes
    become strings; other types are errors.
    """
    wtype = warehouse_type(dtype)
    vtype: Column
    text: Column
    exclude = F.lit(False)
    err = F.lit(None).cast("string")
    if wtype == "STRING":
        vtype, text = F.lit("STRING_VALUE"), value
        exclude = F.coalesce(F.octet_length(value) > MAX_INDEXED_BYTES, F.lit(False))
    elif wtype == "INTEGER":
        vtype, text = F.lit("INTEGER_VALUE"), value.cast("string")
    elif wtype == "FLOAT":
        vtype, text = F.lit("DOUBLE_VALUE"), plain_decimal(value.cast("double"))
    elif wtype == "BOOLEAN":
        vtype, text = F.lit("BOOLEAN_VALUE"), value.cast("string")
    elif wtype == "TIMESTAMP":
        millis = (F.unix_micros(value) / F.lit(1000)).cast("long")
        vtype, text = F.lit("TIMESTAMP_VALUE"), utc_text(F.timestamp_millis(millis), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    elif wtype in ("DATE", "DATETIME"):
        vtype, text = F.lit("STRING_VALUE"), value.cast("string")
    else:
        vtype, text = F.lit(None).cast("string"), F.lit(None).cast("string")
        err = F.lit(f"Column [{name}] of type [{wtype}] not supported.")
    is_null = value.isNull()
    return F.struct(
        F.when(is_null, F.lit("NULL_VALUE")).otherwise(vtype).alias("value_type"),
        F.when(~is_null, text).alias("value"),
        F.when(is_null, F.lit(False)).otherwise(exclude).alias("exclude_from_indexes"),
        F.when(~is_null, err).alias("error"),
    )


def tagged_json(prop: Column) -> Column:
    """A :func:`property_value` struct as tagged proto3 JSON text (64-bit integers quoted)."""
    vt, v = prop["value_type"], prop["value"]
    tagged = F.to_json(F.struct(
        F.when(vt == "STRING_VALUE", v).alias("stringValue"),
        F.when(vt == "INTEGER_VALUE", v).alias("integerValue"),
        F.when(vt == "DOUBLE_VALUE", v.try_cast("double")).alias("doubleValue"),
        F.when(vt == "BOOLEAN_VALUE", v.try_cast("boolean")).alias("booleanValue"),
        F.when(vt == "TIMESTAMP_VALUE", v).alias("timestampValue"),
        F.when(prop["exclude_from_indexes"], F.lit(True)).alias("excludeFromIndexes"),
    ))
    return F.when(vt == "NULL_VALUE", F.lit('{"nullValue":null}')).when(vt.isNotNull(), tagged)
