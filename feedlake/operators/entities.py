"""Keyed-entity operators: parse exports, split failures, detect duplicate keys,
convert table rows, upsert and delete by key, and profile shapes.

Keys are compared through one canonical text (namespace plus the whole path), so
joins and groupings on keys are plain equi-joins on a string column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import entities as EF

ENTITY_COLUMNS = ["project", "namespace", "path", "properties"]
KEYLESS_ERROR = "Datastore Entity Without Key"
DUPLICATE_ERROR = "Duplicate Datastore Key"


def parse_entities(lines: DataFrame, text: str = "entity_json", blank_project: bool = True) -> DataFrame:
    """Add the parsed entity columns ``ok, keyed, project, namespace, path, properties``."""
    staged = lines.select("*", EF.parse_entity(F.col(text), blank_project).alias("_e"))
    return staged.select(*lines.columns, "_e.*")


def with_key(entities: DataFrame) -> DataFrame:
    return entities.withColumn("key", EF.key_text(F.col("namespace"), F.col("path")))


def keyless_errors(parsed: DataFrame) -> DataFrame:
    """Parsed rows with ``keyless`` and the keyless error message (ok rows only)."""
    ok = parsed.where(F.col("ok"))
    return ok.select("*", (~F.col("keyed")).alias("keyless"),
                     F.when(~F.col("keyed"), F.lit(KEYLESS_ERROR)).alias("error_message"))


def mark_duplicate_keys(keyed: DataFrame, key: str = "key") -> DataFrame:
    """Add ``duplicate`` (true for every copy of a key occurring more than once) and its error.

    Keys are counted with a partial aggregation and joined back; a key holding many
    rows is split by adaptive skew-join handling rather than gathered in one window.
    """
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    joined = keyed.join(counts, key, "left")
    dup = F.col("_copies") > 1
    return joined.withColumn("duplicate", dup).withColumn(
        "error_message", F.when(dup, F.lit(DUPLICATE_ERROR))
    ).drop("_copies")


def accepted_entities(parsed: DataFrame, carry: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split parsed entity lines into accepted entities and error records.

    Errors: lines that are not entity JSON, keyless entities, and every copy of a key
    that occurs more than once; each error record keeps the ``carry`` columns. Accepted
    rows are ``key`` plus the entity columns.
    """
    keyed = with_key(parsed.where(F.col("ok") & F.col("keyed")))
    marked = mark_duplicate_keys(keyed)
    accepted = marked.where(~F.col("duplicate")).select("key", *ENTITY_COLUMNS)
    broken = parsed.where(~F.col("ok") | ~F.col("keyed")).select(
        *carry, F.when(~F.col("ok"), F.lit("Unparseable entity JSON")).otherwise(F.lit(KEYLESS_ERROR)).alias("error")
    )
    duplicates = marked.where(F.col("duplicate")).select(*carry, F.col("error_message").alias("error"))
    return accepted, broken.unionByName(duplicates)


def upsert(store: DataFrame, batch: DataFrame, key: str = "key") -> DataFrame:
    """The store with every ``batch`` entity written: replacing equal keys, adding new ones."""
    return store.join(batch.select(key), key, "left_anti").unionByName(batch.select(*store.columns))


def batch_outcomes(store: DataFrame, parsed: DataFrame, carry: list[str]) -> DataFrame:
    """One import batch beside the store, in one join: ``(key, *ENTITY_COLUMNS, *carry, outcome)``.

    Rows of the new store are ``kept``, ``inserted`` or ``replaced``. The batch's other lines are
    ``unparseable``, ``keyless`` or, all copies of a key that it holds more than once, ``duplicated``.
    """
    key = F.when(F.col("ok") & F.col("keyed"), EF.key_text(F.col("namespace"), F.col("path")))
    marked = mark_duplicate_keys(parsed.withColumn("key", key))
    rejected = F.when(~F.col("ok"), "unparseable").when(~F.col("keyed"), "keyless").when(F.col("duplicate"), "duplicated")
    lines = marked.withColumn("rejected", rejected).select(
        F.when(F.col("rejected").isNull(), F.col("key")).alias("key"), F.struct(*ENTITY_COLUMNS).alias("new"), "rejected", *carry)
    joined = store.select("key", F.struct(*ENTITY_COLUMNS).alias("old")).join(lines, "key", "full_outer")
    change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "inserted").otherwise("replaced")
    return joined.withColumn("entity", F.coalesce("new", "old")).select(
        "key", "entity.*", *carry, F.coalesce("rejected", change).alias("outcome"))


def delete_keys(store: DataFrame, keys: DataFrame, key: str = "key") -> DataFrame:
    """The store without the entities whose keys appear in ``keys``."""
    return store.join(keys.select(key).distinct(), key, "left_anti")


def store_view(store: DataFrame) -> DataFrame:
    """Stored entities as ``project, namespace, path, property_names``."""
    return store.select("project", "namespace", "path", EF.property_names(F.col("properties")).alias("property_names"))


def entities_as_json(store: DataFrame) -> DataFrame:
    """Each stored entity as compact proto3 JSON, with its last path element's kind."""
    return store.select(
        EF.entity_json(F.col("project"), F.col("namespace"), F.col("path"), F.col("properties")).alias("entity_json"),
        F.element_at(F.col("path"), -1)["kind"].alias("kind"),
    )


def shape_census(parsed_ok: DataFrame) -> DataFrame:
    """Entities per distinct property shape (partial aggregation before the shuffle)."""
    return parsed_ok.groupBy(EF.entity_shape(F.col("properties")).alias("shape")).agg(
        F.count(F.lit(1)).alias("count")
    )


# ---------------------------------------------------------------------------
# Table rows -> entities


def property_values(rows: DataFrame, id_cols: list[str], skip: list[str]) -> DataFrame:
    """One row per input row and column (other than ``skip``): the column's property value.

    ``(*id_cols, column_name, value_type, value, exclude_from_indexes, error)``.
    """
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), EF.property_value(F.col(f.name), f.name, f.dataType).alias("p"))
        for f in rows.schema.fields if f.name not in skip
    ]
    exploded = rows.select(*id_cols, F.inline(F.array(*entries)))
    return exploded.select(*id_cols, "column_name", "p.value_type", "p.value", "p.exclude_from_indexes", "p.error")


def rows_to_entities(rows: DataFrame, key_column: str, kind: str, namespace: str | None = None,
                     project: str = "") -> DataFrame:
    """Table rows as entities named by ``key_column``, other columns as properties.

    Columns are checked in table order; the first failing column's message becomes
    ``cause`` and the entity is then keyless (NULL key and properties). Adds:
    ``key_name``, ``namespace``, ``path``, ``properties`` (tagged JSON),
    ``property_names``, ``exclude_from_indexes`` and ``cause``.
    """
    checks = []
    props = []
    for f in rows.schema.fields:
        if f.name == key_column:
            checks.append(EF.key_error(F.col(f.name), f.name, f.dataType))
        else:
            p = EF.property_value(F.col(f.name), f.name, f.dataType)
            checks.append(p["error"])
            props.append((f.name, p))
    if key_column not in rows.columns:
        checks.insert(0, F.lit(f"Column [{key_column}] not found."))
    cause = F.coalesce(*checks)
    ok = cause.isNull()
    names = sorted(n for n, _ in props)
    prop_map = F.create_map(*[x for n, p in sorted(props) for x in (F.lit(n), EF.tagged_json(p))]) if props \
        else F.create_map().cast("map<string,string>")
    excluded = F.array_sort(F.filter(
        F.array(*[F.when(p["exclude_from_indexes"], F.lit(n)) for n, p in props]), lambda x: x.isNotNull()
    )) if props else F.array().cast("array<string>")
    key_name = F.col(key_column).cast("string") if key_column in rows.columns else F.lit(None).cast("string")
    path = F.array(F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("bigint").alias("id"), key_name.alias("name")))
    return rows.select(
        "*",
        F.when(ok, key_name).alias("key_name"),
        F.when(ok, F.lit(project)).alias("project"),
        F.when(ok, F.lit(namespace or "")).alias("namespace"),
        F.when(ok, path.cast(EF.PATH_TYPE)).alias("path"),
        F.when(ok, prop_map).alias("properties"),
        F.when(ok, F.array(*[F.lit(n) for n in names]).cast(T.ArrayType(T.StringType()))).alias("property_names"),
        F.when(ok, excluded).alias("exclude_from_indexes"),
        cause.alias("cause"),
    )
