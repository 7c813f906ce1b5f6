"""Entity jobs: import, upsert, delete and export of keyed entities, row conversion,
and shape profiling.

Inputs: ``entity_exports`` (one proto3 JSON entity per line) and ``instruments``
(typed rows turned into entities named by ticker). The entity store is a Parquet
table of ``key, project, namespace, path, properties``; every write publishes a new
version of it, so a failed job leaves the previous store readable.
"""

from __future__ import annotations

import os.path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import entities as EF
from feedlake.operators import entities as ops
from feedlake.operators import entity_profile
from feedlake.operators.entity_tables import summarize_entity_tables, write_entity_tables
from feedlake.session import run_folder, unique_name
from feedlake.sources import sinks
from feedlake.sources.tables import read_query, read_table, spread

STORE_PROJECT = "desk-prod"
LINE_COLUMNS = ["source_file", "line_no"]
PATH_VIEW = ["source_file", "line_no", "ok", "project", "namespace", "path"]


def exports(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "entity_exports"))


def parsed_exports(spark: SparkSession, folder: str, blank_project: bool = True) -> DataFrame:
    return ops.parse_entities(exports(spark, folder), blank_project=blank_project)


# ---------------------------------------------------------------------------
# Parsing and splitting


def json_to_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Each exported line as an entity with a blanked project, or not ok."""
    parsed = parsed_exports(spark, folder)
    return parsed.select(*PATH_VIEW, F.when(F.col("ok"), EF.property_names(F.col("properties"))).alias("property_names"))


def json_to_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Only the key of each exported line, with the project as written."""
    parsed = parsed_exports(spark, folder, blank_project=False)
    return parsed.select("source_file", "line_no", "project", "namespace", "path")


def split_keyless(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed entities flagged keyless (error output) or keyed (passed on)."""
    return ops.keyless_errors(parsed_exports(spark, folder)).select(*LINE_COLUMNS, "keyless", "error_message")


def split_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed entities flagged when their key occurs more than once (every copy rejected)."""
    parsed = parsed_exports(spark, folder)
    keyed = ops.with_key(parsed.where(F.col("ok") & F.col("keyed")))
    return ops.mark_duplicate_keys(keyed).select(*LINE_COLUMNS, "duplicate", "error_message")


def entity_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed entity's canonical property shape."""
    ok = parsed_exports(spark, folder).where(F.col("ok"))
    return ok.select(*LINE_COLUMNS, EF.entity_shape(F.col("properties")).alias("shape"))


def entity_schema_census(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per distinct property shape."""
    return ops.shape_census(parsed_exports(spark, folder).where(F.col("ok")))


def property_profile(spark: SparkSession, folder: str) -> DataFrame:
    """For each kind and property path, at any depth, which value types occur and how often."""
    return entity_profile.property_profile(parsed_exports(spark, folder).where(F.col("ok")))


# ---------------------------------------------------------------------------
# The entity store


def import_batch(parsed: DataFrame, project: str = STORE_PROJECT) -> tuple[DataFrame, DataFrame]:
    """Accepted entities of one import batch (project set to the store's) and its error
    records (file, line, reason and the original JSON text)."""
    accepted, errors = ops.accepted_entities(parsed, [*LINE_COLUMNS, "entity_json"])
    return accepted.withColumn("project", F.lit(project)), errors


def write_errors(errors: DataFrame, table: str, root: str) -> None:
    """Append error records to the job's error table (created on first use)."""
    sinks.append_table(errors, table, root)


def write_store(store: DataFrame, table: str, root: str) -> DataFrame:
    """Publish ``store`` as the new contents of the store table."""
    return sinks.replace_table(store.select("key", *ops.ENTITY_COLUMNS), table, root)


def _import_store(spark: SparkSession, folder: str, where=None) -> tuple[str, str, DataFrame]:
    parsed = parsed_exports(spark, folder)
    if where is not None:
        parsed = parsed.where(where)
    accepted, errors = import_batch(parsed)
    root = run_folder(spark, "entities")
    table = unique_name("entity_store")
    write_errors(errors, f"{table}_errors", root)
    store = write_store(accepted, table, root)
    return table, root, store


def import_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Whole import: parse, set aside broken, keyless and duplicated entities, upsert the rest."""
    _, _, store = _import_store(spark, folder)
    return ops.store_view(store)


def entities_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The imported entities as one typed table per namespace and kind; what each column holds."""
    _, root, store = _import_store(spark, folder)
    return summarize_entity_tables(spark, write_entity_tables(store, root, unique_name("entities") + "_"))


def _batch(n: int):
    return F.col("source_file").endswith(f"-{n:02d}.json")


def upsert_entities(spark: SparkSession, folder: str) -> DataFrame:
    """A second import batch written over a store holding the first, replacing equal keys."""
    table, root, store = _import_store(spark, folder, _batch(0) | _batch(1))
    second, errors = import_batch(parsed_exports(spark, folder).where(_batch(2) | _batch(3)))
    write_errors(errors, f"{table}_errors", root)
    updated = write_store(ops.upsert(store, second), table, root)
    return ops.store_view(updated)


ENTITY_OUTCOMES, ERROR_OUTCOMES = ["inserted", "replaced", "kept"], ["unparseable", "keyless", "duplicated"]
RUN_COUNTS = "batch string, lines bigint, unparseable bigint, keyless bigint, duplicated bigint, inserted bigint, " \
             "replaced bigint, stored bigint"


def published_runs(spark: SparkSession, table: str) -> DataFrame:
    """What each run so far did to the entity store ``table``; the counts lie beside its entities."""
    return spark.read.schema(RUN_COUNTS).parquet(f"{os.path.dirname(sinks.table_location(spark, table))}/runs")


def import_run(spark: SparkSession, parsed: DataFrame, batch: str, table: str, root: str) -> None:
    """Import one batch of parsed lines into the entity store ``table``, created if missing.

    The new store, the rejected lines and the counts come from one pass over the data: Spark counts
    the rows as they are written. Entities and counts appear together when the table is pointed at
    them; a run that fails before leaves neither, and can be repeated.
    """
    exists = spark.catalog.tableExists(table)
    parsed = parsed.withColumn("project", F.when(F.col("keyed"), F.lit(STORE_PROJECT)))
    store = spark.table(table) if exists else parsed.select(F.lit("").alias("key"), *ops.ENTITY_COLUMNS).limit(0)
    outcomes = ops.batch_outcomes(store, parsed, [*LINE_COLUMNS, "entity_json"])
    seen = Observation()
    counted = outcomes.observe(seen, *[F.count_if(F.col("outcome") == o).alias(o) for o in ENTITY_OUTCOMES + ERROR_OUTCOMES])
    part = F.when(F.col("outcome").isin(ENTITY_OUTCOMES), "entities").otherwise("errors")
    version = sinks.write_split(counted.withColumn("error", F.col("outcome")).withColumn("outcome", part), root, table)

    n = seen.get
    row = (batch, n["inserted"] + n["replaced"] + sum(n[o] for o in ERROR_OUTCOMES), *(n[o] for o in ERROR_OUTCOMES),
           n["inserted"], n["replaced"], sum(n[o] for o in ENTITY_OUTCOMES))
    runs = spark.createDataFrame([row], RUN_COUNTS)
    (published_runs(spark, table).unionAll(runs) if exists else runs).write.parquet(f"{version}/runs")
    errors = T.StructType([outcomes.schema[c] for c in (*LINE_COLUMNS, "entity_json")] + [T.StructField("error", T.StringType())])
    sinks.attach_batch(spark, f"{table}_errors", errors, root, batch.replace("'", ""), sinks.outcome_folder(version, "errors"))
    sinks.point_table(spark, table, sinks.outcome_folder(version, "entities"), outcomes.select("key", *ops.ENTITY_COLUMNS).schema)


def import_entity_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The exported files imported batch by batch into one store; what each run stored, replaced and rejected.

    A file's batch is what follows the last ``-`` of its name.
    """
    lines = exports(spark, folder).withColumn("batch", F.substring_index("source_file", "-", -1))
    root, table = run_folder(spark, "entity_batches"), unique_name("entity_store")
    for (batch,) in sorted(lines.select("batch").where("batch IS NOT NULL").distinct().collect()):
        import_run(spark, ops.parse_entities(lines.where(F.col("batch") == batch)), batch, table, root)
    return published_runs(spark, table) if spark.catalog.tableExists(table) else spark.createDataFrame([], RUN_COUNTS)


def delete_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The store after deleting every entity whose key appears in one export file set."""
    table, root, store = _import_store(spark, folder)
    keys = ops.parse_entities(exports(spark, folder).where(_batch(3)), blank_project=False)
    unusable = keys.where(~F.col("ok") | ~F.col("keyed")).select(
        *LINE_COLUMNS, F.when(~F.col("ok"), F.lit("Unparseable entity JSON"))
        .otherwise(F.lit(ops.KEYLESS_ERROR)).alias("error"), "entity_json")
    write_errors(unusable, f"{table}_delete_errors", root)
    usable = ops.with_key(keys.where(F.col("ok") & F.col("keyed") & (F.col("project") == STORE_PROJECT)))
    updated = write_store(ops.delete_keys(store, usable), table, root)
    return ops.store_view(updated)


def entities_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored entity as compact proto3 JSON text."""
    _, _, store = _import_store(spark, folder)
    return ops.entities_as_json(store)


def export_entities(spark: SparkSession, folder: str, namespace: str = "equities",
                    kind: str = "Instrument") -> DataFrame:
    """Entities of one namespace and kind written as JSON lines; the lines read back."""
    _, root, store = _import_store(spark, folder)
    chosen = store.where((F.col("namespace") == namespace) & (F.element_at("path", -1)["kind"] == kind))
    out = f"{root}/export"
    ops.entities_as_json(chosen).select("entity_json").write.text(out)
    lines = spark.read.text(out).select(F.col("value").alias("entity_json"))
    parsed = ops.parse_entities(lines, blank_project=False)
    return parsed.select("entity_json", F.element_at("path", -1)["kind"].alias("kind"))


# ---------------------------------------------------------------------------
# Table rows -> entities

INSTRUMENT_KIND = "Instrument"
INSTRUMENT_NAMESPACE = "equities"


def instruments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "instruments")


def validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each instrument's ticker can name an entity."""
    rows = instruments(spark, folder)
    dtype = rows.schema["ticker"].dataType
    return rows.select("instrument_id", EF.key_error(F.col("ticker"), "ticker", dtype).alias("key_error"))


def to_property_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every instrument column other than the ticker as an entity property value."""
    return ops.property_values(instruments(spark, folder), ["instrument_id"], skip=["ticker"])


def rows_to_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Instrument rows as entities named by ticker; failing rows as keyless error entities."""
    ent = ops.rows_to_entities(instruments(spark, folder), "ticker", INSTRUMENT_KIND, INSTRUMENT_NAMESPACE)
    return ent.select("instrument_id", "key_name", "property_names", "exclude_from_indexes", "cause")


def query_to_entities(spark: SparkSession, folder: str, query: str = "SELECT * FROM instruments WHERE active"
                      ) -> DataFrame:
    """A SQL query's rows turned into entities, with keyless error entities flagged."""
    rows = read_query(spark, query, {"instruments": instruments(spark, folder)})
    ent = ops.rows_to_entities(rows, "ticker", INSTRUMENT_KIND, INSTRUMENT_NAMESPACE)
    return ent.select("instrument_id", "key_name", "property_names", F.col("cause").isNotNull().alias("is_error"),
                      "cause")


def instruments_to_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: instruments into the entity store by ticker; failures and duplicate keys to errors."""
    rows = read_query(spark, "SELECT * FROM instruments", {"instruments": instruments(spark, folder)})
    ent = ops.rows_to_entities(rows, "ticker", INSTRUMENT_KIND, INSTRUMENT_NAMESPACE, project=STORE_PROJECT)
    good = ops.with_key(ent.where(F.col("cause").isNull()))
    marked = ops.mark_duplicate_keys(good)
    accepted = marked.where(~F.col("duplicate"))
    root = run_folder(spark, "instrument_entities")
    table = unique_name("instrument_store")
    conversion_errors = ent.where(F.col("cause").isNotNull()).select(
        "instrument_id", F.col("cause").alias("error"), F.to_json(F.struct(*rows.columns)).alias("row"))
    duplicate_errors = marked.where(F.col("duplicate")).select(
        "instrument_id", F.col("error_message").alias("error"), F.to_json(F.struct(*rows.columns)).alias("row"))
    write_errors(conversion_errors.unionByName(duplicate_errors), f"{table}_errors", root)
    store = sinks.replace_table(
        accepted.select("key", *ops.ENTITY_COLUMNS, "key_name", "property_names", "exclude_from_indexes"),
        table, root,
    )
    return store.select("key_name", "property_names", "exclude_from_indexes")
