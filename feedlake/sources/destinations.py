"""One table per destination, written for all destinations in one pass.

Rows name their destination in ``dataset`` and ``table_name`` and carry their values in a
``fields`` map of texts. One Spark write splits them into a folder per destination; each
destination's catalog table then takes its folder as a partition, so the work on the
driver is a few catalog changes per table, whatever the number of rows. Names that differ
only in case stay apart, as tables and as columns; reading the values of a table with such
columns takes ``spark.sql.caseSensitive``.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.convert import from_text, spark_type
from feedlake.sources import sinks

DESTINATION = "_destination"
BATCH = "_batch"
# Stands in for the columns of a table whose rows have no field, as a table needs one.
NO_FIELDS = "_no_fields"
SUMMARY = "dataset string, table_name string, rows bigint, columns array<string>"


def catalog_name(prefix: str, dataset: str, table: str) -> str:
    """The catalog table of a destination. Catalogs ignore case, so the exact name is hashed in."""
    return f"{prefix}{dataset}__{table}__{hashlib.sha1(f'{dataset}.{table}'.encode()).hexdigest()[:8]}".lower()


def field_columns(df: DataFrame) -> list[str]:
    """The columns of a destination's table that came from its rows' fields."""
    return [c for c in df.columns if c not in (BATCH, NO_FIELDS)]


def write_tables(rows: DataFrame, root: str, prefix: str, hints: dict[str, str] | None = None,
                 batch_id: int | str = 0) -> dict[tuple[str, str], str]:
    """Add every row to its destination's table; returns the table of each destination in ``rows``.

    A missing table is created and an existing one gains the fields it lacks, typed by
    ``hints`` or as text. Writing a batch again replaces its rows.
    """
    spark, hints = rows.sparkSession, hints or {}
    found = (rows.select("dataset", "table_name", F.explode_outer(F.map_keys("fields")).alias("name")).distinct()
             .groupBy("dataset", "table_name").agg(F.array_sort(F.collect_list("name")).alias("names")).collect())
    if not found:
        return {}
    types = {n: spark_type(hints.get(n, "string")) for row in found for n in (row["names"] or [NO_FIELDS])}
    location = f"{root.rstrip('/')}/{prefix}rows/{uuid.uuid4().hex[:12]}"
    tables = {}
    with sinks.session_setting(spark, "spark.sql.caseSensitive", "true"):
        rows.select(
            F.concat_ws(".", "dataset", "table_name").alias(DESTINATION),
            *[from_text(F.try_element_at("fields", F.lit(n)), t).alias(n) for n, t in sorted(types.items())],
        ).write.partitionBy(DESTINATION).parquet(location)
        for row in found:
            dataset, name = row["dataset"], row["table_name"]
            columns = [T.StructField(n, types[n]) for n in (row["names"] or [NO_FIELDS])]
            table = tables[dataset, name] = catalog_name(prefix, dataset, name)
            _add_columns(spark, table, columns, root)
            partition = f"PARTITION ({BATCH} = '{batch_id}')"
            folder = f"{location}/{DESTINATION}={dataset}.{name}"
            spark.sql(f"ALTER TABLE {sinks.quote(table)} ADD IF NOT EXISTS {partition}")
            spark.sql(f"ALTER TABLE {sinks.quote(table)} {partition} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
    return tables


def _add_columns(spark: SparkSession, table: str, columns: list[T.StructField], root: str) -> None:
    if sinks.ensure_table(spark, table, T.StructType([*columns, T.StructField(BATCH, T.StringType())]), root, [BATCH]):
        return
    present = set(spark.table(table).columns)
    added = ", ".join(f"{sinks.quote_part(c.name)} {c.dataType.simpleString()}" for c in columns if c.name not in present)
    if added:
        spark.sql(f"ALTER TABLE {sinks.quote(table)} ADD COLUMNS ({added})")


def _union(parts: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def summarize_tables(spark: SparkSession, tables: dict[tuple[str, str], str]) -> DataFrame:
    """Rows and sorted field columns of each destination, read from its table."""
    parts = []
    with sinks.session_setting(spark, "spark.sql.caseSensitive", "true"):
        for (dataset, name), table in sorted(tables.items()):
            written = spark.table(table)
            columns = F.array(*[F.lit(c) for c in sorted(field_columns(written))]).cast("array<string>")
            parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(dataset).alias("dataset"), F.lit(name).alias("table_name"), "rows", columns.alias("columns")))
        # One row per table, read while names that differ in case may stand side by side.
        counts = _union(parts, spark, SUMMARY).collect()
    return spark.createDataFrame(counts, SUMMARY)


def read_tables(spark: SparkSession, tables: dict[tuple[str, str], str], typed: dict[str, str], root: str) -> DataFrame:
    """The rows of all tables: ``(dataset, table_name, *typed, fields)``.

    ``typed`` names the columns, with their types, that stand for themselves (NULL where a
    table lacks one); ``fields`` maps the others to their texts, without NULLs. The rows are gathered
    under ``root``, as only that one read can have columns whose names differ just in case.
    """
    with sinks.session_setting(spark, "spark.sql.caseSensitive", "true"):
        rows = _rows_of(spark, tables, typed)
        location = f"{root.rstrip('/')}/read-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def _rows_of(spark: SparkSession, tables: dict[tuple[str, str], str], typed: dict[str, str]) -> DataFrame:
    parts = []
    for (dataset, name), table in sorted(tables.items()):
        written = spark.table(table)
        own = field_columns(written)

        def value(column: str) -> Column:
            return F.col(sinks.quote_part(column)) if column in own else F.lit(None)

        pairs = [x for c in own if c not in typed for x in (F.lit(c), value(c).cast("string"))]
        fields = F.map_filter(F.create_map(*pairs).cast("map<string,string>"), lambda _, v: v.isNotNull())
        parts.append(written.select(F.lit(dataset).alias("dataset"), F.lit(name).alias("table_name"),
                                    *[value(c).cast(t).alias(c) for c, t in typed.items()], fields.alias("fields")))
    columns = "".join(f"`{c}` {t}, " for c, t in typed.items())
    return _union(parts, spark, f"dataset string, table_name string, {columns}fields map<string,string>")
