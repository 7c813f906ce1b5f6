"""Writers that publish DataFrames as catalog tables and files.

Tables are external Parquet tables in the session catalog. Every write goes to a new
folder under a caller-given root, and a table changes contents only when the catalog
is pointed at a finished folder, so a failed job leaves the previous contents readable:

* :func:`replace_table` -- new contents in one write, then repoint (replace semantics);
* :func:`append_table` -- create if missing, then append (append semantics);
* :func:`append_batch` -- append under a batch id so a replayed batch replaces itself;
* :func:`write_text_shards` / :func:`write_windowed_text` -- plain text outputs.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.time import from_utc_text, utc_text

BATCH_COLUMN = "batch_id"
WINDOW_TIME_FORMAT = "yyyy-MM-dd'T'HH-mm-ss"


def quote_part(name: str) -> str:
    """One name, such as a column's, quoted for SQL; a dot in it is part of the name."""
    return f"`{name.replace('`', '``')}`"


def quote(name: str) -> str:
    """A table name quoted for SQL, part by part."""
    return ".".join(quote_part(part) for part in name.split("."))


def _jfs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on whatever file system it names."""
    fs, p = _jfs(spark, path)
    fs.mkdirs(p)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files directly under ``folder`` (names not starting with ``_`` or ``.``)."""
    fs, p = _jfs(spark, folder)
    if not fs.exists(p):
        return []
    return [
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isFile() and not s.getPath().getName().startswith(("_", "."))
    ]


def point_table(spark: SparkSession, table: str, location: str, schema: T.StructType) -> DataFrame:
    """Make ``table`` read the Parquet files at ``location``: create it, or repoint it."""
    make_folder(spark, location)
    if spark.catalog.tableExists(table):
        present = {c.lower() for c in spark.table(table).columns}
        added = [f"{quote_part(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name.lower() not in present]
        if added:
            spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({', '.join(added)})")
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
    return spark.table(table)


def new_version(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex[:12]}"


def replace_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Replace ``table``'s contents with ``df`` in one write; returns the table.

    The rows land in a new folder first and the table is repointed only afterwards,
    so a failure during the write leaves the old contents in place.
    """
    location = new_version(root, table)
    df.write.format("parquet").mode("errorifexists").save(location)
    return point_table(df.sparkSession, table, location, df.schema)


def ensure_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    root: str,
    partition_by: list[str] | None = None,
) -> bool:
    """Create ``table`` (external Parquet under ``root``) if missing; True when created."""
    if spark.catalog.tableExists(table):
        return False
    location = f"{root.rstrip('/')}/{table}"
    cols = ", ".join(f"{quote_part(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {quote(table)} ({cols}) USING parquet{parts} LOCATION '{location}'")
    return True


def append_table(df: DataFrame, table: str, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Append ``df`` to ``table``, creating it from ``df``'s schema if missing.

    Columns are matched by name; partition columns go last as Spark requires.
    """
    spark = df.sparkSession
    schema = df.schema
    if partition_by:
        schema = T.StructType([f for f in schema.fields if f.name not in partition_by]
                              + [schema[c] for c in partition_by])
    ensure_table(spark, table, schema, root, partition_by)
    target_cols = spark.table(table).columns
    df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in target_cols]).write.mode(
        "append"
    ).insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append_batch(df: DataFrame, table: str, root: str, batch_id: int | str) -> None:
    """Append ``df`` as batch ``batch_id``; writing the same batch again replaces it.

    The table is partitioned by ``batch_id`` and the write overwrites only that
    partition, which makes replays of a micro-batch idempotent.
    """
    spark = df.sparkSession
    schema = T.StructType(list(df.schema.fields) + [T.StructField(BATCH_COLUMN, T.StringType())])
    ensure_table(spark, table, schema, root, [BATCH_COLUMN])
    cols = [c for c in spark.table(table).columns if c != BATCH_COLUMN]
    view = f"_batch_{uuid.uuid4().hex[:12]}"
    df.select(*cols).createOrReplaceTempView(view)
    batch = str(batch_id).replace("'", "")
    spark.sql(f"INSERT OVERWRITE TABLE {quote(table)} PARTITION ({BATCH_COLUMN} = '{batch}') "
              f"SELECT {', '.join(quote(c) for c in cols)} FROM {view}")
    spark.catalog.dropTempView(view)
    spark.catalog.refreshTable(table)


def attach_batch(spark: SparkSession, table: str, schema: T.StructType, root: str, batch_id: int | str, folder: str) -> None:
    """Make the Parquet files in ``folder`` the rows of batch ``batch_id``, in place of any it had.

    Nothing is copied. ``table`` is one that :func:`append_batch` writes, created if missing.
    """
    make_folder(spark, folder)
    ensure_table(spark, table, T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.StringType())]), root, [BATCH_COLUMN])
    partition = f"PARTITION ({BATCH_COLUMN} = '{batch_id}')"
    spark.sql(f"ALTER TABLE {quote(table)} ADD IF NOT EXISTS {partition}")
    spark.sql(f"ALTER TABLE {quote(table)} {partition} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that ``table`` reads at present."""
    about = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'")
    return about.first()["data_type"]


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """A table written by :func:`append_batch`, without its batch column."""
    return spark.table(table).drop(BATCH_COLUMN)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of a block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_split(df: DataFrame, root: str, name: str, outcomes: int = 8) -> str:
    """Write every row once, into one folder per value of its ``outcome`` column
    (``<root>/<name>/run-<id>/outcome=<v>``).

    One scan and one write produce all outputs of a job (for example loaded rows and
    dead letters); each output is then read from its own folder. The outcomes are a
    handful of known values, so each task keeps one open file per outcome instead of
    sorting its rows by outcome first.
    """
    location = f"{root.rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"
    with session_setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(outcomes)):
        df.write.partitionBy("outcome").parquet(location)
    return location


def outcome_folder(location: str, value: str) -> str:
    return f"{location}/outcome={value}"


def write_text_shards(lines: DataFrame, folder: str, shards: int = 1) -> None:
    """Write one string column as text lines into exactly ``shards`` files (fewer only if empty)."""
    col = lines.columns[0]
    # A shuffle into ``shards`` writers keeps the work that produces the lines parallel;
    # coalescing would pull it into the writing tasks.
    out = lines.select(F.col(col).cast("string")).repartition(shards)
    out.write.mode("errorifexists").text(folder)


def write_windowed_text(
    lines: DataFrame,
    time_col: str,
    folder: str,
    *,
    window: str = "1 minute",
    shards: int = 1,
    prefix: str = "output-",
    suffix: str = ".txt",
    key_cols: list[str] | None = None,
) -> DataFrame:
    """Write the first column as text lines, one file per time window and shard.

    Rows go to shard ``hash(key_cols) mod shards`` of their window (``window`` long,
    start inclusive, in UTC). Each file is named
    ``<prefix><window start>-<shard>-of-<shards><suffix>`` directly under ``folder``.
    Rows are repartitioned and sorted by (window, shard) and every task streams its
    sorted rows into files, so no window is held in memory; names are deterministic,
    so a retried task rewrites its own files instead of adding copies.

    Returns the manifest of written files: ``(window_start, window_end, shard, path, lines)``.
    """
    text_col = lines.columns[0]
    keys = key_cols or lines.columns
    w = F.window(F.col(time_col), window)
    fmt = "yyyy-MM-dd'T'HH-mm-ss"
    framed = lines.select(
        F.col(text_col).cast("string").alias("value"),
        utc_text(w.start, fmt).alias("window_start"),
        utc_text(w.end, fmt).alias("window_end"),
        F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(shards)).cast("int").alias("shard"),
    )
    ordered = framed.repartition("window_start", "shard").sortWithinPartitions("window_start", "shard")
    spec = (folder.rstrip("/"), prefix, suffix, shards)
    manifest = ordered.mapInPandas(
        lambda batches: _write_window_files(batches, *spec),
        "window_start string, window_end string, shard int, path string, lines bigint",
    )
    # The manifest grows with the number of windows, so executors write it too.
    manifest_folder = f"{folder.rstrip('/')}/_manifest"
    manifest.write.mode("errorifexists").parquet(manifest_folder)
    return lines.sparkSession.read.parquet(manifest_folder).select(
        from_utc_text(F.col("window_start"), fmt).alias("window_start"),
        from_utc_text(F.col("window_end"), fmt).alias("window_end"),
        "shard", "path", "lines",
    )


def _write_window_files(batches, folder: str, prefix: str, suffix: str, shards: int):
    import pandas as pd
    from pyarrow import fs as pafs
    from pyspark import TaskContext

    context = TaskContext.get()
    attempt = f"{context.partitionId()}-{context.attemptNumber()}" if context else "0-0"
    filesystem, base = pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder)
    filesystem.create_dir(base, recursive=True)
    current, stream, count, meta, target, scratch = None, None, 0, None, None, None
    done = []

    def finish():
        # Each attempt writes a private file and moves it into place when complete,
        # so a retried or speculative attempt never interleaves with another.
        stream.close()
        filesystem.move(scratch, target)
        done.append((*meta, count))

    for pdf in batches:
        if pdf.empty:
            continue
        keys = list(zip(pdf["window_start"], pdf["shard"]))
        start = 0
        for i in range(1, len(pdf) + 1):
            if i < len(pdf) and keys[i] == keys[start]:
                continue
            key = keys[start]
            if key != current:
                if stream is not None:
                    finish()
                name = f"{prefix}{key[0]}-{int(key[1]):05d}-of-{shards:05d}{suffix}"
                target = f"{base}/{name}"
                # Hidden name: readers skip it if an attempt dies before the move.
                scratch = f"{base}/.{name}.{attempt}.tmp"
                stream = filesystem.open_output_stream(scratch)
                current, count = key, 0
                meta = (key[0], pdf["window_end"].iloc[start], int(key[1]), f"{folder}/{name}")
            chunk = pdf["value"].iloc[start:i]
            stream.write(("".join(v + "\n" for v in chunk.fillna(""))).encode("utf-8"))
            count += len(chunk)
            start = i
    if stream is not None:
        finish()
    yield pd.DataFrame(done, columns=["window_start", "window_end", "shard", "path", "lines"])
