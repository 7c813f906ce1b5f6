"""Readers: Parquet tables in a folder, SQL queries over named inputs, and headerless text files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` split round-robin over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when its scan yields fewer.

    A small or unsplittable file (one Parquet row group, one gzip file) is read by a
    single task; CPU-heavy parsing then runs on one core. Large inputs already scan in
    many partitions and pass through unchanged, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then read the same rows whatever happens to the tasks or executors that
    produced them, and nothing upstream is computed twice.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_query(spark: SparkSession, sql: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    """The result of ``sql``, passed to Spark SQL as written.

    ``views`` registers DataFrames under the names the query uses; they are temporary
    views of this session, so the query sees exactly what the caller passes.
    """
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI Spark reports in ``_metadata.file_path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().toString().rstrip("/")


def read_lines(spark: SparkSession, folder: str, glob: str = "**", line_sep: str = "\n") -> DataFrame:
    """Every line of every file under ``folder`` matching ``glob``: ``(source_file, line)``.

    No header, quoting or trimming; empty lines are rows. ``source_file`` is the
    file's path relative to ``folder``. Plain text splits across tasks, so one large
    file is read in parallel.
    """
    # Compare path parts only: the same folder may be spelled file:/x or file:///x.
    base = re.sub(_SCHEME_AND_AUTHORITY, "", qualified_path(spark, folder)) + "/"
    df = (
        spark.read.option("lineSep", line_sep)
        .option("recursiveFileLookup", "true" if glob == "**" else "false")
        .text(folder if glob == "**" else f"{folder.rstrip('/')}/{glob}")
    )
    path = F.regexp_replace(F.col("_metadata.file_path"), _SCHEME_AND_AUTHORITY, "")
    relative = F.when(path.startswith(base), F.substring(path, len(base) + 1, 1 << 30)).otherwise(path)
    return df.select(relative.alias("source_file"), F.col("value").alias("line"))


# The "scheme:" or "scheme://authority" prefix of a file URI.
_SCHEME_AND_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
