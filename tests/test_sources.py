"""Readers and writers: text files by glob, sharded text output, table replace and append."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedlake.functions import errors as E
from feedlake.sources import sinks
from feedlake.sources.tables import read_lines, read_query, spread


def test_read_lines_keeps_empty_lines_and_relative_names(spark, scratch):
    os.makedirs(f"{scratch}/feed/20260302")
    with open(f"{scratch}/feed/20260302/chan000.csv", "w") as handle:
        handle.write("A,1\n\n M, 2 \nA,1\n")
    with open(f"{scratch}/feed/top.csv", "w") as handle:
        handle.write("D,3\n")
    rows = read_lines(spark, f"{scratch}/feed").collect()
    got = sorted((r["source_file"], r["line"]) for r in rows)
    assert got == sorted([
        ("20260302/chan000.csv", "A,1"), ("20260302/chan000.csv", ""), ("20260302/chan000.csv", " M, 2 "),
        ("20260302/chan000.csv", "A,1"), ("top.csv", "D,3"),
    ])


def test_text_shards_make_exactly_the_requested_files(spark, scratch):
    records = spark.range(50).select(E.error_json(F.lit("bad line"), F.col("id").cast("string")).alias("v"))
    for shards in (1, 3):
        out = f"{scratch}/errors-{shards}"
        sinks.write_text_shards(records, out, shards)
        files = [n for n in os.listdir(out) if n.startswith("part-")]
        assert len(files) == shards
        back = spark.read.text(out).select(E.parse_error_json(F.col("value")).alias("e"))
        assert sorted(int(r["e"]["data"]) for r in back.collect()) == list(range(50))


def test_replace_and_append_tables(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    sinks.replace_table(first, "replace_t", scratch)
    assert sinks.replace_table(second, "replace_t", scratch).count() == 2
    sinks.append_table(first, "append_t", scratch)
    assert sinks.append_table(second, "append_t", scratch).count() == 3


def test_query_source_and_spread(spark):
    view = spark.createDataFrame([("x", 1), ("x", None), ("y", 2)], "symbol string, qty int")
    out = read_query(spark, "SELECT symbol, SUM(qty) AS qty FROM positions GROUP BY symbol", {"positions": view})
    assert sorted(map(tuple, out.collect())) == [("x", 1), ("y", 2)]
    one = spark.range(10).coalesce(1)
    assert spread(one, 4).rdd.getNumPartitions() == 4
    many = spark.range(10).repartition(6)
    assert spread(many, 4).rdd.getNumPartitions() == 6


def test_replacing_a_table_keeps_new_columns(spark, scratch):
    sinks.replace_table(spark.createDataFrame([(1,)], "a int"), "widened_t", scratch)
    table = sinks.replace_table(spark.createDataFrame([(2, "x")], "a int, b string"), "widened_t", scratch)
    assert [tuple(r) for r in table.collect()] == [(2, "x")]
