"""Shards by size: contiguous, nearly equal, with gapless slots."""

from __future__ import annotations

import random

from feedlake.llm.shards import contiguous_shards, text_size


def placed(spark, rows, shards):
    df = spark.createDataFrame(rows, "id long, size long, slot string").repartition(5)
    return sorted(map(tuple, contiguous_shards(df, ["id"], shards=shards).collect()), key=lambda r: (r[2], r[3]))


def test_shards_follow_the_order_and_equal_targets(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, *range(2000)]), rng.choice([8, 20, 300, 5000]), "clash") for _ in range(3000)]
    rows += [(77, 50, "clash")] * 1500  # one key with a third of all rows
    got = placed(spark, rows, 7)
    assert sorted((r[:2] for r in got), key=str) == sorted((r[:2] for r in rows), key=str)
    keys = [-1 if r[0] is None else r[0] for r in got]
    assert keys == sorted(keys)
    target = sum(r[1] for r in rows) / 7
    for shard in range(7):
        own = [r for r in got if r[2] == shard]
        assert [r[3] for r in own] == list(range(len(own)))
        assert abs(sum(r[1] for r in own) - target) <= 5000


def test_few_or_no_rows(spark):
    assert placed(spark, [], 4) == []
    assert placed(spark, [(1, 0, None)], 4) == [(1, 0, 0, 0)]
    assert sorted(r[2] for r in placed(spark, [(i, 8, None) for i in range(4)], 4)) == [0, 1, 2, 3]


def test_text_size(spark):
    rows = spark.createDataFrame([("é",), ("",), (None,)], "text string").select(text_size()).collect()
    assert [r[0] for r in rows] == [10, 8, 8]
