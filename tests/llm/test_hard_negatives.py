"""Hard negatives against a comparison of all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import hard_negatives


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    """The expected rows, scoring every anchor with every row."""
    good = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, v, label in good:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in good if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            found = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:5]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(found, 1)]
    return sorted(out)


def got(df, every: int) -> list[tuple]:
    return sorted(tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("block", [8192, 100])
def test_clusters_with_repeated_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "SAMPLE", 600)
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 40)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.4 * rng.standard_normal(16)).tolist(), int(i % 5)) for i in range(1200)]
    rows += [(2000 + i, rows[0][1], i % 3) for i in range(400)]  # a quarter of all rows are one vector
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    assert got(df, 40) == plain_negatives(rows, 40)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4], 1), (2, [0.9, 0.4], 2), (3, None, 1), (4, [nan, 1.0], 1), (5, [1.0, None], 2),
            (6, [inf, 1.0], 2), (7, [1.0, 0.5], None), (None, [1.0, 0.5], 1), (8, [0.0, 0.0], 2), (9, [0.9, 0.4], 3), (100, [-1.0, 0.0], 3)]
    df = spark.createDataFrame([(*r, 1, "k") for r in rows], "vec_id long, embedding array<double>, label int, rank int, key string")
    assert got(df, 100) == plain_negatives(rows, 100) != []
    assert got(df.unionAll(df), 100) == plain_negatives(rows, 100)
    assert got(df.limit(0), 100) == [] == got(df.where("vec_id = 3"), 100)
