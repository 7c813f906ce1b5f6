"""Nearest neighbours against an exact search over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm import neighbours


def exact(rows: list[tuple], every: int, k: int) -> dict:
    good = [(i, np.array(v, dtype=float)) for i, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    out = {}
    for n, (i, v) in enumerate(good):
        if i is not None and i % every == 0:
            scores = [(-float(v @ w) / math.sqrt(float(v @ v) * float(w @ w)), j)
                      for m, (j, w) in enumerate(good) if m != n and len(w) == len(v)]
            out.setdefault(i, []).append([(j, -s) for s, j in sorted(scores)[:k]])
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((20, 48))
    rows = [(i, (centres[i % 20] + rng.standard_normal(48)).tolist()) for i in range(3000)]
    rows += [(5000 + i, rows[100][1]) for i in range(1500)]  # a third of all rows are one vector
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got: dict = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {i: v[0] for i, v in exact(rows, 50, 5).items()}
    assert got.keys() == want.keys()
    hits = sum(len({j for j, _ in got[i]} & {j for j, _ in want[i]}) for i in want)
    assert hits >= 0.99 * 5 * len(want)
    assert [j for j, _ in got[5000]] == [100, 5001, 5002, 5003, 5004]
    for i in want:
        assert got[i][0][1] == pytest.approx(want[i][0][1], abs=1e-12)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (0, [1.0, 0.0]), (50, [0.0, -2.0]), (8, [1.0, 2.0, 3.0]), (None, [3.0, 1.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, rank int")
    got = neighbours.nearest(df, F.col("vec_id") % 50 == 0)
    first = [r.vec_id for r in got.where("query_id = 50").orderBy("rank").collect()]
    assert sorted(first[:2]) == [0, 0] and first[2:] == [None, 1]
    assert got.where("query_id = 0").count() == 8
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 50 == 0).collect() == []
