"""Balanced mixing: targets by a plain computation, and samples that keep their totals."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedlake.llm import mixing


def plain_targets(sizes: dict, max_repeats: int = 3) -> dict:
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(max_repeats * sizes[s] for s in full)
        free = sum(weights[s] for s in names if s not in full)
        level = left / free if free else 0
        more = {s for s in names if s not in full and level * weights[s] > max_repeats * sizes[s]}
        if not more:
            return {s: max_repeats * sizes[s] if s in full else level * weights[s] for s in names}
        full |= more


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(3)
    for sizes in (rng.integers(1, 5000, 800).astype(float), np.full(50, 7.0), np.array([3.0, 3.0, 9.0])):
        chances = np.full(len(sizes), 0.37)
        moved = mixing.flight(chances, sizes, rng)
        assert ((moved > 0) & (moved < 1)).sum() <= 2
        assert moved.sum() == pytest.approx(chances.sum())
        assert (moved * sizes).sum() == pytest.approx((chances * sizes).sum())
        assert set(mixing.landing(moved, sizes)) <= {0.0, 1.0}


def test_each_document_is_as_likely_as_its_chance():
    sizes = np.array([1.0, 5.0, 20.0, 20.0, 400.0, 3.0])
    rng = np.random.default_rng(1)
    mean = np.mean([mixing.flight(np.full(6, 0.3), sizes, rng) for _ in range(4000)], axis=0)
    assert mean == pytest.approx(np.full(6, 0.3), abs=0.03)


def test_mix_meets_targets(spark, monkeypatch):
    rng = random.Random(9)
    names = ["a"] * 40 + ["b", "c", "é", None, "Z", "zero"]
    rows = [(i % 2500, s, 0 if s == "zero" else rng.randrange(0, 300), "clash") for i, s in
            enumerate(rng.choice(names) for _ in range(4000))]
    rows += [(5, "b", 40, "clash")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string").repartition(4)
    docs = docs.drop("target")
    got = mixing.mix(docs).collect()
    assert sorted(((r.doc_id, r.source, r.size) for r in got), key=str) == sorted((r[:3] for r in rows), key=str)
    sizes = {}
    for _, s, n, _ in rows:
        sizes[s] = sizes.get(s, 0) + n
    want = plain_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source])
        assert abs(sum(r.times * r.size for r in own) - want[source]) <= 300
        assert all(0 <= r.times <= 3 for r in own)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    assert mixing.mix(docs.limit(0)).collect() == []


def test_word_count(spark):
    texts = [None, "", "  a\tb\x0bc\n", "x y z"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count()).collect()
    assert [r[0] for r in rows] == [0, 0, 3, 2]
