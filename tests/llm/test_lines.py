"""Line deduplication against a plain comparison of all pairs of lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedlake.llm import lines


def edited(rng: random.Random, line: str, edits: int) -> str:
    out = list(line)
    for _ in range(edits):
        at = rng.randrange(len(out))
        rng.choice([lambda: out.insert(at, rng.choice("abé")), lambda: out.pop(at),
                    lambda: out.__setitem__(at, rng.choice("abé"))])()
    return "".join(out)


def plain_distance(a: str | bytes, b: str | bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[-1] + 1))
        row = new
    return row[-1]


def family(rng: random.Random, n: int, low: int, high: int) -> list[str]:
    out = []
    for _ in range(n):
        out.append("".join(rng.choice("abcé ") for _ in range(rng.randrange(low, high))))
        out += [edited(rng, out[-1], rng.randrange(5)) for _ in range(3)]
    return out


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_banded_distance(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [t for t in family(rng, 150, 12, 40) if len(t) > 8]
    pairs = [(a, b) for a, b in zip(texts, texts[1:])] + [(a, a) for a in texts[:9]]
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", lines.within_edits("a", "b", max_edits))
    for a, b, near in got.collect():
        assert near == (plain_distance(a, b) <= max_edits), (a, b)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_every_near_pair_is_linked(spark, max_edits):
    rng = random.Random(10 + max_edits)
    texts = sorted({t for t in family(rng, 60, 18, 45) if t.strip()})
    rows = spark.createDataFrame([(t,) for t in texts * 2], "line string").withColumn("id", F.xxhash64("line"))
    ids = {r.id: r.line for r in rows.collect()}
    got = {frozenset((ids[r.a], ids[r.b])) for r in lines.near_lines(rows, max_edits, 20).collect()}
    long = [t for t in texts if len(t.encode()) >= 20]
    want = {frozenset((a, b)) for i, a in enumerate(long) for b in long[:i]
            if plain_distance(a.encode(), b.encode()) <= max_edits}
    assert got == want and want


def test_documents_keep_first_lines(spark):
    a, b = "The first line of some length.", "Another line, also quite long."
    near = a.replace("first", "furst")
    rows = [(1, f"{a}\n\n{b}"), (2, f"new one here\n{near}\n\nmore"), (3, b), (4, None), (5, ""), (6, " \n"),
            (7, f"x\ny\nx\n{'long ' * 20000}"), (8, "z"), (8, "z"), (None, f"{a}\nonly here, without an id")]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, row int").repartition(3)
    got = sorted(((r.doc_id, r.text, r.row) for r in lines.drop_repeated_lines(docs).collect()), key=str)
    # A missing id comes first in order, so its copy of the line stays.
    want = [(1, f"\n{b}"), (2, "new one here\n\nmore"), (4, None), (5, ""), (6, " \n"),
            (7, f"x\ny\n{'long ' * 20000}"), (8, "z"), (8, "z"), (None, f"{a}\nonly here, without an id")]
    assert got == sorted([(i, t, 7) for i, t in want], key=str)
    assert lines.drop_repeated_lines(docs.limit(0)).collect() == []
