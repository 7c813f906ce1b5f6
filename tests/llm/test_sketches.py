"""Sketches against exact shingle sets, and edited copies against a plain computation."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from feedlake.llm import sketches


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def alike(a: str, b: str) -> float:
    x, y = shingles(a), shingles(b)
    return len(x & y) / len(x | y) if x | y else 1.0


def test_estimates(spark):
    rng = random.Random(1)
    base = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    rows = []
    for keep in (0, 500, 1500, 2500, 3000):
        rows.append((" ".join(base), " ".join(base[:keep] + [f"x{rng.random()}" for _ in range(3000 - keep)])))
    rows += [("a b c", "a b c"), ("a b c d e f g", "b c d e f g h"), ("", ""), ("", "a"), (None, "  \n")]
    df = spark.createDataFrame(rows, "a string, b string")
    df = sketches.with_sketch(sketches.with_sketch(df, "a", "x"), "b", "y")
    got = df.select("a", "b", sketches.resemblance("x", "y"), sketches.containment("x", "y"), sketches.distinct_shingles("x")).collect()
    for a, b, near, inside, count in got:
        x, y = shingles(a), shingles(b)
        small = len(x) <= 60
        assert near == pytest.approx(alike(a, b), abs=1e-9 if small else 0.2)
        assert inside == pytest.approx(len(x & y) / len(x) if x else 1.0, abs=1e-9 if small else 0.25)
        assert count == pytest.approx(len(x), rel=1e-9 if small else 0.5)


def test_parts_merge_to_the_whole(spark):
    words = [str(i * 7919 % 1000) for i in range(900)]
    parts = [" ".join(words[i : i + 104]) for i in range(0, 900, 100)]  # four words overlap
    df = spark.createDataFrame([(1, p) for p in parts] + [(2, "only one")], "g int, text string")
    merged = sketches.merge_groups(sketches.with_sketch(df, "text", "s"), ["g"], "s")
    whole = spark.createDataFrame([(1, " ".join(words)), (2, "only one")], "g int, text string")
    want = sketches.with_sketch(whole, "text", "s").select("g", "s")
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, want.collect()))


def test_edited_documents(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i * 2, " ".join(rng.choice(["Élan", "b", "🙂", "dd\n"]) + str(rng.randrange(99)) for _ in range(rng.randrange(300))))
            for i in range(200)]
    rows += [(1, None), (3, ""), (5, rows[0][1])]
    spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, next_text string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in sketches.document_fingerprints(spark, str(tmp_path)).collect()}
    rows.sort()
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].near_edited == pytest.approx(alike(text, edited), abs=0.3)
        assert got[i].near_next == pytest.approx(alike(text, after), abs=0.3)
    assert got[0].fingerprint == got[5].fingerprint and got[1].fingerprint == ""


def test_one_row_and_none(spark):
    df = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [r.next_text for r in sketches.with_next(df, "doc_id", ["text"]).collect()] == ["a"]
    assert sketches.with_next(df.limit(0), "doc_id", ["text"]).collect() == []
    twice = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r.next_text for r in sketches.with_next(twice, "doc_id", ["text"]).collect()) == ["a", "a", "b"]
    assert twice.select(F.lit(1)).count() == 3
