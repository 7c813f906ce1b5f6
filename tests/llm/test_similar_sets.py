"""Near-duplicates by shingle sets against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from feedlake.llm import similar_sets
from feedlake.sources.tables import read_table

WHITE = re.compile("[ \t\n\v\f\r]+")


def plain_groups(rows: list[tuple]) -> list[tuple]:
    """``(key, n_shingles, component, kept)`` for rows with distinct keys, comparing every pair."""
    sets = {}
    for key, text in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in WHITE.split(low) if w]
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    holders: dict[tuple, list] = {}
    root = {key: key for key in sets}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for key in sorted(sets):
        shared: dict = {}
        for shingle in sets[key]:
            for other in holders.setdefault(shingle, []):
                shared[other] = shared.get(other, 0) + 1
            holders[shingle].append(key)
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[key]) + len(sets[other]) - n):
                a, b = sorted((find(key), find(other)))
                root[b] = a
    return [(key, len(sets[key]), find(key), find(key) == key) for key in sorted(sets)]


def got(df, **options) -> list[tuple]:
    return [tuple(r) for r in similar_sets.near_duplicates(df, **options).orderBy("doc_id").collect()]


def test_corpus(spark, medium):
    docs = read_table(spark, medium, "documents")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert [tuple(r) for r in similar_sets.document_groups(spark, medium).orderBy("doc_id").collect()] == plain_groups(rows)


@pytest.mark.parametrize("small_node", [similar_sets.SMALL_NODE, 3])
def test_large_group_of_edited_copies(spark, monkeypatch, small_node):
    monkeypatch.setattr(similar_sets, "SMALL_NODE", small_node)
    monkeypatch.setattr(similar_sets, "_BLOCK", 50)
    monkeypatch.setattr(similar_sets, "_TEXT_BLOCK", 15 if small_node == 3 else 1024)
    monkeypatch.setattr(similar_sets, "_PIVOTS", 4)
    monkeypatch.setattr(similar_sets, "MAX_SPLITS", 2)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    phrase = draw.choices(words, k=30)
    base = draw.choices(words, k=120)
    rows = []
    for i in range(400):
        if i % 3 == 0:  # a third are copies with up to eight edits, some of them too many
            text = list(base)
            for _ in range(draw.randrange(9)):
                text[draw.randrange(len(text))] = draw.choice(words)
        else:  # others only share a phrase
            text = phrase + draw.choices(words, k=draw.randrange(5, 60))
        rows.append((i, " ".join(text)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert got(df) == plain_groups(rows)


def test_odd_rows(spark):
    # Made-up rows: no text, only blanks, few words, other blanks than spaces, capitals, repeats.
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "One two"), (5, "one\ttwo "), (6, "one"), (7, "É a b c d"), (8, "é a b c d"),
            (9, "a b c d e f g h"), (10, "A b c d e f g h"), (11, "x " * 3000), (12, "x x x x x")]
    df = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, member int, signature string")
    assert got(df) == plain_groups(rows)
    assert got(df.limit(0)) == []
    twice = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (4, "other"), (None, None)],
                                  "doc_id long, text string")
    assert sorted(map(str, got(twice))) == sorted(map(str, [
        (None, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True), (4, 1, 4, True), (None, 0, None, True)]))
