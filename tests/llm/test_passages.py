"""Repeated passages: planted ones are found, others are not."""

from __future__ import annotations

import random

import numpy as np

from feedlake.llm import passages


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_shingle_ids_depend_on_words_only():
    a, b = passages.shingles(b"One two  three\nfour five six"), passages.shingles(b"zero one TWO three four five six ")
    assert len(a) == 2 and len(b) == 3 and (a == b[1:]).all()
    assert len(set(passages.shingles(" ".join(words(random.Random(1), 5000)).encode()).tolist())) == 4996


def test_windows_cover_every_passage_once():
    hashes = np.random.default_rng(3).integers(0, 60, 80)
    windows = passages.compact_windows(hashes, 7)
    for start in range(80):
        for end in range(start + 6, 80):
            own = [c for low, c, high in windows if low <= start <= c <= end <= high]
            assert own == [start + int(hashes[start : end + 1].argmin())]


def test_planted_passages(spark):
    rng = random.Random(5)
    exact, near = words(rng, 60), words(rng, 120)
    docs = [words(rng, rng.randrange(5, 400)) for _ in range(60)]
    for i in (3, 10, 20):
        docs[i] = words(rng, 90) + exact + words(rng, 40)
    for i in (4, 11, 21):
        edited = list(near)
        edited[i * 4] = "edit"
        docs[i] = words(rng, 33) + edited
    for i in (5, 12):  # too short to count
        docs[i] = words(rng, 60) + exact[:30] + words(rng, 60)
    rows = [(i, " ".join(d), 1) for i, d in enumerate(docs)]
    rows += [(100, rows[0][1] + " " + " ".join(words(rng, 60)), 1), (7, None, 1), (8, "", 1), rows[3]]
    df = spark.createDataFrame(rows, "doc_id long, text string, place int").repartition(3)
    got = passages.repeated_passages(df).collect()
    groups = [{3, 10, 20}, {4, 11, 21}] + ([{0, 100}] if len(docs[0]) >= 50 else [])
    pairs = [{r.doc_id, r.other_id} for r in got]
    assert all(any(p <= g for g in groups) for p in pairs)
    for group in groups:
        reached = set.union(*(p for p in pairs if p <= group))
        assert reached == group
    assert {r.end_word - r.first_word for r in got if r.doc_id in groups[0]} == {60}
    assert passages.repeated_passages(df.limit(0)).collect() == []


def test_repeated_words_give_few_windows():
    hashes = np.r_[np.arange(50, 80), np.full(3000, 7), np.arange(80, 100), np.tile([5, 9], 300)].astype(np.uint64)
    places = passages._spaced(hashes, passages.compact_windows(hashes, 11)[:, 1], 11)
    assert len(places) < 450
    for start in range(len(hashes) - 10):
        inside = places[(places >= start) & (places < start + 11)]
        assert hashes[start : start + 11].min() in hashes[inside]


def test_partial_copies_hide_no_passage(spark):
    """Made-up texts: pairs share 50 words, one of them edited, and many others hold three quarters of those."""
    rng = random.Random(11)
    docs, pairs = [], []
    for i in range(40):
        passage = words(rng, 50)
        edited = list(passage)
        if i % 2:
            edited[rng.randrange(50)] = "edit"
        pairs.append((len(docs), len(docs) + 1))
        docs += [words(rng, 60) + p + words(rng, 60) for p in (passage, edited)]
        docs += [words(rng, 60) + passage[at : at + 37] + words(rng, 60) for at in rng.choices(range(14), k=10)]
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(sorted((r.doc_id, r.other_id))) for r in got} == set(pairs)
    assert all(r.group_id == min(r.doc_id, r.other_id) for r in got)


def test_groups_hold_all_linked_documents(spark):
    """Made-up texts: a phrase of 30 words in all, three passages around it, and whole copies."""
    rng = random.Random(12)
    phrase = words(rng, 30)
    sides = [words(rng, 30) for _ in range(3)]
    docs = [words(rng, 100) + (sides[i % 4] if i % 4 < 3 else words(rng, 30)) + phrase + words(rng, 100) for i in range(60)]
    rows = [(i, " ".join(d)) for i, d in enumerate(docs)] + [(60 + i, " ".join(docs[i])) for i in range(4)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    group = {i: r.group_id for r in got for i in (r.doc_id, r.other_id)}
    copies = {60: 0, 61: 1, 62: 2, 63: 3, 3: 3}
    assert group == {i: i % 4 for i in range(60) if i % 4 < 3} | copies


def test_rows_grow_with_the_texts_not_with_their_pairs(spark):
    """Made-up texts: runs of one repeated word each, so that every text shares passages with many others."""
    rng = random.Random(13)
    common = words(rng, 12)

    def text() -> str:
        return " ".join(" ".join([word] * rng.randrange(52, 70)) for word in rng.sample(common, 6))

    def rows(n: int) -> list:
        docs = spark.createDataFrame([(i, text()) for i in range(n)], "doc_id long, text string")
        return passages.repeated_passages(docs).collect()

    few, many = rows(30), rows(240)
    assert len(many) <= 1.25 * 8 * len(few)
    assert {i for r in many for i in (r.doc_id, r.other_id)} == set(range(240))
    assert {r.group_id for r in many} == {0}


def test_a_connected_set_is_linked_once_to_each_newcomer():
    """Made-up words: 100 texts hold one passage of 50 words, and six others hold it with a word edited each."""
    around = np.random.default_rng(14).integers(1, 60000, (106, 233)).astype(np.uint16)
    around[:, 75:125] = around[0, 75:125]
    around[np.arange(6), [76, 81, 86, 110, 115, 120]] = 60001
    found = passages._connected(np.zeros(106, np.int64), np.arange(106), passages._runs(around), 92, 46, 0.8)
    links = [pair for own, other, *_ in found for pair in zip(own.tolist(), other.tolist())]
    assert {i for pair in links for i in pair} == set(range(106))
    assert len(links) <= 3 * 106
