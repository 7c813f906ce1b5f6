"""SimHash near-duplicates against a plain computation of every fingerprint and every pair."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from feedlake.llm import simhash
from feedlake.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in lowered + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], max_bits: int = 4) -> dict[int, int]:
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= max_bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_segments_up_to_two_bits_apart_share_an_index():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    for flips in (1, 2):
        other = words.copy()
        for _ in range(flips):
            other ^= 1 << rng.integers(0, 23, len(words))
        for a, b in zip(simhash.near_indices(words), simhash.near_indices(other)):
            assert set(a) & set(b) - {-1}


def test_every_pair_within_four_bits_is_connected(spark):
    rng = random.Random(5)
    prints = []
    for _ in range(300):
        start = rng.getrandbits(64)
        prints.append(start)
        for _ in range(rng.randrange(3)):
            prints.append(start := start ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))}))
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in set(prints)]
    rows = spark.createDataFrame(signed, "fingerprint long")
    got = {(r.node, r.root) for r in components(simhash.near_fingerprints(rows)).collect()}
    ids = {x: x for (x,) in signed}
    want = plain_components({k: v % (1 << 64) for k, v in ids.items()})
    linked = {k for k in want if sum(v == want[k] for v in want.values()) > 1}
    assert got == {(k, want[k]) for k in linked}


def test_documents_match_the_plain_computation(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "été", "x" * 40, "d e", "f"]
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "a b c d", "A\tb\nc  d"]
    for _ in range(25):
        words = [rng.choice(vocabulary) + str(rng.randrange(50)) for _ in range(120)]
        texts.append(" ".join(words))
        words[rng.randrange(120)] = "edited"
        texts.append(" ".join(words))
    texts.append(" ".join(["very", "long"] * 40_000))
    rows = [(i * 3, t, "clash") for i, t in enumerate(texts)] + [(0, None, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string").repartition(3)
    got = sorted(map(tuple, simhash.near_duplicates(docs).collect()))
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    roots = plain_components(prints)
    assert got == sorted((i, f"{prints[i]:016x}", roots[i]) for i, _, _ in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
