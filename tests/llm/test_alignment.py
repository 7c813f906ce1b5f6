"""Alignment of two tokenizers' tokens against a token-by-token comparison."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import alignment
from feedlake.llm.perfect_hash import PerfectHash
from feedlake.sources.tables import read_table


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """The expected row of each text, comparing every token's bytes one by one."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    texts_found, count = [], Counter()
    for text in texts:
        spans = [[], []]
        if text:
            a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
            if all(b"".join(t for _, t in side) == (" " + text).encode() for side in (a, b)):
                for side, tokens in enumerate((a, b)):
                    at = 0
                    for i, token in tokens:
                        spans[side].append((i, at, at + len(token)))
                        at += len(token)
        links, low = [], 0
        for i, start, end in spans[0]:
            while low < len(spans[1]) and spans[1][low][2] <= start:
                low += 1
            at = low
            while at < len(spans[1]) and spans[1][at][1] < end:
                links.append((i, spans[1][at][0]))
                at += 1
        count.update(links)
        cuts = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        members = [([], []) for _ in cuts]
        for side, tokens in enumerate(spans):
            for i, _, end in tokens:
                members[bisect_left(cuts, end)][side].append(str(i))
        texts_found.append((spans, links, [(",".join(a), ",".join(b)) for a, b in members]))
    highest: dict[int, int] = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    return [
        (len(spans[0]), len(spans[1]), len(groups), len(links), sum(count[x] == highest[x[1]] for x in links),
         sum(count[x] for x in links), ";".join("|".join(g) for g in groups))
        for spans, links, groups in texts_found
    ]


# Made-up texts: blanks at both ends, special tokens as words, other scripts, control characters.
ODD_TEXTS = [
    None, "", " ", "  two  blanks  ", "a", "tail ", "<|endoftext|> and <s> </s> <unk>", "naïve café — “quotes”",
    "日本語のテキスト, 中文", "tab\tand\nlines\r\n\n", "emoji 👩‍👩‍👧 ok", "marked▁word", "nul\x00byte", "ﬁne ① Å", "x" * 5000, "a", "a",
]


@pytest.mark.parametrize("pairs_at_a_time", [alignment.PAIRS_AT_A_TIME, 50])
def test_equals_comparison_token_by_token(spark, pairs_at_a_time):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3)
    got = alignment.align(df, pairs_at_a_time=pairs_at_a_time).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in got] == plain_alignment(ODD_TEXTS)


def test_corpus(spark, small):
    docs = read_table(spark, small, "documents").orderBy("doc_id")
    got = alignment.document_alignment(spark, small).orderBy("doc_id").collect()
    want = plain_alignment([r.text for r in docs.select("text").collect()])
    assert [tuple(r)[1:7] for r in got] == [w[:6] for w in want]
    digests = spark.createDataFrame([(i, w[6]) for i, w in enumerate(want)], "i int, g string").select(
        F.when(F.col("g") == "", "").otherwise(F.sha2("g", 256))).collect()
    assert [r.groups_sha256 for r in got] == [d[0] for d in digests]


def test_no_rows_or_keys(spark):
    df = spark.createDataFrame([(None, "same"), (None, "same"), ("k", None)], "doc_id string, text string")
    assert alignment.align(df.limit(0)).collect() == []
    got = alignment.align(df).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_links, r.count_sum) for r in got] == [(None, 1, 2), (None, 1, 2), ("k", 0, 0)]


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_numbers_every_key_once(size):
    keys = np.random.default_rng(size).choice(1 << 40, size, replace=False)
    hashed = PerfectHash(keys)
    assert sorted(hashed.numbers(keys).tolist()) == list(range(size))


def test_counted_pairs_leave_a_task_in_bounded_pieces():
    class Run:
        def __init__(self, start: int):
            self.pairs = np.repeat(np.arange(start, start + 100_000), 2)

    pieces = list(alignment._pair_counts((None, Run(i * 50_000)) for i in range(16)))
    assert max(p.num_rows for p in pieces) <= 400_000
    counts = np.zeros(850_000, dtype=np.int64)
    for piece in pieces:
        np.add.at(counts, piece.column("pair").to_numpy(), piece.column("n").to_numpy())
    assert counts.tolist() == [2] * 50_000 + [4] * 750_000 + [2] * 50_000
