"""PPM language models: exact code lengths, and accuracy on held-out documents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlake.llm import language


def plain_bits(training: list[bytes], text: bytes, alphabet: set[int]) -> float:
    """Code length by walking the contexts of one byte after the other."""
    counts: dict[bytes, Counter] = {}
    for t in training:
        padded = b"\n\n\n" + t
        for i in range(3, len(padded)):
            for depth in range(4):
                counts.setdefault(padded[i - depth : i], Counter())[padded[i]] += 1
    bits, padded = 0.0, b"\n\n\n" + text
    for i in range(3, len(padded)):
        chance = 1.0
        for depth in (3, 2, 1, 0):
            seen = counts.get(padded[i - depth : i])
            if not seen or not set(padded[i - depth : i]) <= alphabet:
                continue
            scale = seen.total() + len(seen)
            if padded[i] in seen:
                chance *= seen[padded[i]] / scale
                break
            chance *= len(seen) / scale
        else:
            chance /= 256
        bits -= math.log2(chance)
    return bits


def test_code_lengths_are_exact(monkeypatch):
    monkeypatch.setattr(language, "MIN_CONTEXT", 1)
    rng = random.Random(6)
    texts = {x: [bytes(rng.choice(chars) for _ in range(300)) for _ in range(3)] for x, chars in
             {"aa": b"abcd \n", "bb": b"cdefg ", "cc": "éàb ".encode()}.items()}
    grams = pd.concat(language._count_grams([pd.DataFrame([(x, t) for x, ts in texts.items() for t in ts],
                                                           columns=["lang", "text"])]))
    model = language.build_model(grams.groupby(["lang", "gram"], as_index=False)["n"].sum())
    alphabet = {b for ts in texts.values() for t in ts for b in t} | {10}
    for probe in (b"", b"a", b"abc defg", b"zz abz", "été".encode(), texts["bb"][0]):
        got = model.code_lengths([probe])[0]
        for x, bits in zip(model.languages, got):
            assert bits == pytest.approx(plain_bits(texts[x], probe, alphabet), rel=1e-4, abs=1e-3)


def test_long_texts_are_read_whole(monkeypatch):
    grams = pd.concat(language._count_grams([pd.DataFrame({"lang": ["x", "y"], "text": [b"ab" * 50, b"ba c" * 50]})]))
    model = language.build_model(grams)
    text = b"abba cab" * 100
    whole = model.code_lengths([text])
    monkeypatch.setattr(language, "_BLOCK_BYTES", 7)
    assert model.code_lengths([text]) == pytest.approx(whole)


def test_held_out_accuracy(spark, medium):
    got = language.document_languages(spark, medium)
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    right = got.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    assert got.count() == docs.count()


def test_odd_rows(spark):
    rows = [(i, t, lang, 1) for i, t, lang in [(1, "the the and", "en"), (2, "der die und", "de"), (3, None, "en"),
            (4, "", None), (5, "12 34!", "de"), (6, "the and", None), (None, "und der", None), (1, "the the and", "en")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language.train(docs, "doc_id")
    got = {(r.doc_id, r.lang_pred) for r in language.predict(docs, model).collect()}
    assert got == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (None, "de")}
    assert language.train(docs.where("lang = 'fr'"), "doc_id") is None
    assert {r.lang_pred for r in language.predict(docs, None).collect()} == {"und"}
    assert language.predict(docs.limit(0), model).collect() == []
