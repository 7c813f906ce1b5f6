"""BPE with chunk reuse against the tokenizers library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def odd_texts() -> list[str]:
    rng = random.Random(8)
    parts = ["the ", "It's", " don't", "  ", "\n", "\t", "é", "ñandú ", "1234", "...", " <|endoftext|> ", "<|endof",
             "text|>", "中文字", "🙂", " ", " ", "word ", "x" * 30, "'ll", " '", "\r\n", "ǅ", "Ⅷ", "٣"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(3000))) for _ in range(40)]
    shared = "".join(rng.choice(parts[:13]) for _ in range(3000))
    return ["", " ", "a", "<|endoftext|>", "a" * 5000, "中" * 3000, " " * 4000, *texts, shared, "Before " + shared, shared + "after"]


@pytest.mark.parametrize("mean", [16, 1024])
def test_same_ids_as_the_library(library, mean, monkeypatch):
    monkeypatch.setattr(bpe.pieces, "__defaults__", (mean,))
    encoder = bpe.Encoder(bpe.read_vocabulary(PATH), cache_bytes=200_000)
    for text in odd_texts():
        want = library.encode(text, add_special_tokens=False).ids
        got = encoder.encode(text.encode())
        assert got.tolist() == want, text[:80]
        assert encoder.decode(got) == library.decode(want, skip_special_tokens=False)


def test_a_shared_passage_is_encoded_once():
    rng = random.Random(2)
    passage = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(5000)).encode()
    encoder = bpe.Encoder(bpe.read_vocabulary(PATH))
    encoder.encode(b"One start. " + passage)
    before = encoder.encoded_bytes
    encoder.encode(b"Quite another beginning of the text: " + passage + b" and an end")
    assert encoder.encoded_bytes - before < len(passage) / 5


def test_documents(spark, library):
    rows = [(i, t) for i, t in enumerate(odd_texts())] + [(3, None), (None, "no id"), (3, None)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, n_tokens string")
    got = sorted(map(tuple, bpe.round_trip_digests(docs.repartition(3)).collect()), key=str)
    want = []
    for i, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(),
                     hashlib.sha256(decoded.encode()).hexdigest()))
    assert got == sorted(want, key=str)
    copied = docs.withColumn("token_ids", F.lit("clash")).withColumn("original", F.col("text"))
    both = bpe.decode_documents(bpe.encode_documents(copied)).select("original", "decoded").collect()
    assert len(both) == len(rows) and all((r.original or "") == r.decoded for r in both)
    assert bpe.round_trip_digests(docs.limit(0)).collect() == []
