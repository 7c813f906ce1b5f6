"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has 64 bits. Any two that differ in at most four bits are found without
comparing all pairs:

* The bits are cut into segments of 23, 23 and 18 bits (the last padded to 23), the word
  length of the binary Golay code. Every 23-bit word lies within three bits of exactly one
  codeword, so decoding maps it to one of 4,096 codeword indices.
* Decoding a segment and its 23 one-bit neighbours gives one or six indices. Two segments
  at most two bits apart have such a neighbour in common, so they share an index; of two
  segments at most one bit apart, each one's own index is among the other's.
* Four errors over three segments leave either one segment without error and another with
  at most two, or two segments with at most one each. Each case has its own keys, made of
  two segments, and any linked pair meets under at least one key.

Fingerprints under one key are compared exactly. Only the links that connect a group are
kept, not all its pairs, so a group of n close copies gives about n links per key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import components
from feedlake.llm.tables import saved
from feedlake.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY_GENERATOR = 0b101011100011
SEGMENTS = ((0, 23), (23, 23), (46, 18))

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_BYTE_PLACE = np.arange(8, dtype=np.int64) * 256
_BIT_VALUE = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of UTF-8 ``text``: a bit is set if over half the shingles' hashes set it.

    A-Z count as lower case and words end at ASCII white space. A text with fewer words than
    a shingle is one shingle; a text without words, or NULL, gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    else:
        shingles = [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    per_byte = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    ones = (per_byte @ _BYTE_BITS).ravel()
    return int(_BIT_VALUE[ones * 2 > len(hashes)].sum())


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with a ``fingerprint`` column (the 64 bits as a signed long)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return docs.withColumn("fingerprint", simhash(F.col(text).cast("binary")))


def _remainders(words: np.ndarray) -> np.ndarray:
    """Each 23-bit word modulo the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= ((rest >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return rest


def _error_patterns() -> np.ndarray:
    """The at most three wrong bits that each of the 2,048 remainders stands for."""
    one = 1 << np.arange(23, dtype=np.int64)
    two = (one[:, None] | one).ravel()
    patterns = np.concatenate([[0], (two[:, None] | one).ravel()])
    table = np.zeros(2048, dtype=np.int64)
    table[_remainders(patterns)] = patterns
    return table


_ERRORS = _error_patterns()
_NEIGHBOURS = np.concatenate([[0], 1 << np.arange(23, dtype=np.int64)])


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword nearest to each 23-bit word."""
    return (words ^ _ERRORS[_remainders(words)]) >> 11


def near_indices(words: np.ndarray) -> np.ndarray:
    """The distinct codeword indices around each word: six columns, -1 where there are fewer."""
    found = np.sort(codeword_index(words[:, None] ^ _NEIGHBOURS), axis=1)
    first = np.ones(found.shape, dtype=bool)
    first[:, 1:] = found[:, 1:] != found[:, :-1]
    out = np.full((len(words), 6), -1, dtype=np.int64)
    row, column = np.nonzero(first)
    out[row, (np.cumsum(first, axis=1) - 1)[row, column]] = found[row, column]
    return out


def _keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every (key, fingerprint) of some distinct fingerprints."""
    bits = prints.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in SEGMENTS]
    own = [codeword_index(p) for p in parts]
    near = [near_indices(p) for p in parts]
    keys, owners = [], []

    def add(kind: int, fixed: np.ndarray, choices: np.ndarray, fixed_first: bool) -> None:
        row, column = np.nonzero(choices >= 0)
        chosen, given = choices[row, column], fixed[row]
        pair = (given << 23) | chosen if fixed_first else (chosen << 23) | given
        keys.append((kind << 46) | pair)
        owners.append(prints[row])

    for i in range(3):
        for j in range(3):
            if i != j:  # segment i agrees, segment j has at most two errors
                add(3 * i + j, parts[i], near[j], True)
            if i < j:  # segments i and j have at most one error each
                add(9 + i + j, own[i], near[j], True)
                add(9 + i + j, own[j], near[i], False)
    return np.concatenate(keys), np.concatenate(owners)


def _key_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        prints = pdf["fingerprint"].to_numpy(dtype=np.int64)
        for start in range(0, len(prints), 4096):
            key, owner = _keys(prints[start : start + 4096])
            yield pd.DataFrame({"key": key, "fingerprint": owner})


def connecting_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links at ``max_bits`` or fewer that connect what such links connect, one per node reached."""
    links, rest = [], prints
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            close = np.bitwise_count(rest ^ at) <= max_bits
            if close.any():
                links += [(at, x) for x in rest[close]]
                reached += list(rest[close])
                rest = rest[~close]
    return links


def _link_rows(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links among equal keys; rows come sorted by key, and one key may span batches."""
    held_key, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def links(key: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
        sizes = np.diff(np.r_[starts, len(key)])
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= max_bits]
        found = [np.stack([prints[two], prints[two + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if more := connecting_links(np.unique(prints[start : start + size]), max_bits):
                found.append(np.array(more, dtype=np.uint64))
        pairs = np.sort(np.concatenate(found).view(np.int64), axis=1)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    for pdf in batches:
        key = np.concatenate([held_key, pdf["key"].to_numpy(dtype=np.int64)])
        prints = np.concatenate([held, pdf["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)])
        if not len(key):
            continue
        last = np.searchsorted(key, key[-1])  # the last key may go on in the next batch
        yield links(key[:last], prints[:last])
        held_key, held = key[last:], prints[last:]
    yield links(held_key, held)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` connecting all distinct fingerprints at ``max_bits`` (up to 4) or fewer."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the keys find fingerprints at most 4 bits apart")
    keyed = prints.mapInPandas(_key_rows, "key long, fingerprint long")
    sorted_keys = keyed.repartition("key").sortWithinPartitions("key")
    return sorted_keys.mapInPandas(lambda b: _link_rows(b, max_bits), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest key that links reach, the row's own included (a NULL
    key is only reported when the whole component has no other). NULL and empty texts have
    fingerprint zero and are linked like any other. Repeated rows stay repeated. An empty
    table gives an empty result. Other columns are ignored.
    """
    slim = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    prints = saved(fingerprints(slim, "_text", shingle_words).select("_key", "fingerprint"), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("_key").alias("first")), "distinct_fingerprints")
    roots = components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = saved(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint_components")
    return prints.join(labels, "fingerprint").select(
        F.col("_key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id among its near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
