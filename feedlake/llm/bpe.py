"""Byte-level BPE encoding and decoding with reuse of content-defined chunks.

A rolling hash over the last 16 bytes decides where a text is cut, so a passage that occurs
in many documents is cut alike in all of them, wherever it stands. Each distinct chunk is
encoded once and reused by every later document of the same worker, whichever task brings
it (a bounded cache; nothing is shuffled).

A cut may fall inside a word, where the chunks' own encodings would be wrong. Joins are
repaired by encoding again what lies between the last word end of the left chunk and the
first word end of the right one. The span widens over whole chunks until both edges lie
between a printable character and a space: the vocabulary's splitting rule never lets a
token cross such a place, so there the pieces agree exactly with an encoding of the whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from feedlake.sources.tables import read_table

CACHE_BYTES = 16 << 20
OUTPUT_BYTES = 4 << 20
MEAN_CHUNK = 2048

# The splitting rule of byte-level vocabularies of this family.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WORD_END = re.compile(rb"[!-~] ")
# Letters up to here have the same classes in every Unicode version in use.
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")
_WINDOW_BITS = 4
_BYTE_HASH = np.array([(i * 2654435761 + 97) * 40503 % (1 << 32) for i in range(256)], dtype=np.uint32)


def chunk_ends(data: bytes, mean: int = MEAN_CHUNK) -> list[int]:
    """Where to cut ``data``: after places whose 16-byte hash is 0 modulo ``mean`` (a power of two)."""
    raw = np.frombuffer(data, dtype=np.uint8)
    rolling = _BYTE_HASH[raw]
    for step in range(_WINDOW_BITS):  # doubles the window each time
        width = 1 << step
        if len(raw) > width:
            wider = rolling.copy()
            wider[width:] += rolling[:-width] * np.uint32(pow(69069, width, 1 << 32))
            rolling = wider
    ends = np.flatnonzero((rolling >> np.uint32(12)) & np.uint32(mean - 1) == 0) + 1
    ends = ends[ends < len(raw)]
    return [*ends[raw[ends] & 0xC0 != 0x80].tolist(), len(raw)]  # never inside a character


def pieces(data: bytes, mean: int = MEAN_CHUNK) -> Iterator[bytes]:
    """``data`` as chunk interiors and repaired joins, each of which encodes on its own."""
    start, join = 0, 0  # the chunk's start; where text not yet given out begins
    for end in chunk_ends(data, mean):
        first = 0 if start == 0 else (m.start() + 1 if (m := _WORD_END.search(data, start, end)) else None)
        if first is not None:
            last = data.rfind(b" ", first + 1, end)
            while last > first and not 0x20 < data[last - 1] < 0x7F:
                last = data.rfind(b" ", first + 1, last)
            if first > join:
                yield data[join:first]
            if last > first:
                yield data[first:last]
            join = max(first, last)
        start = end
    if join < len(data):
        yield data[join:]


def _byte_of_symbol() -> dict[str, int]:
    """The byte each character of the vocabulary's spelling stands for: printable ones
    stand for themselves, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes texts with one vocabulary, reusing chunks it has met."""

    def __init__(self, vocabulary: str, cache_bytes: int = CACHE_BYTES):
        spec = json.loads(vocabulary)
        byte = _byte_of_symbol()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in self.special
        }
        self.fast = tiktoken.Encoding(
            "vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self.special
        )
        self.exact = Tokenizer.from_str(vocabulary)
        self.exact.no_truncation()
        self.exact.no_padding()
        self.cache: dict[bytes, np.ndarray] = {}
        self.room = self.cache_bytes = cache_bytes
        self.encoded_bytes = 0

    def _plain(self, text: str) -> np.ndarray:
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False)

    def _piece(self, data: bytes) -> np.ndarray:
        ids = self.cache.get(data)
        if ids is None:
            text = data.decode("utf-8", "replace")
            if any(s in text for s in self.special) or _BEYOND_LATIN.search(text):
                ids = np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
            else:
                ids = self._plain(text)
            self.encoded_bytes += len(data)
            cost = len(data) + ids.nbytes + 200
            self.room -= cost
            if self.room < 0:
                self.cache.clear()
                self.room = self.cache_bytes - cost
            self.cache[data] = ids
        return ids

    def encode(self, text: bytes | None) -> np.ndarray:
        """The ids of UTF-8 ``text``; none for NULL or empty text."""
        found = [self._piece(p) for p in pieces(text or b"")]
        return np.concatenate(found) if found else np.zeros(0, dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, special tokens included."""
        return self.fast.decode_bytes(ids.tolist()).decode("utf-8", "replace")


_encoders: dict[str, Encoder] = {}


def worker_encoder(vocabulary: str) -> Encoder:
    """This process's encoder for a vocabulary, kept from task to task."""
    name = hashlib.sha256(vocabulary.encode()).hexdigest()
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = Encoder(vocabulary)
    return _encoders[name]


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file at ``path`` (default: ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``)."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, text: str = "text", vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of each whole text, in place of the text column.

    NULL and empty texts have no tokens; a column already named ``token_ids`` is replaced. The
    vocabulary (a few MB) is read here and sent to the executors, which need no file of their own.
    Ids leave the worker after every few MB of text, so it never holds those of a whole batch.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        for batch in batches:
            first, ids, size = 0, [], 0
            for i, value in enumerate(batch.column(batch.num_columns - 1)):
                ids.append(encoder.encode(value.as_py()))
                size += ids[-1].nbytes
                if size >= OUTPUT_BYTES or i == batch.num_rows - 1:
                    ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).view("<i4")))
                    others = [c.slice(first, len(ids)) for c in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays([*others, lists], names=batch.schema.names)
                    first, ids, size = i + 1, [], 0

    others = docs.drop(text, "token_ids")
    schema = StructType([*others.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    slim = docs.withColumn("token_ids", F.col(text).cast("binary")).select(*schema.names)
    return slim.mapInArrow(encoded, schema)


def decode_documents(docs: DataFrame, ids: str = "token_ids", vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids spell (NULL ids: empty)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        encoder = worker_encoder(vocabulary.value)
        return pd.Series([encoder.decode(np.asarray([] if r is None else r, dtype="<u4")) for r in rows])

    return docs.withColumn("decoded", text(F.col(ids)))


def round_trip_digests(
    docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary_path: str | None = None
) -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)`` for every row: each whole text encoded
    and decoded again, with digests to compare runs and prove the round trip.

    NULL texts count as empty: no tokens, digests of nothing. Repeated rows stay repeated and
    an empty table gives an empty result. Both steps run in one pass, and the ids stay in it.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(vocabulary.value)
        for pdf in batches:
            rows = []
            for value in pdf["text"]:
                ids = encoder.encode(value)
                decoded = encoder.decode(ids).encode()
                rows.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield pd.concat([pdf[["key"]].reset_index(drop=True), found], axis=1)

    slim = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    key_type = slim.schema["key"].dataType.simpleString()
    out = slim.mapInPandas(digest, f"key {key_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trip_digests(read_table(spark, folder, "documents"))
