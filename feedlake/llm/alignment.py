"""Alignment of the tokens that two tokenizers give the same text.

Tokens of both cover the same bytes. Places where a token of each ends cut a text into groups;
two tokens are linked where their bytes overlap. Between two neighbouring token ends of either
kind lies exactly one link, so links are counted without comparing tokens.

How often a pair of ids is linked in the whole corpus is kept in dense vectors:

1. every text is encoded once by both tokenizers and the ids are stored;
2. each task counts the id pairs of its texts; the distinct pairs get a minimal perfect hash;
3. tasks add their counts up in vectors indexed by that hash, and the vectors are summed in two steps;
4. a second pass aligns the texts again and looks the counts up; the stored keys tell whether the
   hash met a known pair.

The number of distinct pairs is limited by the vocabularies, not by the corpus. Beyond
``PAIRS_AT_A_TIME`` they are split by hash, and the last two steps take one part after another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from feedlake.llm.bpe import _BEYOND_LATIN, Encoder, read_vocabulary
from feedlake.llm.perfect_hash import PerfectHash
from feedlake.llm.tables import saved
from feedlake.sources.tables import read_table

# Distinct id pairs whose counts are held in memory at once: 16 bytes each.
PAIRS_AT_A_TIME = 1 << 22
_COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
# Texts encoded between two outputs, and tokens aligned in one vectorised step.
_TEXTS_AT_A_TIME = 500
_PAIRS_HELD = 1 << 18
_TOKENS_AT_A_TIME = 1 << 17
# Counts in one stored piece of a vector, and how many tasks' pieces are added up in one step.
_PIECE = 1 << 16
_FAN_IN = 16


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a sentencepiece one (b) for the same texts."""

    def __init__(self, vocabulary: str, pieces: bytes):
        encoder = Encoder(vocabulary)
        self.fast, self.exact = encoder.fast, encoder.exact
        self.exact.encode_special_tokens = True  # their strings inside a text are ordinary text
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [self.fast.decode_single_token_bytes(i) for i in range(self.exact.get_vocab_size())]
        self.bytes_b = [self._piece(i) for i in range(self.processor.vocab_size())]

    def _piece(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        if self.processor.is_byte(i):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, text: bytes | None) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids of a space and ``text``; none if either loses or changes a byte."""
        if not text:
            return [], []
        spaced, whole = text.decode("utf-8", "replace"), b" " + text
        b = self.processor.encode(spaced)  # adds the space itself
        if b"".join([self.bytes_b[i] for i in b]) != whole:
            return [], []
        if _BEYOND_LATIN.search(spaced):
            a = self.exact.encode(" " + spaced, add_special_tokens=False).ids
        else:
            a = self.fast.encode_ordinary(" " + spaced)
        return (a, b) if b"".join([self.bytes_a[i] for i in a]) == whole else ([], [])


@lru_cache(maxsize=1)
def tokenizer_pair(vocabulary: str, pieces: bytes) -> TokenizerPair:
    """This process's tokenizers, kept from task to task."""
    return TokenizerPair(vocabulary, pieces)


class Alignment:
    """The groups and links of a run of texts, given as ids with the texts' offsets into them."""

    def __init__(self, a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray,
                 lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.a, self.b, self.at_a, self.at_b = a, b, at_a, at_b
        self.ends_a, self.ends_b = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
        ends = np.concatenate([self.ends_a, self.ends_b])
        ends.sort(kind="stable")
        ends = ends[np.diff(ends, prepend=0) > 0]
        in_a, in_b = np.searchsorted(self.ends_a, ends), np.searchsorted(self.ends_b, ends)
        self.pairs = a[in_a].astype(np.int64) * len(lengths_b) + b[in_b]
        self.group_ends = ends[(self.ends_a[in_a] == ends) & (self.ends_b[in_b] == ends)]
        starts = np.concatenate([[0], self.ends_a])[at_a]
        self.at_link = np.searchsorted(ends, starts, side="right")
        self.at_group = np.searchsorted(self.group_ends, starts, side="right")

    def per_text(self, of_links: np.ndarray) -> np.ndarray:
        """The sum over each text's links."""
        return np.diff(np.concatenate([[0], np.cumsum(of_links)])[self.at_link])

    def texts(self, spellings: pa.Array, size_a: int, size_b: int) -> pa.Array:
        """Each text's groups in order, as ``a1,a2|b1;a3|b2,b3`` (see :func:`_spellings`)."""
        group_a = np.searchsorted(self.group_ends, self.ends_a)
        group_b = np.searchsorted(self.group_ends, self.ends_b)
        groups = np.arange(len(self.group_ends))
        last_a = np.diff(group_a, append=-1) != 0
        last_b = (np.diff(group_b, append=-1) != 0).astype(np.int64)
        last_b[self.at_b[1:][np.diff(self.at_b) > 0] - 1] = 2
        order = np.empty(len(self.a) + len(self.b), dtype=np.int64)
        order[np.arange(len(self.a)) + np.searchsorted(group_b, groups)[group_a]] = self.a + size_a * last_a
        order[np.arange(len(self.b)) + np.searchsorted(group_a, groups, side="right")[group_b]] = (
            2 * size_a + self.b + size_b * last_b
        )
        words = spellings.take(pa.array(order))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(self.at_a + self.at_b, pa.int32()), words), "")


def _spellings(size_a: int, size_b: int) -> pa.Array:
    """Each id with what follows it: inside a group, at its end, and at the end of a text."""
    a, b = [str(i) for i in range(size_a)], [str(i) for i in range(size_b)]
    return pa.array([x + end for ids, ends in ((a, ",|"), (b, ",;")) for end in ends for x in ids] + b)


def _aligned(batches: Iterator[pa.RecordBatch], lengths_a: np.ndarray, lengths_b: np.ndarray
             ) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Each batch of stored ids in pieces of bounded size (or one text), aligned."""
    for batch in batches:
        at_a, at_b = (batch.column(c).offsets.to_numpy().astype(np.int64) for c in ("a", "b"))
        ids_a, ids_b = (batch.column(c).values.to_numpy(zero_copy_only=False) for c in ("a", "b"))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(at_a, at_a[start] + _TOKENS_AT_A_TIME, side="right")) - 1)
            stop = min(stop, batch.num_rows)
            part_a, part_b = at_a[start : stop + 1], at_b[start : stop + 1]
            yield batch.slice(start, stop - start), Alignment(
                ids_a[part_a[0] : part_a[-1]], ids_b[part_b[0] : part_b[-1]],
                part_a - part_a[0], part_b - part_b[0], lengths_a, lengths_b,
            )
            start = stop


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Equal keys as one, with their counts added."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, np.concatenate(counts), len(distinct)).astype(np.int64)


def _pair_counts(aligned: Iterator[tuple[pa.RecordBatch, Alignment]]) -> Iterator[pa.RecordBatch]:
    """``(pair, n)``: the id pairs of one task's texts with their links, added up before they leave it."""
    keys, counts, held = [], [], 0

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _summed(keys, counts)], names=["pair", "n"])

    for _, part in aligned:
        pair, n = np.unique(part.pairs, return_counts=True)
        keys.append(pair)
        counts.append(n)
        held += len(pair)
        if held > _PAIRS_HELD:
            distinct, total = _summed(keys, counts)
            keys, counts, held = [distinct], [total], len(distinct)
            if held > _PAIRS_HELD // 2:
                yield out()
                keys, counts, held = [], [], 0
    if keys:
        yield out()


def encode_both(docs: DataFrame, vocabulary: str, pieces: bytes) -> DataFrame:
    """``docs`` with ``a`` and ``b``, both tokenizers' ids, in place of its last column, the text's bytes."""
    files = docs.sparkSession.sparkContext.broadcast((vocabulary, pieces))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(*files.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS_AT_A_TIME):
                rows = batch.slice(start, _TEXTS_AT_A_TIME)
                ids = [pair.encode(text.as_py()) for text in rows.columns[-1]]
                lists = []
                for side in (0, 1):
                    ends = pa.array(np.cumsum([0, *(len(i[side]) for i in ids)]), pa.int32())
                    flat = np.concatenate([np.asarray(i[side], dtype=np.int32) for i in ids])
                    lists.append(pa.ListArray.from_arrays(ends, pa.array(flat)))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *lists], names=[*rows.schema.names[:-1], "a", "b"])

    ids = [StructField(c, ArrayType(IntegerType())) for c in ("a", "b")]
    return docs.mapInArrow(encoded, StructType([*docs.schema.fields[:-1], *ids]))


@dataclass
class PairCounts:
    """How often some id pairs are linked: two vectors in the order of the pairs' hash."""

    numbers: PerfectHash
    keys: np.ndarray
    counts: np.ndarray

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The count of each pair, 0 for pairs not among the keys."""
        number = self.numbers.numbers(pairs)
        return np.where((number >= 0) & (self.keys[number] == pairs), self.counts[number], 0)


def count_pairs(tokens: DataFrame, lengths_a: np.ndarray, lengths_b: np.ndarray,
                pairs_at_a_time: int = PAIRS_AT_A_TIME) -> Iterator[PairCounts]:
    """The counts of all id pairs that ``tokens`` link, one part of the pairs after another."""
    context = tokens.sparkSession.sparkContext
    partial = saved(
        tokens.mapInArrow(lambda b: _pair_counts(_aligned(b, lengths_a, lengths_b)), "pair long, n long"), "pair_counts"
    )
    distinct = saved(partial.select("pair").distinct(), "pairs")
    parts = -(-distinct.count() // pairs_at_a_time)
    for part in range(parts):
        chosen = F.pmod(F.xxhash64("pair"), F.lit(parts)) == part
        pairs = distinct.where(chosen).toPandas()["pair"].to_numpy()
        numbers = PerfectHash(pairs)
        shared = context.broadcast(numbers)

        def dense(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            counts = np.zeros(shared.value.size, dtype=np.int64)
            for pdf in batches:
                np.add.at(counts, shared.value.numbers(pdf["pair"].to_numpy()), pdf["n"].to_numpy())
            for start in range(0, len(counts), _PIECE):
                yield pd.DataFrame({"start": [start], "counts": [counts[start : start + _PIECE].tobytes()]})

        def add(pdf: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(v, dtype=np.int64) for v in pdf["counts"])
            return pd.DataFrame({"start": pdf["start"].iloc[:1], "counts": [total.tobytes()]})

        schema = "start long, counts binary"
        vectors = partial.where(chosen).coalesce(_FAN_IN**2).mapInPandas(dense, schema)
        vectors = vectors.withColumn("task", F.spark_partition_id() % _FAN_IN)
        summed = vectors.groupBy("start", "task").applyInPandas(add, schema).groupBy("start").applyInPandas(add, schema)
        pieces = summed.toPandas().sort_values("start")["counts"]
        keys = np.empty_like(pairs)
        keys[numbers.numbers(pairs)] = pairs
        yield PairCounts(numbers, keys, np.frombuffer(b"".join(pieces), dtype=np.int64))


def align(docs: DataFrame, key: str = "doc_id", text: str = "text", vocabulary_path: str | None = None,
          pieces_path: str | None = None, pairs_at_a_time: int = PAIRS_AT_A_TIME) -> DataFrame:
    """``(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups)`` for every row.

    ``groups`` spells the ids of each group, as in ``a1,a2|b1;a3|b2,b3``. ``count_sum`` adds up, over
    the text's links, how often the corpus links the same two ids; ``n_best`` counts the links whose
    ids are linked at least as often as any other pair with the same b. NULL and empty texts, and
    those that a tokenizer does not give back byte for byte, have no tokens: zeros and an empty text.
    Repeated rows count as often as they occur; very long texts are aligned whole; an empty table
    gives an empty result. Other columns are ignored. The tokenizer files are by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder ``$TOKENIZER_DIR``.
    """
    context = docs.sparkSession.sparkContext
    vocabulary = read_vocabulary(vocabulary_path)
    with open(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    both = tokenizer_pair(vocabulary, pieces)
    lengths_a, lengths_b = (np.array([len(t) for t in side]) for side in (both.bytes_a, both.bytes_b))
    size_a, size_b = len(lengths_a), len(lengths_b)

    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).cast("binary"))
    tokens = saved(encode_both(rows, vocabulary, pieces), "tokens_of_both")
    counted, highest = [], np.zeros(size_b, dtype=np.int64)
    for part in count_pairs(tokens, lengths_a, lengths_b, pairs_at_a_time):
        np.maximum.at(highest, part.keys % size_b, part.counts)
        counted.append(context.broadcast(part))

    def looked_up(batches: Iterator[pa.RecordBatch], shared: Broadcast | None, first: bool) -> Iterator[pa.RecordBatch]:
        spellings = _spellings(size_a, size_b) if first else None
        for batch, found in _aligned(batches, lengths_a, lengths_b):
            count = shared.value.look_up(found.pairs) if shared else np.zeros(0, dtype=np.int64)
            best = (count > 0) & (count == highest[found.pairs % size_b])
            of_text = [np.diff(x) for x in (found.at_a, found.at_b, found.at_group, found.at_link)]
            numbers = [x if first else np.zeros_like(x) for x in of_text] + [found.per_text(best), found.per_text(count)]
            groups = found.texts(spellings, size_a, size_b) if first else pa.array([""] * batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("row"), *(pa.array(x, pa.int64()) for x in numbers), groups],
                names=["key", "row", *_COUNTS, "groups"],
            )

    schema = StructType([
        *tokens.schema.fields[:2], *(StructField(c, LongType()) for c in _COUNTS), StructField("groups", StringType()),
    ])
    parts = [
        tokens.mapInArrow(lambda b, shared=shared, first=i == 0: looked_up(b, shared, first), schema)
        for i, shared in enumerate(counted or [None])
    ]
    found = parts[0]
    if len(parts) > 1:
        sums = [F.sum(c).alias(c) for c in _COUNTS]
        found = reduce(DataFrame.unionAll, parts).groupBy("key", "row").agg(*sums, F.max("groups").alias("groups"))
    return found.drop("row").withColumnRenamed("key", key)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, with a digest of its groups."""
    found = align(read_table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", *_COUNTS, digest.alias("groups_sha256"))
