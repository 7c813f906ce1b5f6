"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts, up to three bytes deep. A byte's probability
comes from the deepest context that has seen it; each context that has not costs an escape,
whose probability is the context's share of first-time bytes (PPM's method C). Counts are
frozen after training, so the code length of a byte depends only on the three bytes before
it and becomes one table lookup for all languages at once. A text's language is the one
whose tree codes the whole text in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedlake.sources.tables import read_table

UNKNOWN = "und"
DEPTH = 3
# Training reads at most this many labelled documents of each language, chosen by hash.
SAMPLE_DOCUMENTS = 1000
# A three-byte context must have been met this often in some language to get its own node.
MIN_CONTEXT = 8
_PAD = b"\n" * DEPTH
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class Model:
    """Frozen statistics. ``symbol`` maps bytes to the training alphabet (0: never met),
    ``node`` maps a three-symbol context to its deepest node, and ``bits[node, symbol]`` holds
    each language's code length."""

    languages: list[str]
    symbol: np.ndarray
    node: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits each language needs for each whole text, one row a text."""
        out = np.zeros((len(texts), len(self.languages)))
        size = int(self.bits.shape[1])
        for i, text in enumerate(texts):
            for at in range(0, len(text), _BLOCK_BYTES):
                before = text[max(0, at - DEPTH) : at].rjust(DEPTH, b"\n")
                s = self.symbol[np.frombuffer(before + text[at : at + _BLOCK_BYTES], dtype=np.uint8)]
                nodes = self.node[(s[:-3] * size + s[1:-2]) * size + s[2:-1]]
                out[i] += self.bits[nodes, s[3:]].sum(axis=0, dtype=np.float64)
        return out


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each run of four bytes occurs, by language, as one number a run."""
    for pdf in batches:
        for lang, text in zip(pdf["lang"], pdf["text"]):
            raw = np.frombuffer(_PAD + text, dtype=np.uint8).astype(np.int64)
            grams, n = np.unique((raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:], return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": grams, "n": n})


def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of a node's symbols: its counts, and by escape those of the shorter context."""
    total = counts.sum(axis=-1, keepdims=True)
    kinds = (counts > 0).sum(axis=-1, keepdims=True)
    scale = np.maximum(total + kinds, 1)
    return np.where(counts > 0, counts / scale, np.where(total > 0, kinds / scale, 1.0) * shorter)


def build_model(grams: pd.DataFrame) -> Model | None:
    """The trees of all languages from their four-byte counts (``lang, gram, n``)."""
    if grams.empty:
        return None
    languages = sorted(grams["lang"].unique())
    lang = np.searchsorted(languages, grams["lang"])
    raw = grams["gram"].to_numpy(dtype=np.int64)
    seen = np.unique(np.r_[raw & 255, 10])
    symbol = np.zeros(256, dtype=np.int64)
    symbol[seen] = np.arange(1, len(seen) + 1)
    size = len(seen) + 1
    c3, c2, c1, s = (symbol[(raw >> shift) & 255] for shift in (24, 16, 8, 0))
    n = grams["n"].to_numpy(dtype=np.float64)

    def node_counts(context: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The contexts met at least ``least`` times in a language, and their counts."""
        kept, place = np.unique(context, return_inverse=True)
        counts = np.zeros((len(kept), len(languages), size))
        np.add.at(counts, (place, lang, s), n)
        often = counts.sum(axis=2).max(axis=1) >= least
        return kept[often], counts[often]

    # Symbol 0 (never met) has no counts, so it always pays the escapes down to this guess.
    root = _blend(node_counts(np.zeros_like(s), 0)[1], np.full(size, 1 / 256))
    tables, node = [root], np.zeros(size**DEPTH, dtype=np.int32)
    every = np.arange(size**DEPTH)
    parents, first = np.zeros(1, dtype=np.int64), 1
    for depth, context in enumerate((c1, c2 * size + c1, (c3 * size + c2) * size + c1), start=1):
        kept, counts = node_counts(context, MIN_CONTEXT if depth == DEPTH else 1)
        place = np.zeros(size**depth, dtype=np.int64)
        place[kept] = np.arange(first, first + len(kept))
        shorter = np.concatenate(tables)[parents[kept % size ** (depth - 1)]]
        tables.append(_blend(counts, shorter))
        # Contexts without a node of this depth stay with their shorter context's.
        parents = np.where(place > 0, place, parents[np.arange(size**depth) % size ** (depth - 1)])
        first += len(kept)
    node[:] = parents[every]
    bits = -np.log2(np.concatenate(tables)).transpose(0, 2, 1)
    return Model(languages, symbol, node, np.ascontiguousarray(bits, dtype=np.float32))


def train(labelled: DataFrame, key: str, text: str = "text", lang: str = "lang", sample: int = SAMPLE_DOCUMENTS) -> Model | None:
    """A model of every language in ``labelled``, or None if no row has both text and label.

    Learns from the ``sample`` documents of each language whose keys hash lowest. Choosing
    reads keys and labels only, and counting is spread over the executors; what comes back is
    one row per language and distinct run of four bytes.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    rank = F.row_number().over(W.partitionBy("lang").orderBy("_order"))
    order = F.xxhash64(F.col(key))
    chosen = known.select(F.col(lang).alias("lang"), order.alias("_order")).distinct()
    chosen = chosen.withColumn("_rank", rank).where(F.col("_rank") <= sample).drop("_rank")
    texts = known.select(F.col(lang).alias("lang"), order.alias("_order"), F.col(text).cast("binary").alias("text"))
    grams = texts.join(chosen, ["lang", "_order"]).select("lang", "text").mapInPandas(
        _count_grams, "lang string, gram long, n long"
    )
    return build_model(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def predict(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, replacing columns of those names.

    ``score`` is the probability of the predicted language given equal chances before. A text
    that is NULL or has no letter, and every text when there is no model, is ``und`` with
    score 0. Ties go to the first language in name order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        bits = shared.value.code_lengths([t or b"" for t in texts])
        best = bits.argmin(axis=1)
        odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000))
        names = np.array(shared.value.languages, dtype=object)[best]
        return pd.DataFrame({"lang_pred": names, "score": 1 / odds.sum(axis=1)})

    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_guess", guess(F.when(has_letter, F.col(text).cast("binary"))))
        .withColumn("lang_pred", F.when(has_letter, F.col("_guess.lang_pred")).otherwise(UNKNOWN))
        .withColumn("score", F.when(has_letter, F.col("_guess.score")).otherwise(0.0))
        .drop("_guess")
    )


def held_out(key: str = "doc_id"):
    """True for the quarter of documents (by checksum of the key) that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()), "doc_id")
    slim = docs.select("doc_id", held_out().alias("held_out"), "text")
    return predict(slim, model).select("doc_id", "held_out", "lang_pred", "score")
