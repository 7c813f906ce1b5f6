"""Hard negatives: for an anchor and one of its positives, the rows of other labels that score
almost as high.

Scores are inner products of vectors rounded to integers. One more coordinate gives all vectors the
same length; then a score and the distance to the anchor determine each other, and a window of scores
is an annulus, a range of distances.

The rows are indexed by a multiway tree. Each inner node has some split points, and a row goes on to
the nearest one's subtree. For each split point and each sibling subtree the node keeps the range
of distances between them, over all rows. By the triangle inequality these ranges rule out every
subtree that cannot reach an anchor's annulus. What remains is compared exactly, leaf by leaf.

The split points come from a sample of ``SAMPLE`` rows, whatever the table's size; the index
holds every row, and results don't depend on the sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedlake.llm.tables import saved

SAMPLE = 8192
SPLIT_POINTS = 8
# Sampled rows up to which a node stays a leaf.
LEAF_ROWS = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores between this part of its positive's score, in hundredths, and all of it.
LOWEST_SCORE = 80
SCALE = 256
# Rows and anchors compared in one task at a time.
_BLOCK = 8192
_ANCHORS = 512
_SLACK = 1e-6
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """Split points chosen from a sample, and the distance ranges of the rows sorted in."""

    def __init__(self, sample: np.ndarray):
        self.points: list[np.ndarray] = []
        self.children: list[list[int]] = []  # a node's number, or -1 minus a leaf's
        self.leaves = 0
        self.root = self._grow(sample)
        self.low = [np.full((len(p), len(p)), np.inf) for p in self.points]
        self.high = [np.full((len(p), len(p)), -np.inf) for p in self.points]

    def _grow(self, rows: np.ndarray) -> int:
        chosen = [0] if len(rows) > LEAF_ROWS else []
        nearest = _distances(rows, rows[:1])[:, 0] if chosen else np.zeros(0)
        while chosen and len(chosen) < SPLIT_POINTS and nearest.max() > _SLACK:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _distances(rows, rows[chosen[-1:]])[:, 0])
        if len(chosen) < 2:  # few rows, or all alike
            self.leaves += 1
            return -self.leaves
        node, points = len(self.points), rows[chosen]
        self.points.append(points)
        self.children.append([])
        part = _distances(rows, points).argmin(axis=1)
        self.children[node] = [self._grow(rows[part == i]) for i in range(len(points))]
        return node

    def sort_in(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row; widens the ranges to hold them."""
        leaf, todo = np.zeros(len(rows), dtype=np.int64), [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                leaf[at] = -1 - node
            elif len(at):
                distance = _distances(rows[at], self.points[node])
                part = distance.argmin(axis=1)
                for i, child in enumerate(self.children[node]):
                    if (part == i).any():
                        own = distance[part == i]
                        self.low[node][:, i] = np.minimum(self.low[node][:, i], own.min(axis=0))
                        self.high[node][:, i] = np.maximum(self.high[node][:, i], own.max(axis=0))
                        todo.append((child, at[part == i]))
        return leaf

    def reached(self, rows: np.ndarray, near: np.ndarray, far: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row of ``rows`` and a leaf that may hold something between ``near`` and ``far`` from it."""
        found, todo = [], [(self.root, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            if node < 0:
                found.append((at, np.full(len(at), -1 - node)))
            elif len(at):
                distance = _distances(rows[at], self.points[node])[:, :, None]
                least = np.maximum(self.low[node] - distance, distance - self.high[node]).max(axis=1)
                most = (distance + self.high[node]).min(axis=1)
                open_ = (least <= far[at, None] + slack) & (most >= near[at, None] - slack)
                todo += [(child, at[open_[:, i]]) for i, child in enumerate(self.children[node])]
        return tuple(np.concatenate([f[i] for f in found]) for i in (0, 1))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with one more coordinate that makes them all as long as the longest."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))])


def _best(scores: np.ndarray, keys: np.ndarray, allowed: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest allowed scores, ties to the smaller key."""
    at = np.flatnonzero(allowed)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], -n)[-n]]
    return at[np.lexsort((keys[at], -scores[at]))][:n]


def integer_vectors(df: DataFrame, is_anchor: Column, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """``(key, label, vector, is_anchor)`` of the rows that take part, one for each key, with each
    component ``x`` as ``floor(scale * x)`` and the label as a hash."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = df.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    row = F.struct(F.xxhash64(label).alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    return rows.groupBy(F.col(key).cast("long").alias("key")).agg(F.min(row).alias("row")).select("key", "row.*")


def build_index(rows: DataFrame) -> tuple[DataFrame, Broadcast] | None:
    """``rows`` with their leaf and vectors as bytes, and the tree with its sample; None without rows."""
    context = rows.sparkSession.sparkContext
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size, longest = rows.agg(F.max(F.size("vector")), F.max(length)).first()
    if size is None:
        return None
    filled = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(size) - F.size("vector"))))
    sample = filled.orderBy(F.xxhash64("key"), "key").limit(SAMPLE).toPandas()
    vectors = np.array(sample["vector"].tolist(), dtype=np.float64).reshape(len(sample), size)
    tree = Tree(_level(vectors, longest))
    empty = context.broadcast(tree)

    def sort_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            own = np.array(pdf["vector"].tolist(), dtype=np.float64).reshape(len(pdf), size)
            yield pdf.assign(vector=[v.tobytes() for v in own], leaf=empty.value.sort_in(_level(own, longest)))

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = deepcopy(empty.value)
        for pdf in batches:
            own.sort_in(_level(_matrix(pdf["vector"]), longest))
        for node, (low, high) in enumerate(zip(own.low, own.high)):
            place = np.arange(low.size)
            yield pd.DataFrame({"node": node, "place": place, "low": low.ravel(), "high": high.ravel()})

    index = saved(
        filled.mapInPandas(sort_in, "key long, label long, vector binary, is_anchor boolean, leaf long"), "vector_index"
    )
    found = index.mapInPandas(ranges, "node int, place int, low double, high double")
    for r in found.groupBy("node", "place").agg(F.min("low").alias("low"), F.max("high").alias("high")).collect():
        tree.low[r.node].flat[r.place], tree.high[r.node].flat[r.place] = r.low, r.high
    return index, context.broadcast((tree, longest, vectors, sample["key"].to_numpy(), sample["label"].to_numpy()))


def _compared(rows: DataFrame, anchors: DataFrame, compare: Callable, schema: str) -> DataFrame:
    """``compare(rows, anchors)`` for all that share a leaf, cut into blocks of bounded size.

    Counts per leaf are broadcast: there are at most as many leaves as sampled rows.
    """

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias(name))

    cells = F.broadcast(saved(parts(rows, "n").join(parts(anchors, "m"), "leaf"), "leaf_blocks"))
    own = F.pmod(F.xxhash64("key"), "n").cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("m") - 1)).alias("j")
    other = F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"), F.pmod(F.xxhash64("key"), "m").cast("int").alias("j")
    left = rows.join(cells, "leaf").select(*rows.columns, *own).groupBy("leaf", "i", "j")
    right = anchors.join(cells, "leaf").select(*anchors.columns, *other).groupBy("leaf", "i", "j")
    return left.cogroup(right).applyInPandas(compare, schema)


def hard_negatives(
    df: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST_SCORE, scale: int = SCALE,
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are its ``positives`` highest-scoring other rows of the same label. For each
    come the ``negatives`` highest-scoring rows of other labels whose score is at most the positive's
    and at least ``lowest`` hundredths of it; ties go to the smaller key, and with fewer rows all are
    returned. ``rank`` counts the negatives of one positive from 1. A positive without a negative
    has no row.

    ``is_anchor`` is a condition on the columns of ``df``. Rows without key, label or vector, or with a NULL or
    non-finite component, take no part. Shorter vectors count as filled up with zeros. Of several rows
    with one key, one counts. An empty table gives an empty result. Other columns are ignored. Scores are exact up to 2^53.
    """
    rows = saved(integer_vectors(df, is_anchor, key, vector, label, scale), "integer_vectors")
    built = build_index(rows)
    if built is None:
        return df.sparkSession.createDataFrame([], _RESULT)
    index, shared = built

    def reach(pdf: pd.DataFrame, lowest_scores: np.ndarray, highest_scores: np.ndarray) -> pd.DataFrame:
        """Each anchor with every leaf that may hold a score between the two."""
        tree, longest = shared.value[:2]
        own = _matrix(pdf["vector"])
        around = (own * own).sum(axis=1) + longest
        near, far = (np.sqrt(np.maximum(around - 2 * s, 0)) for s in (highest_scores, lowest_scores))
        places = np.column_stack([own, np.zeros(len(own))])
        at, leaf = tree.reached(places, near, far, _SLACK * (1 + np.sqrt(longest)))
        return pdf.iloc[at].assign(leaf=leaf)

    def positive_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, _, vectors, keys, labels = shared.value
        for pdf in batches:
            for start in range(0, len(pdf), _ANCHORS):
                part = pdf.iloc[start : start + _ANCHORS]
                scores = _matrix(part["vector"]) @ vectors.T
                scores[(part["label"].to_numpy()[:, None] != labels) | (part["key"].to_numpy()[:, None] == keys)] = -np.inf
                # The sample's own best rows are a bar that the best of all rows reach.
                bar = np.sort(scores, axis=1)[:, -positives] if len(keys) >= positives else np.full(len(part), -np.inf)
                yield reach(part, bar, np.full(len(part), np.inf))

    def find_positives(_: tuple, rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        keys, labels = rows["key"].to_numpy(), rows["label"].to_numpy()
        vectors, found = _matrix(rows["vector"]), []
        for anchor in anchors.itertuples():
            scores = vectors @ np.frombuffer(anchor.vector)
            best = _best(scores, keys, (labels == anchor.label) & (keys != anchor.key), positives)
            found += [(anchor.key, keys[i], scores[i]) for i in best]
        return pd.DataFrame(found, columns=["key", "positive_id", "positive_score"])

    def negative_leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, _, vectors, keys, labels = shared.value
        for pdf in batches:
            bars = []
            for anchor in pdf.itertuples():
                scores = np.sort((vectors @ np.frombuffer(anchor.vector))[labels != anchor.label])
                bar = np.inf
                for score in anchor.positive_scores:
                    below = np.searchsorted(scores, score, side="right") - negatives
                    bar = min(bar, max(lowest * score / 100, scores[below] if below >= 0 else -np.inf))
                bars.append(bar)
            yield reach(pdf, np.array(bars), pdf["positive_scores"].map(max).to_numpy())

    def find_negatives(_: tuple, rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        keys, labels = rows["key"].to_numpy(), rows["label"].to_numpy()
        vectors, found = _matrix(rows["vector"]), []
        for anchor in anchors.itertuples():
            scores, other = vectors @ np.frombuffer(anchor.vector), labels != anchor.label
            for positive, score in zip(anchor.positive_ids, anchor.positive_scores):
                best = _best(scores, keys, other & (scores <= score) & (100 * scores >= lowest * score), negatives)
                found += [(anchor.key, positive, keys[i], score, scores[i]) for i in best]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    anchor = "key long, label long, vector binary"
    anchors = index.where("is_anchor").select("key", "label", "vector")
    visits = saved(anchors.mapInPandas(positive_leaves, f"{anchor}, leaf long"), "positive_leaves")
    found = _compared(index, visits, find_positives, "key long, positive_id long, positive_score double")
    order = W.partitionBy("key").orderBy(F.desc("positive_score"), "positive_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    listed = best.where("positive_score >= 0").groupBy("key").agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores")
    )
    more = "positive_ids array<long>, positive_scores array<double>"
    windows = saved(anchors.join(listed, "key"), "anchor_positives")
    visits = saved(windows.mapInPandas(negative_leaves, f"{anchor}, {more}, leaf long"), "negative_leaves")
    found = _compared(
        index, visits, find_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score double, negative_score double",
    )
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    whole = [F.col(c).cast("long").alias(c) for c in ("positive_score", "negative_score")]
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", *whole)
