"""Near-duplicate documents by a similarity join of their shingle sets.

Two documents are linked if their sets of word shingles share at least a given part of their
union. Pairs are found along chosen paths, without comparing all of them:

* Documents with equal sets are one member. Each member gets a signature: the smallest token of
  its set under each of 64 hash functions. Two sets have the same smallest token as often as the
  similarity says.
* A tree splits the members by one smallest token. Members of one node whose signatures look alike
  are joined to clusters: first with the node's first member, then, where a node still holds
  several clusters, by an exhaustive comparison. A node with many members outside its largest
  cluster is first split further by more smallest tokens.
* Independent trees repeat this. A pair at similarity 0.8 misses one tree's first split with
  probability 0.2, so eight trees miss it about twice in a million.
* Inside the clusters the whole texts decide. Only the links that connect a group are kept, so
  neither step gives out all pairs of a large group.

Nodes hold only ids and signatures; the text of a clustered member travels once, or once more for
each block of a cluster too large for one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import components
from feedlake.llm.perfect_hash import mixed
from feedlake.llm.tables import beside, saved
from feedlake.sources.tables import read_table

SHINGLE_WORDS = 4
SIMILARITY = 0.8
TREES = 8
# Smallest tokens in a signature, and how many a larger node is split by.
COORDINATES = 64
BRANCHES = 3
# Members outside a node's largest group up to which it is searched exhaustively.
SMALL_NODE = 8192
# After this many splits a node's members are too alike to be told apart by splitting further.
MAX_SPLITS = 8
# How far below the limit a signature's similarity may lie: over four standard deviations.
MARGIN = 0.2
_WORDS = 1 << 18
# Members compared in one task by signatures, and by texts.
_BLOCK = 1 << 12
_TEXT_BLOCK = 1 << 10
# Members of a large cluster that every one of its blocks holds.
_PIVOTS = 32
_FACTORS = mixed(np.arange(COORDINATES), 99)[:, None] | np.uint64(1)
_COMBINE = np.uint64(0xD6E8FEB86659FD93)

_hashes: dict[bytes, int] = {}


def shingles(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of UTF-8 ``text`` as sorted 64-bit hashes.

    A-Z count as lower case and words end at ASCII white space. Fewer words than a shingle
    are one shingle; without words there is none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    if len(_hashes) > _WORDS:
        _hashes.clear()
    for word in set(found).difference(_hashes):
        _hashes[word] = xxhash.xxh64_intdigest(word, 7)
    each = np.fromiter((_hashes[w] for w in found), dtype=np.uint64, count=len(found))
    width = min(words, len(found))
    total = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total = mixed(total * _COMBINE + each[i : len(each) - width + 1 + i], i)
    return np.unique(total)


def signature(tokens: np.ndarray) -> np.ndarray:
    """For each hash function, 32 bits that tell the set's smallest token."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for start in range(0, len(tokens), _BLOCK):
        least = np.minimum(least, (tokens[start : start + _BLOCK] * _FACTORS).min(axis=1))
    return least.astype("<u4")


def _tokens(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), dtype="<u4").reshape(-1, COORDINATES)


def shared_enough(one: np.ndarray, others: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of ``others``, all sorted distinct hashes, share ``similarity`` of their union with ``one``."""
    sizes = np.array([len(o) for o in others])
    tokens = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, tokens), len(one) - 1)
    shared = np.add.reduceat(one[place] == tokens, np.cumsum(sizes) - sizes, dtype=np.int64)
    return 100 * shared >= round(100 * similarity) * (len(one) + sizes - shared)


def described(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` with ``member`` (a 64-bit hash of the whole set, NULL if empty), ``n_shingles`` and ``signature``."""

    @F.pandas_udf("member long, n_shingles long, signature binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            tokens = shingles(value, words)
            member = xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None
            rows.append((member, len(tokens), signature(tokens).tobytes() if len(tokens) else None))
        found = pd.DataFrame(rows, columns=["member", "n_shingles", "signature"])
        return found.astype({"member": "Int64"})

    return docs.select("*", describe("text").alias("_set")).select(*docs.columns, "_set.*")


def split_roots(members: DataFrame, trees: int) -> DataFrame:
    """``(node, member)``: each member in one node of every tree, by the tree's smallest token."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            tokens = _tokens(pdf["signature"])
            for tree in range(trees):
                node = mixed(tokens[:, tree], tree).view(np.int64)
                yield pd.DataFrame({"node": node, "member": pdf["member"]})

    return members.select("member", "signature").mapInPandas(split, "node long, member long")


def split_nodes(nodes: DataFrame, members: DataFrame, branches: int) -> DataFrame:
    """``nodes``, rows of ``(node, member)``, each split by several smallest tokens that it selects itself."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            node, tokens = pdf["node"].to_numpy(), _tokens(pdf["signature"])
            for branch in range(branches):
                chosen = (mixed(node, branch) % np.uint64(COORDINATES)).astype(np.int64)
                token = tokens[np.arange(len(pdf)), chosen].astype(np.uint64)
                below = mixed(mixed(node, branches + branch) ^ token, 0).view(np.int64)
                yield pd.DataFrame({"node": below, "member": pdf["member"]})

    signed = nodes.join(members.select("member", "signature"), "member").select("node", "member", "signature")
    return signed.mapInPandas(split, "node long, member long")


def first_members(nodes: DataFrame) -> DataFrame:
    """Each member ``a`` of a node with the node's smallest member ``b``."""
    first = nodes.groupBy("node").agg(F.min("member").alias("b"), F.count(F.lit(1)).alias("size")).where("size > 1")
    return nodes.withColumnRenamed("member", "a").join(first, "node").where("a != b").select("a", "b").distinct()


def with_outsiders(nodes: DataFrame) -> DataFrame:
    """Of ``(node, member, group)`` the nodes of several groups, with what :func:`search_nodes` asks for."""
    sizes = nodes.groupBy("node", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("node").agg(F.max(F.struct("n", "group")).alias("largest"), F.sum("n").alias("size"))
    several = largest.where("largest.n < size")
    return nodes.join(several, "node").select(
        "node", "member", "group", (F.col("group") == F.col("largest.group")).alias("main"),
        (F.col("size") - F.col("largest.n")).alias("outside"), "size",
    )


def _connect(cell: pd.DataFrame, similarity: float, words: int) -> list[tuple[int, int]]:
    """Links from probes to targets of other groups, only as many as join the groups that links join.

    Signatures decide, and the whole texts too where the cell has them.
    """
    tokens, member = _tokens(cell["signature"]), cell["member"].to_numpy()
    group, target = cell["group"].to_numpy(copy=True), cell["target"].to_numpy()
    sets = [shingles(t, words) for t in cell["text"]] if "text" in cell else None
    links = []
    for at in np.flatnonzero(cell["probe"].to_numpy()):
        near = np.flatnonzero(target & (group != group[at]))
        near = near[(tokens[near] == tokens[at]).sum(axis=1) >= (similarity - MARGIN) * COORDINATES]
        if sets and len(near):
            near = near[shared_enough(sets[at], [sets[i] for i in near], similarity)]
        if len(near):
            joined, first = np.unique(group[near], return_index=True)
            links += [(member[at], member[i]) for i in near[first]]
            group[np.isin(group, joined)] = group[at]
    return links


def connected(cells: DataFrame, similarity: float, words: int) -> DataFrame:
    """``(a, b)``: the links found in each cell, named by the columns ``node``, ``row`` and ``column``."""
    name = ["node", "row", "column"]

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # the last cell may go on in the next batch
        for pdf in batches:
            if pdf.empty:
                continue
            held = pdf if held is None else pd.concat([held, pdf], ignore_index=True)
            places = held[name].to_numpy()
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1)]
            yield links(held, cuts)
            held = held.iloc[cuts[-1] :]
        if held is not None:
            yield links(held, [0, len(held)])

    def links(rows: pd.DataFrame, cuts: list[int]) -> pd.DataFrame:
        found = [x for start, end in zip(cuts, cuts[1:]) if end - start > 1
                 for x in _connect(rows.iloc[start:end], similarity, words)]
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return cells.repartition(*name).sortWithinPartitions(*name).mapInPandas(connect, "a long, b long").distinct()


def outsider_cells(nodes: DataFrame, block: int) -> DataFrame:
    """Cells that compare each node's members outside its largest group with all its members.

    ``nodes`` is a result of :func:`with_outsiders`. Both sides are dealt over a grid of cells, so no
    task gets a whole large node.
    """

    def dealt(count: str, seed: int) -> tuple[Column, Column]:
        parts = F.ceil(F.col(count) / F.lit(block)).cast("int")
        return F.pmod(F.xxhash64("member", F.lit(seed)), parts).cast("int"), F.explode(F.sequence(F.lit(0), parts - 1))

    row, all_rows = dealt("outside", 1)
    column, all_columns = dealt("size", 2)
    same = ["node", "member", "group"]
    probe, target = F.lit(True).alias("probe"), F.lit(True).alias("target")
    probes = nodes.where(~F.col("main")).select(*same, row.alias("row"), all_columns.alias("column"), probe, (~target).alias("target"))
    return probes.unionAll(nodes.select(*same, all_rows.alias("row"), column.alias("column"), (~probe).alias("probe"), target))


def like_first(nodes: DataFrame, members: DataFrame, limit: float) -> DataFrame:
    """Links of each node's smallest member to those whose signatures look like its own."""

    @F.pandas_udf("boolean")
    def alike(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series((_tokens(one) == _tokens(other)).sum(axis=1) >= limit * COORDINATES)

    one, other = (members.select(F.col("member").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
    pairs = first_members(nodes).join(one, "a").join(other, "b")
    return pairs.where(alike("signature_a", "signature_b")).select("a", "b")


def linked_texts(clusters: DataFrame, source: DataFrame, similarity: float, words: int) -> DataFrame:
    """The links ``(a, b)`` that connect members as similar as asked, by their whole texts.

    ``clusters`` holds ``(node, member, signature, place)``. A cluster is compared in blocks that share some
    members; of a cluster with several blocks, the members outside its largest group are then compared with all.
    """
    place = F.struct("key", F.xxhash64("text").alias("text_id"))
    places = beside(saved(clusters.select("member", "place"), "text_places"))
    texts = source.withColumn("place", place).join(places, "place").dropDuplicates(["member"]).select("member", "text")
    rows = saved(clusters.drop("place").join(texts, "member"), "clustered_texts")

    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.ceil(F.col("size") / _TEXT_BLOCK).cast("int")
    spread = F.pmod(F.xxhash64("member"), F.col("size"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.array(F.pmod(F.xxhash64("member", F.lit(1)), "blocks").cast("int"))
    dealt = rows.join(sizes.withColumn("blocks", blocks), "node").withColumn(
        "row", F.explode(F.when(spread < _PIVOTS, every).otherwise(own))
    )
    cells = dealt.select(*rows.columns, F.col("member").alias("group"), "row", F.lit(0).alias("column"),
                         F.lit(True).alias("probe"), F.lit(True).alias("target"))
    links = saved(connected(cells, similarity, words), "text_links")
    large = sizes.where(F.col("size") > _TEXT_BLOCK).select("node")
    if large.isEmpty():
        return links
    nodes = rows.select("node", "member").join(large, "node").join(_grouped(rows, links), "member")
    cells = outsider_cells(with_outsiders(nodes), _TEXT_BLOCK).join(rows.drop("node"), "member")
    return links.unionAll(connected(cells, similarity, words))


def _grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """``(member, group)``: the component of each member, its own id if it has no link."""
    roots = components(links).withColumnsRenamed({"node": "member", "root": "group"})
    return members.select("member").join(roots, "member", "left").withColumn("group", F.coalesce("group", "member"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    similarity: float = SIMILARITY, trees: int = TREES) -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``n_shingles`` is the size of the row's set of ``words``-word shingles. Rows are linked if
    their sets share at least ``similarity`` (whole hundredths) of their union; ``component_id`` is
    the smallest key that links reach, the row's own included, and ``kept`` marks the rows that
    carry it. NULL texts and those without words have an empty set and are linked with nothing.
    A NULL key is only a component's id when the whole component has no other. Repeated rows stay
    repeated. Very long texts are compared whole. An empty table gives an empty result. Other
    columns are ignored.
    """
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    described_rows = described(source, words).select("key", F.xxhash64("text").alias("text_id"), "member", "n_shingles", "signature")
    rows = saved(described_rows, "shingle_sets")
    members = saved(
        rows.where("member IS NOT NULL").groupBy("member").agg(
            F.min("key").alias("first"), F.min(F.struct("key", "text_id")).alias("place"),
            F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
        ),
        "distinct_sets",
    )

    nodes = saved(split_roots(members, trees), "nodes")
    alike = saved(like_first(nodes, members, similarity - MARGIN), "alike")
    for split in range(MAX_SPLITS + 1):
        clusters = _grouped(members, alike)
        open_nodes = saved(with_outsiders(nodes.join(clusters, "member")), "open_nodes")
        small = open_nodes if split == MAX_SPLITS else open_nodes.where(F.col("outside") <= SMALL_NODE)
        cells = outsider_cells(small, _BLOCK).join(members.select("member", "signature"), "member")
        alike = saved(alike.unionAll(connected(cells, similarity, words)), "alike")
        large = open_nodes.where(F.col("outside") > SMALL_NODE)
        if split == MAX_SPLITS or large.isEmpty():
            break
        nodes = saved(split_nodes(large.select("node", "member"), members, BRANCHES), "split_nodes")

    clusters = components(alike).withColumnsRenamed({"node": "member", "root": "node"})
    clustered = saved(clusters.join(members.select("member", "signature", "place"), "member"), "clusters")
    links = saved(linked_texts(clustered, source, similarity, words), "set_links")
    known = _grouped(members, links).join(members.select("member", "first"), "member")
    ids = known.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = saved(known.join(ids, "group").select("member", "component_id"), "set_components")
    joined = rows.join(labels, "member", "left")
    component = F.when(F.col("member").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return joined.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("key")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shingle count and the smallest document id among its near-duplicates."""
    return near_duplicates(read_table(spark, folder, "documents"))
