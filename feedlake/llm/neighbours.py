"""Approximate nearest neighbours by randomly rotated one-bit codes.

Each vector is scaled to length one, turned by a random rotation and reduced to the signs of
its coordinates, packed to bits, with one correction number: how well the signs point along
the vector. From a query and these the cosine is estimated without bias, with an error that
exceeds a known bound only very rarely. Only vectors whose estimate plus that bound reaches the
best certain results so far are compared exactly, on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedlake.llm.tables import saved
from feedlake.sources.tables import read_table

NEIGHBOURS = 5
SEED = 20240521
# Standard deviations of the estimate's error that a candidate may lie below the bar.
ERROR_BOUND = 4.0
# Queries sent to the executors at a time; bounds what is broadcast.
QUERY_BLOCK = 4096
_ROWS = 4096


def rotation(dimensions: int, seed: int = SEED) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each one's inner product with its signs' direction."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = unit @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(codes: np.ndarray, aligned: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of rotated unit ``queries`` (rows) with coded vectors (columns), and each
    vector's standard error."""
    dimensions = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    seen = queries.astype(np.float32) @ signs.T / np.sqrt(dimensions)
    error = np.sqrt(np.maximum(1 - aligned**2, 0) / (aligned**2 * max(dimensions - 1, 1)))
    return seen / aligned, error


def usable(vector: str) -> Column:
    """Not NULL or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines row by row; equal rows give equal results wherever they stand."""
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _search(batches: Iterator[pd.DataFrame], block: tuple, k: int) -> Iterator[pd.DataFrame]:
    """The best ``k`` of each batch of coded vectors for each query of a block."""
    row, ids, queries = block
    turned = queries / np.linalg.norm(queries, axis=1, keepdims=True) @ rotation(queries.shape[1])
    bar = np.full(len(ids), -np.inf)  # the k-th best exact cosine this task has seen
    for pdf in batches:
        for at in range(0, len(pdf), _ROWS):
            part = pdf.iloc[at : at + _ROWS]
            vectors = np.stack(part["vector"].to_numpy()).astype(np.float64)
            vec_ids, rows = part["vec_id"].to_numpy(), part["row"].to_numpy()
            codes = np.stack([np.frombuffer(c, dtype=np.uint8) for c in part["code"]])
            guess, error = estimate(codes, part["aligned"].to_numpy(), turned)
            if len(part) > k + 1:  # one may be the query itself
                certain = np.partition(guess - ERROR_BOUND * error, -(k + 1), axis=1)[:, -(k + 1)]
                bar_now = np.maximum(bar, certain)
            else:
                bar_now = bar
            q, v = np.nonzero(guess + ERROR_BOUND * error >= bar_now[:, None] - 1e-6)
            other = rows[v] != row[q]
            q, v = q[other], v[other]
            found = []
            for cut in range(0, len(q), 1 << 16):
                qs, vs = q[cut : cut + (1 << 16)], v[cut : cut + (1 << 16)]
                found.append(pd.DataFrame({"q": qs, "query_id": ids[qs], "query_row": row[qs], "vec_id": vec_ids[vs],
                                           "score": _exact(queries[qs], vectors[vs])}))
            if not found:
                continue
            best = pd.concat(found).sort_values(["q", "score", "vec_id"], ascending=[True, False, True])
            best = best[best.groupby("q").cumcount() < k]
            full = best.groupby("q")["score"].agg(["size", "min"])
            full = full[full["size"] == k]
            bar[full.index] = np.maximum(bar[full.index], full["min"])
            yield best[["query_row", "query_id", "vec_id", "score"]]


def nearest(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of largest cosine for each row where
    ``is_query`` holds, itself excluded, nearest first, ties to the smaller key.

    Vectors that are NULL, zero or hold NULL or non-finite components take no part, nor do
    those of another length than the query's. Rows with the same key are separate rows.
    With fewer candidates than ``k``, all are returned. All vectors are coded once; queries then
    pass over them in blocks of bounded size.
    """
    rows = vectors.where(usable(vector)).select(
        F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
        is_query.alias("is_query"),
    )
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("size", F.size("vector"))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for size, part in pdf.groupby("size"):
                codes, aligned = encode(np.stack(part["vector"].to_numpy()), rotation(size))
                yield part.assign(code=[c.tobytes() for c in codes], aligned=aligned)

    columns = "vec_id long, vector array<double>, is_query boolean, row long, size int, code binary, aligned double"
    index = saved(rows.mapInPandas(coded, columns), "vector_codes")
    queries = index.where("is_query").withColumn("block", F.pmod(F.xxhash64("row"), F.lit(1 << 30)))
    sizes = queries.groupBy("size").count().collect()
    found = None
    for size, count in sizes:
        parts = -(-count // (QUERY_BLOCK // 2))
        for part in range(parts):
            own = queries.where((F.col("size") == size) & (F.col("block") % parts == part))
            pdf = own.select("row", "vec_id", "vector").toPandas()
            if pdf.empty:
                continue
            block = vectors.sparkSession.sparkContext.broadcast(
                (pdf["row"].to_numpy(), pdf["vec_id"].to_numpy(), np.stack(pdf["vector"].to_numpy()))
            )
            near = index.where(F.col("size") == size).select("vec_id", "vector", "row", "code", "aligned").mapInPandas(
                lambda batches, block=block: _search(batches, block.value, k),
                "query_row long, query_id long, vec_id long, score double",
            )
            found = near if found is None else found.unionAll(near)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = W.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every fiftieth one, among all others."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
