"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. A document is taken a whole number of times plus,
for the rest of its source's rate, with a fractional inclusion probability. Those fractions
are settled by the cube method: within a block of documents, the probabilities of three at a
time move along the direction that changes neither the expected words nor the expected number
of documents, until one of them is 0 or 1. At most two documents of a block stay undecided;
they meet in the next level's blocks, and the last two of a source land on the choice that
leaves the smallest imbalance.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedlake.llm.tables import beside, saved
from feedlake.sources.tables import read_table

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
BLOCK = 1000
_EDGE = 1e-9


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space (none for NULL)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_id, source_size, target)``, one row a source, NULL being one of them.

    Sources in code-point order, NULL last, get ``weights`` in turn and share the whole
    size by them. No target exceeds ``max_repeats`` times its source's size; what is above
    goes to the other sources by weight. With sources ordered by how soon they reach that
    limit, each one's share follows from the sums before and after it.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    ranked = (
        sizes.withColumn("source_id", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * max_repeats)
    )
    order = W.orderBy(F.col("limit") / F.col("weight"), "source_id")
    ahead = F.coalesce(F.sum("limit").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("source_size").over(W.partitionBy()) - ahead
    level = left / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    levels = ranked.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    common = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source_id", "level"))).over(
        W.partitionBy()
    )["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(common * F.col("weight")).cast("double")
    return levels.select("source", "source_id", "source_size", target.alias("target"))


def flight(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``chances`` moved until at most two lie strictly between 0 and 1.

    The sums of ``chances`` and of ``chances * sizes`` stay as they are, and so does each
    one's expected value over the random moves.
    """
    p = chances.tolist()
    draws = rng.random(len(p))
    moving: list[int] = []
    for new in range(len(p)):
        if _EDGE < p[new] < 1 - _EDGE:
            moving.append(new)
        else:
            p[new] = float(round(p[new]))
        if len(moving) < 3:
            continue
        a, b, c = moving
        way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(way):
            way = (1.0, -1.0, 0.0)
        ahead = min(((1 - p[i]) if w > 0 else p[i]) / abs(w) for i, w in zip(moving, way) if w)
        back = min((p[i] if w > 0 else (1 - p[i])) / abs(w) for i, w in zip(moving, way) if w)
        step = ahead if draws[new] * (ahead + back) < back else -back
        for i, w in zip(moving, way):
            p[i] += step * w
        for i in [i for i in moving if not _EDGE < p[i] < 1 - _EDGE]:
            p[i] = float(round(p[i]))
            moving.remove(i)
    return np.array(p)


def landing(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The last undecided documents in or out, whichever misses the expected words least."""
    out = chances.copy()
    open_ = np.flatnonzero((out > 0) & (out < 1))
    choices = [np.array(c, dtype=float) for c in product((0, 1), repeat=len(open_))]
    missing = [(abs(((c - out[open_]) * sizes[open_]).sum()), abs((c - out[open_]).sum())) for c in choices]
    out[open_] = choices[missing.index(min(missing))]
    return out


def _settle(pdf: pd.DataFrame) -> pd.DataFrame:
    """One block: flight, and landing where the block is all that is left of its source."""
    pdf = pdf.sort_values(["digest", "copy"], ignore_index=True)
    sizes = pdf["size"].to_numpy(dtype=np.float64)
    moved = flight(pdf["chance"].to_numpy(), sizes, np.random.default_rng(abs(int(pdf["digest"].iloc[0]))))
    return pdf.assign(chance=landing(moved, sizes) if pdf["blocks"].iloc[0] == 1 else moved)


def balanced_sample(units: DataFrame, block: int = BLOCK) -> DataFrame:
    """``units`` with every ``chance`` settled to 0 or 1, balanced within each ``source_id``.

    Needs columns ``source_id, digest, copy, size, chance``, the chance being the same for all
    of a source. Each level leaves about two in ``block`` undecided, so a few levels do for any
    number of documents. Blocks come from hashes of the rows' contents: reruns agree.
    """
    schema = units.select("source_id", "digest", "copy", "size", "chance").schema
    columns, settled, level = schema.names, [], 0
    while True:
        counts = saved(units.groupBy("source_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")), "mix_blocks")
        place = F.pmod(F.xxhash64("digest", "copy", F.lit(level)), F.col("blocks"))
        # Dealt by block as well: a join's own partitioning would leave each source in one task.
        dealt = units.join(beside(counts), "source_id").withColumn("block", place).repartition("source_id", "block")
        types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        done = dealt.groupBy("source_id", "block").applyInPandas(
            lambda pdf: _settle(pdf)[columns], types
        )
        done = saved(done, "mix_level")
        settled.append(done.where("chance = 0 OR chance = 1"))
        units = done.where("chance > 0 AND chance < 1")
        if units.isEmpty():
            break
        level += 1
    out = settled[0]
    for more in settled[1:]:
        out = out.unionAll(more)
    return out


def mix(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each row: ``rows`` plus ``source_size``, ``target`` and ``times``.

    ``rows`` has ``source``, ``size`` and any other columns that can be grouped by. ``times``
    is at most ``max_repeats``. Equal rows are told apart by a copy number, so ties and
    repeats neither share nor lose their chance. Sources without any words have target 0 and
    are not taken. An empty table gives an empty result.
    """
    own = rows.columns
    targets = saved(source_targets(rows, weights, max_repeats), "mix_targets")
    copies = rows.groupBy(*own).agg(F.count(F.lit(1)).alias("_copies"))
    copies = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).drop("_copies")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumnRenamed("source", "_source")
    units = saved(
        copies.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("digest", F.xxhash64(*own))
        .withColumn("_whole", F.floor(rate))
        .withColumn("chance", rate - F.floor(rate)),
        "mix_units",
    )
    drawn = balanced_sample(units.select("source_id", "digest", "copy", "size", "chance"))
    drawn = drawn.groupBy("digest", "copy").agg(F.max("chance").alias("_extra"))
    return units.join(drawn, ["digest", "copy"]).select(
        *own, "source_size", "target", (F.col("_whole") + F.col("_extra")).cast("int").alias("times")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a weighted mix of all sources takes of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken")
    )
