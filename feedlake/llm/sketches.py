"""Document fingerprints: bottom-k sketches of word shingles, as DataFrame expressions.

A sketch holds the smallest ``SKETCH_SIZE`` distinct hashes of a text's five-word shingles, in
order. The sketch of two parts together follows from their sketches alone, so sketches of parts
can be merged in any order. Two sketches estimate how alike the texts are, how much of one is
in the other, and how many distinct shingles each has; texts with no more shingles than a
sketch holds are measured exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from feedlake.llm.tables import beside, saved
from feedlake.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 64


def bottom(hashes: Column) -> Column:
    """The sketch of an array of hashes."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH_SIZE)


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the sketch of ``text`` as ``name``. Words end at ASCII white space; a text
    with fewer than five words is one shingle, and one with none (or NULL) has an empty sketch."""
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    words = F.transform(words, lambda w: F.xxhash64(w))
    shingles = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - SHINGLE_WORDS + 1, F.least(F.size("_words"), F.lit(1)))),
        lambda w, at: F.xxhash64(w, *(F.get("_words", at + i) for i in range(1, SHINGLE_WORDS))),
    )
    return docs.withColumn("_words", words).withColumn(name, bottom(shingles)).drop("_words")


def merged(*sketches: str) -> Column:
    """The sketch of several parts together, from the parts' sketches."""
    return bottom(reduce(F.array_union, map(F.col, sketches)))


def merge_groups(rows: DataFrame, keys: list[str], sketch: str) -> DataFrame:
    """One merged sketch for each group of rows; only hashes that can be in it are gathered."""
    hashes = rows.select(*keys, F.explode(sketch).alias("_hash")).distinct()
    rank = F.row_number().over(W.partitionBy(*keys).orderBy("_hash"))
    low = hashes.withColumn("_rank", rank).where(F.col("_rank") <= SKETCH_SIZE)
    return low.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketch))


def resemblance(a: str, b: str) -> Column:
    """Estimated share of common shingles among all of both texts, 0 to 1; two empty texts are alike."""
    common = F.size(F.array_intersect(merged(a, b), F.array_intersect(a, b)))
    return F.when(F.size(merged(a, b)) == 0, 1.0).otherwise(common / F.size(merged(a, b)))


def distinct_shingles(sketch: str | Column) -> Column:
    """Estimated number of distinct shingles: from how low the largest of a full sketch lies."""
    column = F.col(sketch) if isinstance(sketch, str) else sketch
    share = (F.element_at(column, SKETCH_SIZE).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(column) < SKETCH_SIZE, F.size(column).cast("double")).otherwise((SKETCH_SIZE - 1) / share)


def containment(a: str, b: str) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b``, 0 to 1 (1 if ``a`` has none)."""
    common = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def as_text(sketch: str) -> Column:
    """A sketch as text: 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` for each of ``columns``: the value in the row after it by
    ``key`` (ties by text), the first row coming after the last.

    Rows are dealt to ranges of the key, found from approximate quantiles; each range's last
    row gets its successor from a small table of the ranges' first rows.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    block = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts or [])))), lambda c: c < F.col(key)))
    docs = docs.withColumn("_block", F.coalesce(block, F.lit(-1)))
    docs = docs.withColumn("_order", F.struct(F.col(key), F.xxhash64(*columns)))
    heads = saved(docs.groupBy("_block").agg(F.min("_order").alias("_order")), "range_heads")
    by_block = W.orderBy("_block")  # one row a range
    after = F.coalesce(F.lead("_order").over(by_block), F.first("_order").over(by_block))
    heads = heads.withColumn("_after", after).select("_block", F.col("_after").alias("_head"))
    first = docs.select(F.col("_order").alias("_head"), *(F.col(c).alias(f"_first_{c}") for c in columns))
    same = first["_head"].eqNullSafe(heads["_head"])
    heads = first.join(F.broadcast(heads), same).drop(heads["_head"])
    heads = saved(heads.dropDuplicates(["_block"]).drop("_head"), "range_successors")
    inside = W.partitionBy("_block").orderBy("_order")
    out = docs.withColumn("_next", F.lead(F.struct(*columns)).over(inside)).join(beside(heads), "_block")
    for c in columns:
        value = F.when(F.col("_next").isNull(), F.col(f"_first_{c}")).otherwise(F.col(f"_next.{c}"))
        out = out.withColumn(f"next_{c}", value)
    return out.drop("_block", "_order", "_next", *(f"_first_{c}" for c in columns))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, that of an edited copy, and how alike they look.

    The edited copy has the last half of its characters replaced by the beginning of the next
    document, so the estimate against it shows how the fingerprint follows an edit.
    """
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_sketch(docs, "text", "sketch"), "doc_id", ["text", "sketch"])
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long"))
    edited = F.expr("concat(substring(text, 1, int(n_chars - n_chars div 2)), substring(next_text, 1, int(n_chars div 2)))")
    docs = with_sketch(docs.withColumn("edited", edited), "edited", "edited_sketch")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text("sketch").alias("fingerprint"), as_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"),
        distinct_shingles("sketch").alias("distinct_shingles"),
        containment("edited_sketch", "sketch").alias("edited_contained"),
    )
