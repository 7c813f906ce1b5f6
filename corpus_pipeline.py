"""From raw documents to the tokens of a training mix, in five stages.

Each stage takes all documents that the one before kept and returns documents with the same
columns; the last returns their tokens. Stages are written as Parquet in the shared work
folder and read back, so a failed stage starts again from the last one finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe, language, lines, mixing, simhash
from feedlake.llm.tables import saved
from feedlake.sources.tables import read_table

# A document stays if its language is at least this probable among those learned.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter of text or without a likely language.

    The languages are learned from the labelled documents themselves; labels stay as they are.
    Without any label nothing is known of languages, and all documents stay.
    """
    model = language.train(docs.where(~language.held_out()), "doc_id")
    if model is None:
        return docs
    kept = language.predict(docs, model).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return kept.select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat an earlier one, and documents made only of such lines."""
    columns = [F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns]
    return lines.drop_repeated_lines(docs).select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Documents without an id come last, and those that share an id stay apart.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(order.alias("place"), "text"), "place")
    first = groups.select("component_id._row").distinct()
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that each source has its share of the words; one taken twice is two rows."""
    sized = docs.select(F.xxhash64(*docs.columns).alias("row"), "source", mixing.word_count().alias("size"))
    taken = mixing.mix(sized).groupBy("row").agg(F.sum("times").cast("int").alias("_times")).where("_times > 0")
    joined = docs.withColumn("row", F.xxhash64(*docs.columns)).dropDuplicates(["row"]).join(taken, "row")
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    tokens = bpe.encode_documents(docs.select("doc_id", "source", "text"))
    return tokens.select("doc_id", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"stage_{name.replace(' ', '_')}")
    return docs
