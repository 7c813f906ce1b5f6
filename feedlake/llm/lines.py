"""Repeated and nearly repeated lines, found by a segment-partition edit join.

Two lines within ``max_edits`` edits of each other agree on at least one of ``max_edits`` + 1
equal segments of the shorter line, at nearly the same place. So each line is indexed under
its segments, and looks up those of its own substrings that could be such a segment of a line
of its length or up to ``max_edits`` shorter.

A first join only asks which lines meet any other, with one index row a segment, so its
output stays in proportion to the lines however many share a segment. Only the lines that do
are then paired. Counts of a few frequent letters rule out most pairs inside that join, and
the rest are verified exactly with a banded bit-parallel edit distance. Everything runs as
DataFrame expressions. An edit inserts, deletes or changes one byte of UTF-8.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.components import components
from feedlake.llm.tables import beside, saved
from feedlake.sources.tables import read_table

MAX_EDITS = 2
# Shorter lines only match exactly: two edits change what they say.
MIN_BYTES = 20
# Frequent letters of European languages; their counts, modulo 32, share one long.
LETTERS = "eainrtsoludc"


def _places(max_edits: int, *, own: bool) -> Column:
    """Which substrings of a line to look at: ``(segment, less, off)``.

    A line's ``own`` segments, or those substrings that may be segment ``segment`` of a line
    ``less`` bytes shorter, ``off`` bytes from where that starts. It starts at most ``segment``
    bytes off counted from the left end, and at most ``max_edits`` - ``segment`` off counted from
    the right end: with more edits on one side, another segment would match.
    """
    places = [
        (i, less, off)
        for less in range(1 if own else max_edits + 1)
        for i in range(max_edits + 1)
        for off in ([0] if own else range(max(-i, less - max_edits + i), min(i, less + max_edits - i) + 1))
    ]
    return F.array(*(F.struct(*(F.lit(x).alias(name) for name, x in zip(("segment", "less", "off"), p))) for p in places))


def segment_keys(lines: DataFrame, max_edits: int, *, own: bool) -> DataFrame:
    """``lines`` (with ``bytes`` and their number ``n``) once for each place to look at, with the
    ``key`` of what stands there, and how much shorter (``less``) a line with that segment is. Segments are of equal length, the last ones one longer if need be."""
    parts = max_edits + 1
    placed = lines.withColumn("at", F.explode(_places(max_edits, own=own)))
    size = f"((n - at.less) div {parts})"
    longer = f"({parts} - (n - at.less) % {parts})"  # the first of the longer segments
    start = f"1 + at.segment * {size} + greatest(0, at.segment - {longer}) + at.off"
    part = f"substring(bytes, int({start}), int({size} + int(at.segment >= {longer})))"
    return placed.withColumn("key", F.expr(f"xxhash64(at.segment, n - at.less, {part})")).withColumn("less", F.col("at.less")).drop("at")


def letter_counts(line: Column) -> Column:
    """How often each of ``LETTERS`` occurs, modulo 32, five bits each."""
    counts = (F.shiftleft(((F.length(line) - F.length(F.replace(line, F.lit(x)))) % 32).cast("long"), 5 * i)
              for i, x in enumerate(LETTERS))
    return reduce(lambda a, b: a.bitwiseOR(b), counts)


def _letters_apart(a: str, b: str) -> Column:
    """Sum of the differences of two letter counts; an edit changes it by at most two."""
    def one(i: int) -> str:
        d = f"abs((shiftright({a}, {5 * i}) & 31) - (shiftright({b}, {5 * i}) & 31))"
        return f"least({d}, 32 - {d})"

    return F.expr(" + ".join(one(i) for i in range(len(LETTERS))))


def within_edits(a: str, b: str, max_edits: int) -> Column:
    """Whether two string columns are at most ``max_edits`` edits apart.

    The usual table of distances is walked along its diagonal in a band of 2 * max_edits + 1
    cells. One number holds where distances rise down the band (``up``), another where they
    fall (``down``); ``d`` is the distance at the band's lower edge, which after reaching the
    longer line's end follows its last row. Above twice the edits it can't come back in the few
    steps left there, so the walk stops. Both lines must be longer than ``max_edits``.
    """
    width = 2 * max_edits + 1
    mask = (1 << width) - 1
    same = " | ".join(
        f"if(get(x.long, i + {bit - max_edits}) = get(x.short, i), {1 << bit}, 0)" for bit in range(width)
    )
    # Each step names its parts by mapping over a one-element array.
    step = f"""
      element_at(transform(transform(transform(array({same}),
        eq -> named_struct('zero', ((((eq & s.up) + s.up) ^ s.up) | eq | s.down) & {mask})),
        v -> named_struct('zero', v.zero, 'rise', (s.down | ~(v.zero | s.up)) & {mask}, 'fall', v.zero & s.up)),
        v -> named_struct(
          'up', (v.fall | ~(shiftright(v.zero, 1) | v.rise)) & {mask},
          'down', shiftright(v.zero, 1) & v.rise,
          'd', s.d + if(i < size(x.long) - {max_edits},
            1 - (shiftright(v.zero, {width - 1}) & 1),
            (shiftright(v.rise, {width - 2} - (i - size(x.long) + {max_edits})) & 1)
            - (shiftright(v.fall, {width - 2} - (i - size(x.long) + {max_edits})) & 1)))), 1)"""
    start = f"named_struct('up', {((1 << (max_edits + 1)) - 1) << max_edits}, 'down', 0, 'd', {max_edits})"
    distance = f"""
      element_at(transform(array(if(length({a}) >= length({b}),
          named_struct('long', split({a}, ''), 'short', split({b}, '')),
          named_struct('long', split({b}, ''), 'short', split({a}, '')))),
        x -> aggregate(sequence(0, size(x.short) - 1), {start},
          (s, i) -> if(s.d > {2 * max_edits}, s, {step}), s -> s.d)), 1)"""
    return F.expr(f"abs(length({a}) - length({b})) <= {max_edits} AND {distance} <= {max_edits}")


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """Every line that is not blank: the document's ``row``, ``line_no`` (from 0), ``line`` and its ``id``."""
    lines = docs.select("row", F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("id", F.xxhash64("line"))


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Links ``(a, b)`` between the ids of all different lines at most ``max_edits`` edits apart.

    ``lines`` has ``id`` and ``line``, each line as often as it occurs.
    """
    if min_bytes <= 2 * max_edits:
        raise ValueError("lines must be longer than twice the edits")
    lines = lines.select("id", F.col("line").cast("binary").alias("bytes")).withColumn("n", F.length("bytes"))
    lines = lines.where(F.col("n") >= min_bytes)
    index = segment_keys(lines, max_edits, own=True)
    index = saved(index.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")), "line_segments")
    probes = segment_keys(lines, max_edits, own=False)
    meeting = probes.select("id", "key").join(index, "key").where("low != id OR high != id")
    meeting = saved(meeting.select(F.explode(F.array("id", "low", "high")).alias("id")).distinct(), "meeting_lines")

    # One character a byte, so that string functions count bytes.
    as_text = F.decode("bytes", "ISO-8859-1")
    texts = lines.join(beside(meeting), "id").distinct().withColumn("line", as_text)
    texts = saved(texts.withColumn("letters", letter_counts(F.col("line"))), "meeting_line_texts")
    index = segment_keys(texts, max_edits, own=True).select("key", F.col("id").alias("a"), F.col("letters").alias("la"))
    probes = segment_keys(texts, max_edits, own=False).select("key", F.col("id").alias("b"), F.col("letters").alias("lb"), "less")
    # Lines of equal length meet from both sides; once is enough.
    may_match = ((F.col("a") < F.col("b")) | (F.col("less") > 0)) & (_letters_apart("la", "lb") <= 2 * max_edits)
    met = index.join(probes, (index["key"] == probes["key"]) & may_match)
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left = texts.select(F.col("id").alias("a"), F.col("line").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("line").alias("right"))
    # Few rows but much work for each: spread them over all tasks.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checked = pairs.join(left, "a").join(right, "b").repartition(tasks)
    return checked.where(within_edits("left", "right", max_edits)).select("a", "b")


def repeated_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", max_edits: int = MAX_EDITS, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """``(row, line_no)`` of every line that repeats an earlier one, exactly or nearly.

    Links join lines into classes; the first line of a class, by document key and line number,
    stays. ``row`` is :func:`row_id` of the document. Blank lines never count as repeats.
    """
    rows = docs.select(row_id(key, text).alias("row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    lines = _lines(rows, "_text")
    places = _lines(rows.withColumn("row", F.struct("_key", "row")), "_text")
    places = saved(places.select("row._key", "row.row", "line_no", "id"), "line_places")
    classes = saved(components(near_lines(lines, max_edits, min_bytes)), "line_classes")
    classes = classes.select(F.col("node").alias("id"), "root")
    placed = places.join(beside(classes), "id", "left").withColumn("line_class", F.coalesce("root", "id"))
    place = F.struct("_key", "row", "line_no")
    first = placed.groupBy("line_class").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times"))
    first = saved(first.where("times > 1").drop("times"), "repeated_line_classes")
    later = placed.join(beside(first), "line_class").where(
        (F.col("row") != F.col("first.row")) | (F.col("line_no") != F.col("first.line_no"))
    )
    return later.select("row", "line_no")


def row_id(key: str, text: str) -> Column:
    """Identifies a document by key and text; rows equal in both share their lines' fate."""
    return F.xxhash64(F.col(key), F.col(text))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """``docs`` without the lines that repeat earlier ones, and without documents left with none.

    All other columns stay as they are. Documents that had no line to lose (NULL, empty or
    blank texts) stay. Rows repeated whole keep the same lines. An empty table gives an empty
    result. ``options`` are those of :func:`repeated_lines`.
    """
    columns = docs.columns
    gone = repeated_lines(docs, key, text, **options)
    gone = saved(gone.groupBy("row").agg(F.collect_set("line_no").alias("_gone")), "dropped_lines")
    gone = gone.withColumnRenamed("row", "_row")
    joined = docs.withColumn("_row", row_id(key, text)).join(beside(gone), "_row", "left")
    kept = F.filter(F.split(F.col(text), "\n"), lambda line, at: ~F.array_contains("_gone", at))
    cleaned = joined.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
    return cleaned.where(F.col("_gone").isNull() | F.col(text).rlike(r"\S")).select(*columns)


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of lines and the numbers (from 0) of those that repeat
    an earlier line of the corpus, exactly or within the allowed edits."""
    docs = read_table(spark, folder, "documents")
    gone = repeated_lines(docs).groupBy("row").agg(F.sort_array(F.collect_set("line_no")).alias("repeated"))
    rows = docs.select(
        "doc_id", row_id("doc_id", "text").alias("row"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("lines"),
    )
    return rows.join(gone, "row", "left").select(
        "doc_id", "lines", F.coalesce("repeated", F.array().cast("array<int>")).alias("repeated_lines")
    )
