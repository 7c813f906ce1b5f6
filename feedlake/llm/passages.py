"""Near-duplicate passages by compact windows.

Texts are sequences of five-word shingles. Two passages alike enough differ in so few words that
some run of words between the differences is the same in both; :func:`shared_run` says how long it
is at least. Three fifths of such a run make a phrase. Among the phrases of every run one has the
smallest hash, and the passages sharing it as their smallest are just those that start in
[``low``, ``c``] and end in [``c``, ``high``]: a compact window, one node of the sequence's
Cartesian tree. Windows too short to hold a run are left out. So two texts with a passage in common
always have a window of equal hash there, whatever other texts hold.

Texts meeting in a window are compared on the words around it. Within the window's group, each text
is compared with every other that it is not yet connected to. A phrase in a million documents thus
gives a million links, not all their pairs, and still no two alike passages stay unconnected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.components import components
from feedlake.llm.tables import saved
from feedlake.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_WORDS = 50
SIMILARITY = 0.8
# Windows that a worker gathers before it sends them on.
WINDOW_ROWS = 100_000
# Of windows this close whose texts all lie in the same way, the first stands for the others.
STRIDE = 40
# Passages compared in one vectorised step.
_COMPARED = 2048

_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each value; another seed is another function."""
    out = values ^ np.uint64(0xD6E8FEB86659FD93 * (seed + 1) % (1 << 64))
    for shift in (32, 29):
        out = (out ^ (out >> np.uint64(shift))) * np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def shingles(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit id of every run of ``words`` words, in order; A-Z count as lower case.

    Ids come from running sums of a polynomial over the bytes, so each takes constant time.
    """
    data = b" ".join((text or b"").lower().split())
    raw = np.frombuffer(data, dtype=np.uint8)
    gaps = np.flatnonzero(raw == 0x20)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(raw)]
    if len(starts) < words or not len(raw):
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(raw) + 1, _STEP, dtype=np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    inverse = np.full(len(raw) + 1, np.uint64(pow(int(_STEP), -1, 1 << 64)), dtype=np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.r_[np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1], dtype=np.uint64)]
    first, last = starts[: len(starts) - words + 1], ends[words - 1 :]
    return _mix((sums[last] - sums[first]) * inverse[first], -1)


def _common_share(similarity: float) -> float:
    """The part of either side's shingles that two passages of that resemblance have in common."""
    return 2 * similarity / (1 + similarity)


def shared_run(min_words: int, similarity: float) -> int:
    """How many words in a row two alike passages of at least ``min_words`` words share at least.

    A changed, added or dropped word takes four shingles or more from either side.
    """
    lost, runs = SHINGLE_WORDS - 1, []
    shortest = min_words - lost
    for length in range(shortest, 4 * shortest):
        edits = int(length * (1 - _common_share(similarity)) / lost + 1e-9)
        runs.append(-(-(length - edits * lost) // (edits + 1)) + lost)
    return max(min(runs), SHINGLE_WORDS)


def compact_windows(hashes: np.ndarray, shortest: int) -> np.ndarray:
    """``(low, c, high)`` of every window that holds passages of at least ``shortest`` hashes.

    Of equal smallest hashes the leftmost counts. Takes time in proportion to the hashes."""
    if len(hashes) < shortest:
        return np.zeros((0, 3), dtype=np.int64)
    least, width = np.arange(len(hashes)), 1  # the place of the smallest of ``width`` hashes from each on
    while width < shortest:
        step = min(width, shortest - width)
        left, right = least[:-step], least[step:]
        least = np.where(hashes[right] < hashes[left], right, left)
        width += step
    # A run's smallest hash never lies before that of the run one place to the left.
    centres = least[np.diff(least, prepend=-1) > 0]
    values, low, high, open_ = hashes[centres].tolist(), [0] * len(centres), [len(hashes) - 1] * len(centres), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            high[open_.pop()] = int(centres[i]) - 1
        low[i] = int(centres[open_[-1]]) + 1 if open_ else 0
        open_.append(i)
    return np.column_stack([low, centres, high])


def _spaced(hashes: np.ndarray, places: np.ndarray, shortest: int) -> np.ndarray:
    """``places`` without those that equal hashes close by on both sides make needless.

    Every run of ``shortest`` hashes keeps one place of its smallest hash. Without this, a word
    repeated a thousand times would give a thousand windows."""
    same = hashes[places[1:]] == hashes[places[:-1]]
    if not same.any():
        return places
    same, at, kept, last = np.r_[same, False].tolist(), places.tolist(), [], -1
    for i, place in enumerate(at):
        if not (i and same[i - 1] and same[i] and at[i + 1] - last <= shortest):
            kept.append(place)
            last = place
    return np.array(kept)


def _window_rows(batches: Iterator[pd.DataFrame], phrase: int, shortest: int) -> Iterator[pd.DataFrame]:
    """The smallest hash and its place for every compact window, many documents to a frame.

    A text that comes again in the same task gives no second set of windows."""
    seen: set[int] = set()
    for pdf in batches:
        found, held = [], 0
        for doc, text in zip(pdf["doc"], pdf["text"]):
            if doc in seen:
                continue
            seen.add(doc)
            hashes = shingles(text, phrase)
            places = _spaced(hashes, compact_windows(hashes, shortest)[:, 1], shortest)
            found.append((hashes[places].view(np.int64), np.full(len(places), doc), places.astype(np.int32)))
            held += len(places)
            if held >= WINDOW_ROWS:
                yield _frame(found, ("value", "doc", "place"))
                found, held = [], 0
        if found:
            yield _frame(found, ("value", "doc", "place"))


def _frame(found: list[tuple], names: tuple[str, ...]) -> pd.DataFrame:
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(names, zip(*found))})


def _surroundings(batches: Iterator[pd.DataFrame], before: int, after: int) -> Iterator[pd.DataFrame]:
    """The words around each chosen window, two bytes each; 0 is no word. A text's windows with equal
    words around them are one row with several places."""
    names = ("value", "doc", "places", "words")
    for pdf in batches:
        rows = []
        for row in pdf.itertuples(index=False):
            chosen = pd.DataFrame({"value": row.value, "place": row.place, "layout": row.layout, "at": row.at})
            first = chosen.groupby(["layout", chosen["at"] // STRIDE])["at"].transform("min")
            chosen = chosen[chosen["at"] == first]
            words = (shingles(row.text, 1) % np.uint64(0xFFFF)).astype(np.uint16) + np.uint16(1)
            padded = np.concatenate([np.zeros(before, np.uint16), words, np.zeros(after, np.uint16)])
            around: dict[tuple[int, bytes], list[int]] = {}
            for value, place in zip(chosen["value"].tolist(), chosen["place"].tolist()):
                around.setdefault((value, padded[place : place + before + after].tobytes()), []).append(place)
            rows += [(value, row.doc, places, near) for (value, near), places in around.items()]
            if len(rows) >= _COMPARED:
                yield pd.DataFrame(rows, columns=names)
                rows = []
        yield pd.DataFrame(rows, columns=names)


def longest_alike(common: np.ndarray, low: int, high: int, similarity: float
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``common``, the stretch with the most common shingles that holds them often enough
    for a resemblance of ``similarity``: the place of its first one, its length and their number, 0 if none.

    It starts at ``high`` or before and ends behind ``low``."""
    balance = np.zeros((len(common), common.shape[1] + 1))
    np.cumsum(common - _common_share(similarity), axis=1, out=balance[:, 1:])
    highest = np.where(common, balance[:, 1:], -np.inf)
    highest[:, :low] = np.inf
    highest[:, low:] = np.maximum.accumulate(highest[:, low:][:, ::-1], axis=1)[:, ::-1]
    starts = common[:, : high + 1].copy()
    starts[:, 1:] &= ~common[:, :high]  # within a run of common shingles the first gives the longest stretch
    row, first = np.nonzero(starts)
    reached = (highest[row] >= balance[row, first, None] - 1e-9).sum(axis=1)
    until = np.zeros((len(common), common.shape[1] + 1), dtype=np.int64)
    np.cumsum(common, axis=1, out=until[:, 1:])
    found = np.where(reached > low, until[row, reached] - until[row, first], 0)
    start, length, number = (np.zeros(len(common), dtype=np.int64) for _ in range(3))
    order = np.argsort(found, kind="stable")  # the last one written to a row is its best
    for out, of_stretch in ((start, first), (length, reached - first), (number, found)):
        out[row[order]] = of_stretch[order]
    return start, length, number


def _runs(words: np.ndarray) -> np.ndarray:
    """A 32-bit id of each five-word shingle in every row of words; 0 where a word is missing."""
    width = words.shape[1] - SHINGLE_WORDS + 1
    out = np.empty((len(words), width), dtype=np.uint32)
    for at in range(0, len(words), _COMPARED):
        rows = words[at : at + _COMPARED].astype(np.uint64)
        ids, real = np.zeros((len(rows), width), dtype=np.uint64), np.ones((len(rows), width), dtype=bool)
        for i in range(SHINGLE_WORDS):
            ids = (ids + rows[:, i : i + width]) * _STEP
            ids ^= ids >> np.uint64(29)
            real &= rows[:, i : i + width] > 0
        out[at : at + _COMPARED] = np.where(real, (ids >> np.uint64(32)) | np.uint64(1), 0)
    return out


def _compared(ids: np.ndarray, own: np.ndarray, other: np.ndarray, before: int, shortest: int, similarity: float
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ``own`` rows have an alike passage in their ``other`` row, where it starts and its length."""
    centres, centre = np.unique(other, return_inverse=True)
    theirs = ids[centres] | (np.arange(len(centres), dtype=np.uint64) << np.uint64(32))[:, None]
    mine = ids[own] | (centre.astype(np.uint64) << np.uint64(32))[:, None]
    common = pc.is_in(pa.array(mine.ravel()), pa.array(theirs.ravel())).to_numpy(zero_copy_only=False)
    common = common.reshape(mine.shape) & (ids[own] > 0)
    needed = _common_share(similarity) * shortest - 1e-9
    enough = np.flatnonzero(common.sum(axis=1) >= needed)
    start, length, number = longest_alike(common[enough], before, before + STRIDE - 1, similarity)
    # Words that differ at its ends belong to a passage that would be too short without them.
    real = ids[own[enough]] > 0
    text_start, text_end = real.argmax(axis=1), real.shape[1] - real[:, ::-1].argmax(axis=1)
    length = np.maximum(length, shortest)
    start = np.minimum(start, text_end - length)
    alike = (number >= needed) & (start >= text_start)
    return enough[alike], start[alike], length[alike]


def _subgroups(group: np.ndarray, ids: np.ndarray, needed: int) -> np.ndarray:
    """Splits groups so that rows with ``needed`` shingles in common stay together.

    Of so many common shingles at least one is not among a row's ``needed - 1`` most frequent
    ones. Only rows that meet in such a rarer shingle can be alike."""
    keys = ids | (group.astype(np.uint64) << np.uint64(32))[:, None]
    _, token, count = np.unique(keys.ravel(), return_inverse=True, return_counts=True)
    rank = np.empty(len(count), dtype=np.int64)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count))
    ranks = np.where(ids > 0, rank[token].reshape(ids.shape), -1)
    ranks.sort(axis=1)
    repeats = ((ranks[:, 1:] == ranks[:, :-1]) & (ranks[:, 1:] >= 0)).sum(axis=1)
    most = np.zeros(len(group) and int(group.max()) + 1, dtype=np.int64)
    np.maximum.at(most, group, repeats)
    frequent = np.maximum(needed - 1 - most[group], 0)
    rare = (np.arange(ids.shape[1]) < (ids.shape[1] - frequent)[:, None]) & (ranks >= 0)
    row, met = np.nonzero(rare)[0], ranks[rare]
    several = np.bincount(met, minlength=len(count))[met] > 1
    row, met = row[several], met[several]
    label = np.arange(len(group))
    if not len(row):
        return label
    order = np.argsort(met, kind="stable")
    of_token, of_row = np.flatnonzero(np.diff(met[order], prepend=-1)), np.flatnonzero(np.diff(row, prepend=-1))
    place = np.empty(len(met), dtype=np.int64)
    place[order] = np.cumsum(np.diff(met[order], prepend=-1) != 0) - 1
    while True:
        least = np.minimum.reduceat(label[row[order]], of_token)
        after = label.copy()
        after[row[of_row]] = np.minimum.reduceat(least[place], of_row)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _telling(own: np.ndarray, start: np.ndarray, end: np.ndarray, joins: np.ndarray, told: np.ndarray) -> np.ndarray:
    """Which links say something new: a passage reaching beyond those already ``told`` of its row, or the
    first link between two sets of connected texts, numbered in ``joins``. Notes them in ``told``.

    Without this, every text of a large set would be linked again to each one that joins it."""
    new = (start < told[0, own]) | (end > told[1, own])
    new[np.unique(joins, axis=1, return_index=True)[1]] = True
    told[0, own] = np.minimum(told[0, own], start)
    told[1, own] = np.maximum(told[1, own], end)
    return new


def _connected(
    group: np.ndarray, label: np.ndarray, ids: np.ndarray, before: int, shortest: int, similarity: float
) -> Iterator[tuple]:
    """``(row, other row, start, length)`` of links that connect all texts of a group with alike passages.

    ``group`` holds the first row of each row's group, ``label`` that of its text in the group. All rows
    are compared with that one; what is then not connected is split into subgroups. There every row in
    turn is compared with the later ones that it is not connected to.
    """
    told = np.repeat([[ids.shape[1]], [0]], len(group), axis=1)
    order, first = np.arange(len(group)), group
    places, turn, split = order, 0, False
    while len(places):
        centre = first[places] + turn
        later = places > centre
        places, centre = places[later], centre[later]
        open_ = label[order[places]] != label[order[centre]]
        left, to = order[places[open_]], order[centre[open_]]
        for at in range(0, len(left), _COMPARED):
            own, other = left[at : at + _COMPARED], to[at : at + _COMPARED]
            alike, start, length = _compared(ids, own, other, before, shortest, similarity)
            own, other = own[alike], other[alike]
            new = _telling(own, start, start + length, np.stack([label[own], label[other]]), told)
            yield own[new], other[new], start[new], length[new]
            moved = np.arange(len(group))
            moved[label[own]] = label[other]
            label = moved[label]
        turn += 1
        if not len(places):
            return
        heads = np.flatnonzero(np.diff(first[places], prepend=-1))
        labels = label[order[places]]
        mixed = np.minimum.reduceat(labels, heads) != np.maximum.reduceat(labels, heads)
        places = places[np.repeat(mixed, np.diff(heads, append=len(places)))]
        if not split and len(places):
            needed = int(np.ceil(_common_share(similarity) * shortest - 1e-9))
            part = _subgroups(group[places], ids[places], needed)
            in_order = np.argsort(part, kind="stable")
            order, part = places[in_order], part[in_order]
            heads = np.flatnonzero(np.diff(part, prepend=-1))
            first = np.repeat(heads, np.diff(heads, append=len(part)))
            places, turn, split = np.arange(len(order)), 0, True


def _links(batches: Iterator[pd.DataFrame], before: int, shortest: int, similarity: float) -> Iterator[pd.DataFrame]:
    """The alike passages that connect the texts of each window's group; rows come in order of value."""
    held: list[pd.DataFrame] = []

    def linked(pdf: pd.DataFrame) -> pd.DataFrame:
        value, doc = pdf["value"].to_numpy(), pdf["doc"].to_numpy()
        places, n_places = np.concatenate(pdf["places"].to_numpy()), pdf["places"].map(len).to_numpy()
        ends = np.cumsum(n_places)
        first = np.r_[True, value[1:] != value[:-1]]
        group = np.flatnonzero(first)[np.cumsum(first) - 1]
        of_text = first | np.r_[True, doc[1:] != doc[:-1]]
        label = np.flatnonzero(of_text)[np.cumsum(of_text) - 1]
        words = np.frombuffer(b"".join(pdf["words"]), dtype=np.uint16).reshape(len(pdf), -1)
        found = []
        for own, other, start, length in _connected(group, label, _runs(words), before, shortest, similarity):
            n = n_places[own]
            each = np.repeat(np.arange(len(own)), n)
            first_word = places[np.arange(len(each)) + np.repeat(ends[own] - np.cumsum(n), n)] - before + start[each]
            found.append((doc[own][each], first_word, first_word + length[each] + SHINGLE_WORDS - 1, doc[other][each]))
        names = ("doc", "first_word", "end_word", "other")
        return _frame(found, names) if found else pd.DataFrame(columns=names)

    for pdf in batches:
        if not len(pdf):
            continue
        last = pdf["value"].iloc[-1]
        ended = int(np.flatnonzero(np.r_[True, pdf["value"].to_numpy() != last])[-1])  # rows before the last group
        if ended or (held and held[-1]["value"].iloc[-1] != last):
            yield linked(pd.concat([*held, pdf[:ended]]))
            held = []
        held.append(pdf[ended:])
    if held:
        yield linked(pd.concat(held))


def _joined(links: DataFrame) -> DataFrame:
    """Overlapping passages that a text shares with the same other one, as one."""
    in_order = Window.partitionBy("doc", "other").orderBy("first_word", "end_word")
    reached = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = links.withColumn("starts", F.when(F.col("first_word") < reached, 0).otherwise(1))
    numbered = starts.withColumn("passage", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = numbered.groupBy("doc", "other", "passage").agg(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
    )
    return spans.drop("passage")


def _fewest(passages: DataFrame, min_words: int) -> DataFrame:
    """Some of each text's passages that together hold the same words, and one for each text that is only
    ever the other one.

    Of passages starting within ``min_words`` words of each other, the one that starts first and the one
    that ends last hold all words of the rest. So their number depends on the length of the texts, not on
    how many others share them."""
    start, end, other = F.col("first_word"), F.col("end_word"), F.col("other")
    stretch = passages.groupBy("doc", F.floor(start / min_words).alias("part")).agg(
        F.min(F.struct(start, (-end).alias("until"), other)).alias("a"),
        F.min(F.struct((-end).alias("until"), start, other)).alias("b"),
    )
    ends = stretch.select("doc", F.explode(F.array(*(
        F.struct(*(F.col(f"{side}.{c}").alias(c) for c in ("first_word", "until", "other"))) for side in "ab"
    ))).alias("p")).select("doc", "p.first_word", (-F.col("p.until")).alias("end_word"), "p.other")
    earlier = Window.partitionBy("doc").orderBy("first_word", F.desc("end_word"), "other")
    reached = F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    own = ends.withColumn("reached", reached).where("reached is null or end_word > reached").drop("reached")
    silent = passages.groupBy("other").agg(F.min(F.struct("doc", "first_word", "end_word")).alias("p"))
    silent = silent.join(passages.select(F.col("doc").alias("other")).distinct(), "other", "left_anti")
    return own.unionByName(silent.select("p.*", "other"))


def repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, similarity: float = SIMILARITY
) -> DataFrame:
    """``(doc_id, first_word, end_word, other_id, group_id)``: passages of at least ``min_words`` words
    of a document that another one has too, at ``similarity`` or more of their shingles.

    Documents that share a passage always have the same ``group_id``, the smallest id among all those
    connected by shared passages. Not every pair has a row: each row links a document to one that
    stands for several, and every document of a group is in a row, as ``doc_id`` or ``other_id``.
    Overlapping passages shared with the same document are one; a passage whose words lie in others
    of its document may have no row. A copy of a whole text has one row,
    naming the copy with the smallest id, whose own rows hold for it as well. Rows equal in key and
    text are one document; NULL, empty and short texts have no passages; long texts are read whole.
    """
    shortest = min_words - SHINGLE_WORDS + 1
    run = shared_run(min_words, similarity)
    phrase = max(SHINGLE_WORDS, run * 3 // 5)
    before, after = 2 * shortest, 2 * shortest + STRIDE + SHINGLE_WORDS
    rows = docs.select(F.xxhash64(text).alias("doc"), F.col(key).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    windows = rows.select("doc", "text").mapInPandas(
        lambda b: _window_rows(b, phrase, run - phrase + 1), "value long, doc long, place int"
    )
    same = Window.partitionBy("value")
    shared = windows.withColumn("base", F.min(F.struct("doc", "place")).over(same))
    shared = shared.withColumn("last", F.max("doc").over(same)).where("base.doc != last")
    # Equal for windows in the same texts at the same distances; 40 bits each, so that sums don't overflow.
    lies = F.shiftrightunsigned(F.xxhash64("doc", F.col("place") - F.col("base.place")), 24)
    shared = shared.select("value", "doc", "place", F.sum(lies).over(same).alias("layout"), F.col("base.place").alias("at"))
    shared = saved(shared, "shared_windows")

    chosen = shared.groupBy("doc").agg(F.collect_set(F.struct("value", "place", "layout", "at")).alias("w"))
    chosen = chosen.select("doc", *(F.col(f"w.{c}").alias(c) for c in ("value", "place", "layout", "at")))
    around = rows.select("doc", "text").dropDuplicates(["doc"]).join(chosen, "doc").mapInPandas(
        lambda b: _surroundings(b, before, after), "value long, doc long, places array<int>, words binary"
    )
    links = around.repartition("value").sortWithinPartitions("value", "doc", "places").mapInPandas(
        lambda b: _links(b, before, shortest, similarity), "doc long, first_word int, end_word int, other long"
    )
    passages = saved(_joined(links), "passages")

    words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    ids = saved(rows.select("doc", "doc_id", words.alias("end_word")).where(F.col("end_word") >= min_words).distinct(),
                "passage_documents")
    texts = ids.groupBy("doc").agg(F.min("doc_id").alias("id"))
    roots = components(passages.select("doc", "other").distinct())
    members = texts.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    texts = saved(members.withColumn("group_id", F.min("id").over(Window.partitionBy("root"))).drop("root"), "passage_texts")

    others = texts.select(F.col("doc").alias("other"), F.col("id").alias("other_id"))
    parts = _fewest(passages, min_words).join(texts, "doc").join(others, "other").select(
        F.col("id").alias("doc_id"), "first_word", "end_word", "other_id", "group_id"
    )
    copies = ids.join(texts, "doc").where(~F.col("doc_id").eqNullSafe(F.col("id"))).select(
        "doc_id", F.lit(0).alias("first_word"), "end_word", F.col("id").alias("other_id"), "group_id"
    )
    return parts.unionAll(copies).distinct()


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every group of documents that share passages of 50 words or more, with the passages linking them."""
    return repeated_passages(read_table(spark, folder, "documents"))
