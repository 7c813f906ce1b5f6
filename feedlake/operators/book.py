"""The order book over time, the lives of its orders, and gaps in the feed's numbering.

All functions take the tagged lines of :func:`feedlake.operators.feed.tag_feed_lines`. A line read
twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from feedlake.operators.feed import ERROR, EVENT_TIME, ORDER_BOOK_LAYOUTS, ROUTE
from feedlake.sources.tables import saved

# Changes of one symbol's book that one task replays.
SLICE_CHANGES = 200_000
# Sequence numbers looked at together, as a power of two.
RANGE_BITS = 16
# Milliseconds of one coarse step of a lifetime, as a power of two.
STEP_BITS = 16

# A missing time as a whole number of microseconds.
_NO_TIME = -(2**63)

_LEVEL = ["stock_symbol", "side", "price"]
_MESSAGE_COLUMNS = [
    ROUTE, ERROR, EVENT_TIME, "source_file", "line_no", "sequence_number", "order_reference_number",
    "stock_symbol", "buy_sell_indicator", "price", "shares",
]
_QUOTE_SCHEMA = (
    "stock_symbol string, event_time timestamp_ntz, best_bid double, bid_shares bigint, best_ask double, ask_shares bigint"
)


def order_messages(tagged: DataFrame) -> DataFrame:
    """Loaded add, modify and delete messages, with ``place`` for their order within one event time."""
    rows = tagged.where(F.col(ROUTE).isin("A", "M", "D") & F.col(ERROR).isNull())
    return rows.withColumn("place", F.struct("sequence_number", "source_file", "line_no"))


def level_changes(tagged: DataFrame) -> DataFrame:
    """How each price level changes: ``(stock_symbol, side, price, event_time, shares, orders)``.

    An order rests from an add or modify message until its next message; that message gives
    its symbol, side, price and shares. Of several messages at one time the last counts. Only bids
    (``B``) and asks (``S``) are kept. ``shares`` and ``orders`` are what rests on the level from
    ``event_time`` on.
    """
    state = F.struct(
        F.col("stock_symbol"), F.col("buy_sell_indicator").alias("side"), F.col("price"), F.col("shares"),
        (F.col(ROUTE) != "D").alias("rests"),
    )
    states = order_messages(tagged).groupBy("order_reference_number", EVENT_TIME).agg(F.max_by(state, "place").alias("now"))
    before = F.lag("now").over(W.partitionBy("order_reference_number").orderBy(EVENT_TIME))
    moves = states.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before")))
    steps = F.array(
        F.struct(F.col("before").alias("state"), F.lit(-1).alias("sign")), F.struct(F.col("now").alias("state"), F.lit(1).alias("sign"))
    )
    deltas = moves.select(EVENT_TIME, F.inline(steps)).where("state.rests AND state.side IN ('B', 'S')")
    changed = deltas.select(EVENT_TIME, "state.*", "sign").groupBy(*_LEVEL, EVENT_TIME).agg(
        F.sum(F.col("shares") * F.col("sign")).alias("shares"), F.sum("sign").alias("orders")
    )
    so_far = W.partitionBy(*_LEVEL).orderBy(EVENT_TIME)
    return changed.where("shares != 0 OR orders != 0").select(
        *_LEVEL, EVENT_TIME, F.sum("shares").over(so_far).alias("shares"), F.sum("orders").over(so_far).alias("orders")
    )


def time_slices(changes: DataFrame, slice_changes: int = SLICE_CHANGES) -> DataFrame:
    """``changes`` with ``slice``, counting up over each symbol's time in runs of about ``slice_changes`` rows.

    Only counts per symbol and minute are ordered, and a minute is never cut.
    """
    minute = F.date_trunc("minute", EVENT_TIME).alias("minute")
    counts = changes.groupBy("stock_symbol", minute).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(W.partitionBy("stock_symbol").orderBy("minute")) - F.col("n")
    slices = counts.select(
        F.col("stock_symbol").alias("_symbol"), "minute", F.floor(earlier / F.lit(slice_changes)).cast("int").alias("slice")
    )
    same = F.col("stock_symbol").eqNullSafe(F.col("_symbol")) & (minute == F.col("minute"))
    return changes.join(slices, same).drop("_symbol", "minute")


def _replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The quotes of a task's slices, whose rows come slice by slice in order of time.

    Rows without a time are the book that a slice starts from.
    """
    nothing = (None, None, None, None)
    levels: dict[str, dict[float, int]] = {}
    heaps: dict[str, list[float]] = {}  # bids by negated price; may hold levels that are gone
    current, moment, quote, found = None, None, nothing, []

    def best(side: str, sign: int) -> tuple:
        heap, level = heaps[side], levels[side]
        while heap and sign * heap[0] not in level:
            heappop(heap)
        return (sign * heap[0], level[sign * heap[0]]) if heap else (None, None)

    def settle() -> None:
        """Note the quote if the moment that ends here has changed it."""
        nonlocal quote
        now = (*best("B", -1), *best("S", 1))
        if now != quote and moment != _NO_TIME:
            found.append((current[0], moment, *now))
        quote = now

    def frame() -> pd.DataFrame:
        out = pd.DataFrame(found, columns=["stock_symbol", EVENT_TIME, "best_bid", "bid_shares", "best_ask", "ask_shares"])
        found.clear()
        out[EVENT_TIME] = out[EVENT_TIME].astype("int64").astype("datetime64[us]")
        return out.astype({"bid_shares": "Int64", "ask_shares": "Int64"})

    for pdf in batches:
        times = pdf[EVENT_TIME].to_numpy("datetime64[us]").astype("int64").tolist()
        columns = [pdf[name].tolist() for name in ("stock_symbol", "slice", "side", "price", "shares", "orders")]
        for symbol, slice_, side, price, shares, orders, time in zip(*columns, times):
            if (symbol, slice_) != current:
                if current:
                    settle()
                current, moment, quote = (symbol, slice_), time, nothing
                levels, heaps = {"B": {}, "S": {}}, {"B": [], "S": []}
            elif time != moment:
                settle()
                moment = time
            if not orders:
                levels[side].pop(price, None)
            else:
                if price not in levels[side]:
                    heappush(heaps[side], -price if side == "B" else price)
                levels[side][price] = shares
        yield frame()
    if current:
        settle()
        yield frame()


def best_quotes(tagged: DataFrame, slice_changes: int = SLICE_CHANGES) -> DataFrame:
    """Each symbol's best bid and ask with the shares resting there, whenever one of the four changes.

    The feed is one span: orders rest overnight. An empty side is NULL. A busy symbol's time is
    cut into slices that are replayed apart, each from the price levels carried over into it.
    """
    changes = saved(time_slices(saved(level_changes(tagged), "level_changes"), slice_changes), "sliced_changes")
    last = changes.groupBy("stock_symbol").agg(F.max("slice").alias("last"))
    following = F.lead("slice").over(W.partitionBy(*_LEVEL).orderBy(EVENT_TIME))
    carried = changes.withColumn("next", following).join(
        last.withColumnRenamed("stock_symbol", "_symbol"), F.col("stock_symbol").eqNullSafe(F.col("_symbol"))
    ).withColumn("next", F.coalesce("next", "last")).where("orders > 0 AND next > slice")
    opening = carried.withColumn("slice", F.explode(F.sequence(F.col("slice") + 1, F.col("next")))).withColumn(
        EVENT_TIME, F.lit(None).cast("timestamp_ntz")
    )
    books = changes.unionByName(opening.select(*changes.columns))
    in_order = books.repartition("stock_symbol", "slice").sortWithinPartitions("stock_symbol", "slice", EVENT_TIME)
    return in_order.mapInPandas(_replay, _QUOTE_SCHEMA)


def sequence_gaps(tagged: DataFrame, range_bits: int = RANGE_BITS) -> DataFrame:
    """Per file, the runs of sequence numbers that no loaded line carries and the numbers that several carry.

    Of a gap's numbers, ``unloaded`` stand in a line that was not loaded and ``lost`` in none. Gaps
    are found within ranges of numbers, then between the ranges' ends, so a large file is
    spread over tasks. A range is sorted once and then read in order, with no table of its numbers in memory.
    """
    loaded = F.col(ROUTE).isin(*ORDER_BOOK_LAYOUTS) & F.col(ERROR).isNull()
    text = F.get(F.split("line", ","), 1)
    unloaded = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))
    carried = tagged.select(
        "source_file", F.when(loaded, F.col("sequence_number")).otherwise(unloaded).alias("number"),
        F.when(loaded, F.col("line_no")).alias("loaded_line"),
    ).where("number IS NOT NULL").withColumn("range", F.shiftright("number", range_bits))

    by_line = W.partitionBy("source_file", "range").orderBy("number", "loaded_line")
    in_order = W.partitionBy("source_file", "range").orderBy("number")
    line = F.struct("number", "loaded_line")
    is_new = F.col("loaded_line").isNotNull() & ~line.eqNullSafe(F.lag(line).over(by_line))
    seen = carried.select(
        "source_file", "range", "number", is_new.cast("bigint").alias("new"),
        (~F.col("number").eqNullSafe(F.lead("number").over(by_line))).alias("ends"), "loaded_line",
    ).withColumn("so_far", F.sum("new").over(by_line.rowsBetween(W.unboundedPreceding, 0))).where("ends")
    numbers = seen.select(
        "source_file", "range", "number", (F.col("so_far") - F.lag("so_far", 1, 0).over(in_order)).alias("lines")
    )

    is_loaded = F.col("lines") > 0
    # How many unloaded numbers lie below each one in its range.
    passed = numbers.withColumn("passed", F.sum(F.when(is_loaded, 0).otherwise(1)).over(in_order))
    borders = passed.groupBy("source_file", "range").agg(
        F.min(F.when(is_loaded, F.struct("number", "passed"))).alias("first"),
        F.max(F.when(is_loaded, F.struct("number", "passed"))).alias("last"),
        F.max("passed").alias("unloaded"),
    )
    ranges = W.partitionBy("source_file").orderBy("range")
    earlier = F.sum("unloaded").over(ranges) - F.col("unloaded")
    ends = borders.withColumn("earlier", earlier).where("first IS NOT NULL").select(
        "source_file", "first.number", (F.col("first.passed") + F.col("earlier")).alias("passed"),
        F.lag(F.struct(F.col("last.number"), (F.col("last.passed") + F.col("earlier")).alias("passed"))).over(ranges).alias("before"),
        F.lit(0).cast("bigint").alias("lines"),
    )
    inner = passed.where(is_loaded).withColumn("before", F.lag(F.struct("number", "passed")).over(in_order))
    neighbours = inner.select("source_file", "number", "passed", "before", "lines").unionAll(ends)
    missing = F.col("passed") - F.col("before.passed")
    width = F.col("number").cast("decimal(20,0)") - F.col("before.number").cast("decimal(20,0)") - 1
    none, no_loss = F.lit(0).cast("bigint"), F.lit(0).cast("decimal(20,0)")
    gap = F.when(F.col("number") > F.col("before.number") + 1, F.struct(
        F.lit("gap").alias("finding"), (F.col("before.number") + 1).alias("first_sequence"),
        (F.col("number") - 1).alias("last_sequence"), (width - missing).cast("decimal(20,0)").alias("lost"),
        missing.alias("unloaded"), none.alias("lines"),
    ))
    repeat = F.when(F.col("lines") > 1, F.struct(
        F.lit("repeat").alias("finding"), F.col("number").alias("first_sequence"), F.col("number").alias("last_sequence"),
        no_loss.alias("lost"), none.alias("unloaded"), F.col("lines"),
    ))
    return neighbours.select("source_file", F.inline(F.array_compact(F.array(gap, repeat))))


def exact_percentiles(rows: DataFrame, group: str, value: str, percents: dict[str, int], step_bits: int = STEP_BITS) -> DataFrame:
    """Per group, for each name in ``percents`` the smallest value that so many percent of the rows don't exceed.

    ``value`` is a whole number. Values are counted, and running sums find first the coarse step
    and then the value in it, so the values of a large group are never gathered.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), F.col(value).alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("step", F.shiftright("value", step_bits))
    steps = counts.groupBy("group", "step").agg(F.sum("n").alias("n"))
    up_to = F.sum("n").over(W.partitionBy("group").orderBy("step"))
    total = F.sum("n").over(W.partitionBy("group"))
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()]))
    steps = steps.withColumns({"up_to": up_to, "total": total}).select("*", wanted.alias("wanted"))
    rank = F.ceil(F.col("total") * F.col("wanted.percent") / F.lit(100))
    found = steps.withColumn("rank", rank).where("rank <= up_to AND rank > up_to - n").select(
        F.col("group").alias("_group"), F.col("step").alias("_step"), "wanted.name", (F.col("rank") - F.col("up_to") + F.col("n")).alias("rank")
    )
    inside = counts.withColumn("up_to", F.sum("n").over(W.partitionBy("group", "step").orderBy("value")))
    hits = inside.join(found, F.col("group").eqNullSafe(F.col("_group")) & (F.col("step") == F.col("_step")))
    return hits.where("rank <= up_to").groupBy(F.col("group").alias(group)).agg(
        *[F.min(F.when(F.col("name") == name, F.col("value"))).alias(name) for name in percents]
    )


def order_lifetimes(tagged: DataFrame) -> DataFrame:
    """Per symbol: orders added, modified and deleted, and how long the deleted ones lived in milliseconds.

    An order counts for the symbol of its latest message. Its life lasts from its first add to the
    delete that is its latest message.
    """
    place = F.struct(EVENT_TIME, "place")
    orders = order_messages(tagged).groupBy("order_reference_number").agg(
        F.max_by(F.struct("stock_symbol", (F.col(ROUTE) == "D").alias("deleted"), EVENT_TIME), place).alias("last"),
        F.min(F.when(F.col(ROUTE) == "A", F.col(EVENT_TIME))).alias("added"),
        F.bool_or(F.col(ROUTE) == "M").alias("modified"),
    ).where("added IS NOT NULL")
    lived = F.when(F.col("last.deleted"), F.timestamp_diff("MILLISECOND", "added", f"last.{EVENT_TIME}"))
    lives = orders.select("last.stock_symbol", "modified", "last.deleted", lived.alias("lifetime"))
    counts = lives.groupBy("stock_symbol").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("modified").alias("modified"), F.count_if("deleted").alias("deleted")
    )
    percentiles = exact_percentiles(lives, "stock_symbol", "lifetime", {"median_ms": 50, "p95_ms": 95})
    same = F.col("stock_symbol").eqNullSafe(F.col("_symbol"))
    return counts.join(percentiles.withColumnRenamed("stock_symbol", "_symbol"), same, "left").drop("_symbol")


def quoted_spreads(tagged: DataFrame) -> DataFrame:
    """Per symbol and day, how long both sides were quoted or crossed, and the mean spread over that time.

    A day is measured from the symbol's first to its last message. It starts with the quote left by an
    earlier day. A crossed quote's spread is negative.
    """
    day = F.to_date(EVENT_TIME).alias("quote_date")
    name = ["stock_symbol", "quote_date"]
    quote = F.struct("best_bid", "best_ask").alias("quote")
    none = F.lit(None).cast("timestamp_ntz")
    # Messages and quotes are each needed twice; the feed is parsed and the book replayed once.
    messages = saved(order_messages(tagged).select(*_MESSAGE_COLUMNS), "order_messages")
    quotes = saved(best_quotes(messages), "best_quotes").select("stock_symbol", day, EVENT_TIME, quote, none.alias("opens"), none.alias("closes"))
    measured = messages.groupBy("stock_symbol", day).agg(
        F.min(EVENT_TIME).alias("opens"), F.max(EVENT_TIME).alias("closes")
    ).select(*name, none.alias(EVENT_TIME), F.lit(None).cast(quotes.schema["quote"].dataType).alias("quote"), "opens", "closes")
    days = quotes.unionAll(measured).groupBy(*name).agg(
        F.max_by("quote", EVENT_TIME).alias("last"), F.max("opens").alias("opens"), F.max("closes").alias("closes")
    )
    earlier = W.partitionBy("stock_symbol").orderBy("quote_date").rowsBetween(W.unboundedPreceding, -1)
    opening = days.select(*name, none.alias(EVENT_TIME), F.last("last", ignorenulls=True).over(earlier).alias("quote"), "opens", "closes")

    # The opening quote has no time and so comes first; the day's bounds stand in its row.
    of_day = W.partitionBy(*name)
    following = F.lead(EVENT_TIME).over(of_day.orderBy(F.col(EVENT_TIME).asc_nulls_first()))
    spans = opening.unionAll(quotes).select(
        *name, EVENT_TIME, "quote.*", following.alias("until"), F.max("opens").over(of_day).alias("opens"),
        F.max("closes").over(of_day).alias("closes"),
    ).where("opens IS NOT NULL")
    start = F.greatest(F.coalesce(EVENT_TIME, "opens"), "opens")
    end = F.least(F.coalesce("until", "closes"), "closes")
    length = F.greatest(F.timestamp_diff("MILLISECOND", start, end), F.lit(0))
    spread = F.col("best_ask") - F.col("best_bid")
    timed = spans.select(*name, EVENT_TIME, spread.alias("spread"), F.when(spread.isNotNull(), length).otherwise(0).alias("ms"))
    return timed.groupBy(*name).agg(
        F.count(EVENT_TIME).alias("updates"), F.sum("ms").alias("two_sided_ms"),
        F.sum(F.when(F.col("spread") <= 0, F.col("ms")).otherwise(0)).alias("crossed_ms"),
        F.try_divide(F.sum(F.col("spread") * F.col("ms")), F.sum("ms")).alias("avg_spread"),
    )
