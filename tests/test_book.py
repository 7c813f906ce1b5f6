"""The order book over time, order lifetimes and sequence gaps against a plain replay of the messages."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlake.operators import book
from feedlake.operators.feed import tag_feed_lines
from feedlake.plans import feed
from tests.helpers import assert_same_rows, canonical, plan_text, spark_rows


def messages(tagged) -> dict[int, list]:
    """Each order's loaded messages in order, copies of a line left out."""
    rows = tagged.where("route IN ('A', 'M', 'D') AND error_message IS NULL").dropDuplicates(["source_file", "line_no"])
    orders = defaultdict(list)
    for r in rows.collect():
        orders[r.order_reference_number].append(r)
    for found in orders.values():
        found.sort(key=lambda r: (r.event_time, r.sequence_number, r.source_file, r.line_no))
    return orders


def plain_quotes(tagged) -> list[tuple]:
    events = defaultdict(dict)
    for order, found in messages(tagged).items():
        for r in found:
            events[r.event_time][order] = r
    resting, books, quotes, out = {}, defaultdict(dict), defaultdict(lambda: (None,) * 4), []
    for time in sorted(events):
        touched = set()
        for order, r in events[time].items():
            old = resting.pop(order, None)
            touched |= {r.stock_symbol} | ({old.stock_symbol} if old else set())
            if old:
                del books[old.stock_symbol][order]
            if r.route != "D":
                resting[order] = books[r.stock_symbol][order] = r
        for symbol in touched:
            quote = []
            for side, pick in (("B", max), ("S", min)):
                own = [r for r in books[symbol].values() if r.buy_sell_indicator == side]
                best = pick((r.price for r in own), default=None)
                quote += [best, sum(r.shares for r in own if r.price == best) if own else None]
            if tuple(quote) != quotes[symbol]:
                quotes[symbol] = tuple(quote)
                out.append((symbol, time, *quote))
    return sorted((tuple(canonical(v) for v in row) for row in out), key=repr)


def plain_lifetimes(tagged) -> list[tuple]:
    symbols = defaultdict(list)
    for found in messages(tagged).values():
        added = [r.event_time for r in found if r.route == "A"]
        if added:
            symbols[found[-1].stock_symbol].append((found, added[0]))
    out = []
    for symbol, orders in symbols.items():
        lives = sorted(round((f[-1].event_time - added).total_seconds() * 1000) for f, added in orders if f[-1].route == "D")
        at = [next(v for i, v in enumerate(lives, 1) if 100 * i >= p * len(lives)) if lives else None for p in (50, 95)]
        out.append((symbol, len(orders), sum(any(r.route == "M" for r in f) for f, _ in orders), len(lives), *at))
    return sorted((tuple(canonical(v) for v in row) for row in out), key=repr)


def plain_gaps(tagged) -> list[tuple]:
    loaded, other = defaultdict(Counter), defaultdict(set)
    for r in tagged.dropDuplicates(["source_file", "line_no"]).collect():
        if r.route in ("A", "M", "D", "I") and r.error_message is None:
            loaded[r.source_file][r.sequence_number] += 1
        else:
            text = (r.line.split(",") + [""])[1]
            digits = text[1:] if text[:1] in ("+", "-") else text
            if digits.isascii() and digits.isdigit():
                other[r.source_file].add(int(text))
    out = []
    for file, numbers in loaded.items():
        out += [(file, "repeat", n, n, Decimal(0), 0, lines) for n, lines in numbers.items() if lines > 1]
        known = sorted(numbers)
        for a, b in zip(known, known[1:]):
            if b > a + 1:
                unloaded = sum(a < n < b for n in other[file])
                out.append((file, "gap", a + 1, b - 1, Decimal(b - a - 1 - unloaded), unloaded, 0))
    return sorted((tuple(canonical(v) for v in row) for row in out), key=repr)


@pytest.fixture(scope="module", params=["small", "odd"])
def tagged(spark, request):
    return feed.tagged_book(spark, request.getfixturevalue(request.param)).cache()


@pytest.mark.parametrize("slice_changes", [book.SLICE_CHANGES, 20])
def test_best_quotes(tagged, slice_changes):
    assert_same_rows(spark_rows(book.best_quotes(tagged, slice_changes)), plain_quotes(tagged))


def test_busy_symbol_is_cut_into_slices(tagged):
    slices = book.time_slices(book.level_changes(tagged), 20).groupBy("stock_symbol", "slice").count()
    assert slices.groupBy("stock_symbol").count().agg(F.max("count")).first()[0] > 3


def test_order_lifetimes(tagged):
    assert_same_rows(spark_rows(book.order_lifetimes(tagged)), plain_lifetimes(tagged))


@pytest.mark.parametrize("range_bits", [book.RANGE_BITS, 3])
def test_sequence_gaps(tagged, range_bits):
    assert_same_rows(spark_rows(book.sequence_gaps(tagged, range_bits)), plain_gaps(tagged))


def test_sequence_numbers_are_not_gathered_in_memory(tagged):
    assert "HashAggregate" not in plan_text(book.sequence_gaps(tagged))


def test_gaps_at_the_ends_of_the_number_range(spark):
    # Made-up deletes and system events with sequence numbers far apart.
    lines = [f"D,{n},1,5,0,AB,P,A,Q,B" for n in (-(2**63), -5, -5, 9, 2**63 - 1)] + ["V,-7,1,5,0,O,A,AB", "x,+8", "V,99999999999999999999,1"]
    rows = [("book/20260302/chan000.csv", i, line) for i, line in enumerate(lines)]
    tagged = tag_feed_lines(spark.createDataFrame(rows, "source_file string, line_no bigint, line string"))
    assert_same_rows(spark_rows(book.sequence_gaps(tagged)), plain_gaps(tagged))


def test_percentiles_equal_a_sort(spark):
    draw = random.Random(3)
    rows = [(g, draw.randrange(1 << 20)) for g in "abbccccccc" for _ in range(37)] + [("d", 5), (None, 7)]
    got = book.exact_percentiles(spark.createDataFrame(rows, "g string, v bigint"), "g", "v", {"low": 1, "mid": 50, "all": 100}, 10)
    for r in got.collect():
        own = sorted(v for g, v in rows if g == r.g)
        assert (r.low, r.mid, r["all"]) == tuple(own[-(-len(own) * p // 100) - 1] for p in (1, 50, 100))


def test_quoted_spreads(tagged):
    seen, quotes = defaultdict(list), defaultdict(list)
    for found in messages(tagged).values():
        for r in found:
            seen[r.stock_symbol, r.event_time.date()].append(r.event_time)
    for r in book.best_quotes(tagged).collect():
        quotes[r.stock_symbol].append(r)
    want = {}
    for (symbol, day), times in seen.items():
        own = sorted(quotes[symbol], key=lambda r: r.event_time)
        both = crossed = weighted = 0
        for r, after in zip(own, [*own[1:], None]):
            start, end = max(r.event_time, min(times)), min(after.event_time if after else max(times), max(times))
            if end > start and r.best_bid is not None and r.best_ask is not None:
                ms = round((end - start).total_seconds() * 1000)
                both += ms
                crossed += ms * (r.best_bid >= r.best_ask)
                weighted += ms * (r.best_ask - r.best_bid)
        updates = sum(r.event_time.date() == day for r in own)
        want[symbol, day] = (updates, both, crossed, pytest.approx(weighted / both) if both else None)
    got = {(r.stock_symbol, r.quote_date): tuple(r)[2:] for r in book.quoted_spreads(tagged).collect()}
    assert got == want
    assert sum(v[1] > 0 for v in want.values()) > 5


def test_spreads_replay_the_book_once(tagged):
    assert "InPandas" not in plan_text(book.quoted_spreads(tagged))
