"""Order-book feed parsing.

A feed file is headerless, unquoted, comma-separated text whose lines follow one of
several layouts chosen by the line's first character. :func:`tag_feed_lines` turns a
DataFrame of lines into one typed record per line plus a routing tag and an error
column, in a chain of narrow projections: the input is scanned once, nothing is
shuffled, and every expression stays inside whole-stage codegen. The other functions
here are filters, projections and aggregations over that tagged frame.

Rules, all applied per line:

* the first character picks the layout (A add, M modify, D delete, I imbalance, and
  V system event when enabled); other first characters are dropped, an empty line
  is a reject;
* trailing commas are removed before splitting, so an empty last field counts as
  missing; a line with fewer fields than its layout needs is a reject;
* sequence numbers and order references are 64-bit integers; shares, seconds and
  milliseconds are 32-bit integers written as optional sign and digits;
* prices and imbalances are decimals, stored as the shortest decimal naming their
  nearest 32-bit float;
* absent shares, prices and imbalances are 0; other absent fields are NULL;
* ``date`` is the session date at midnight, taken from the file name by default.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions import codes
from feedlake.functions.fields import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    session_start_from_path,
    shortest_double,
    split_fields,
    to_integer,
)


@dataclass(frozen=True)
class Layout:
    """Zero-based positions of a message layout's fields, and its minimum field count."""

    min_fields: int
    positions: dict[str, int]


# Field positions of each message layout (position 0 is always the message type).
ADD = Layout(12, {
    "sequence_number": 1, "order_reference_number": 2, "exchange_code": 3, "buy_sell_indicator": 4,
    "shares": 5, "stock_symbol": 6, "price": 7, "seconds": 8, "millis": 9, "system_code": 10,
    "quote_id": 11,
})
MODIFY = Layout(12, {
    "sequence_number": 1, "order_reference_number": 2, "shares": 3, "price": 4, "seconds": 5,
    "millis": 6, "stock_symbol": 7, "exchange_code": 8, "system_code": 9, "quote_id": 10,
    "buy_sell_indicator": 11,
})
DELETE = Layout(10, {
    "sequence_number": 1, "order_reference_number": 2, "seconds": 3, "millis": 4, "stock_symbol": 5,
    "exchange_code": 6, "system_code": 7, "quote_id": 8, "buy_sell_indicator": 9,
})
IMBALANCE = Layout(13, {
    "sequence_number": 1, "stock_symbol": 2, "price": 3, "shares": 4, "total_imbalance": 5,
    "seconds": 6, "millis": 7, "market_imbalance": 8, "auction_type": 9, "auction_time": 10,
    "exchange_code": 11, "system_code": 12,
})
SYSTEM_EVENT = Layout(8, {
    "sequence_number": 1, "expected_sequence_number": 2, "seconds": 3, "millis": 4,
    "event_code": 5, "system_code": 6, "stock_symbol": 7,
})

ORDER_BOOK_LAYOUTS = {"A": ADD, "M": MODIFY, "D": DELETE, "I": IMBALANCE}
WITH_SYSTEM_EVENTS = {**ORDER_BOOK_LAYOUTS, "V": SYSTEM_EVENT}
ORDERS_ONLY = {"A": ADD, "M": MODIFY}

# The loaded table's columns, in order.
FEED_SCHEMA = T.StructType([
    T.StructField("message_type", T.StringType()),
    T.StructField("message_type_descr", T.StringType()),
    T.StructField("sequence_number", T.LongType()),
    T.StructField("order_reference_number", T.LongType()),
    T.StructField("exchange_code", T.StringType()),
    T.StructField("exchange_code_descr", T.StringType()),
    T.StructField("buy_sell_indicator", T.StringType()),
    T.StructField("buy_sell_indicator_descr", T.StringType()),
    T.StructField("shares", T.LongType()),
    T.StructField("stock_symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("system_code", T.StringType()),
    T.StructField("system_code_descr", T.StringType()),
    T.StructField("quote_id", T.StringType()),
    T.StructField("quote_id_descr", T.StringType()),
    T.StructField("event_code", T.StringType()),
    T.StructField("event_code_descr", T.StringType()),
    T.StructField("expected_sequence_number", T.StringType()),
    T.StructField("auction_type", T.StringType()),
    T.StructField("auction_type_descr", T.StringType()),
    T.StructField("auction_time", T.TimestampNTZType()),
    T.StructField("market_imbalance", T.DoubleType()),
    T.StructField("total_imbalance", T.DoubleType()),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Routing tags that are not layouts.
EMPTY = "empty"
DROPPED = "dropped"

# Columns added by tag_feed_lines besides FEED_COLUMNS.
ROUTE, ERROR, SESSION_DATE, EVENT_TIME = "route", "error_message", "session_date", "event_time"
REJECT_COLUMNS = ["source_file", "line_no", "line", ERROR]

# Canonical order of the text fields a layout can carry.
_FIELDS = (
    "sequence_number", "order_reference_number", "exchange_code", "buy_sell_indicator", "shares",
    "stock_symbol", "price", "seconds", "millis", "system_code", "quote_id", "total_imbalance",
    "market_imbalance", "auction_type", "auction_time", "expected_sequence_number", "event_code",
)

# How numeric fields are read: 64-bit and 32-bit integers, and decimals held as 32-bit floats.
_NUMERIC = {
    "sequence_number": "bigint", "order_reference_number": "bigint",
    "shares": "int", "seconds": "int", "millis": "int",
    "price": "float", "total_imbalance": "float", "market_imbalance": "float",
}


def layout_pattern(layout: Layout) -> str:
    """One regular expression a whole line of ``layout`` must match (trailing commas removed):
    integers as sign and digits, decimals as decimal numbers, other fields anything
    without a comma, at least ``min_fields`` fields, extra fields allowed."""
    by_position = {p: name for name, p in layout.positions.items()}
    pieces = []
    for i in range(layout.min_fields):
        kind = _NUMERIC.get(by_position.get(i, ""))
        if kind in ("bigint", "int"):
            pieces.append(INTEGER_PATTERN.removeprefix("^").removesuffix(r"\z"))
        elif kind == "float":
            pieces.append(DECIMAL_PATTERN.removeprefix("^").removesuffix(r"\z"))
        else:
            pieces.append("[^,]*")
    return "^" + ",".join(pieces) + "(,.*)?$"


def _lookup(layouts: dict[str, Layout], value) -> Column:
    """Literal map: layout letter -> ``value(layout)``."""
    return F.create_map(*[x for k, v in layouts.items() for x in (F.lit(k), value(v))])


def tag_feed_lines(
    lines: DataFrame,
    *,
    line_col: str = "line",
    file_col: str | None = "source_file",
    layouts: dict[str, Layout] = ORDER_BOOK_LAYOUTS,
    trimmed_type: bool = False,
    session_date: str | None = None,
) -> DataFrame:
    """Parse every line into the 24 feed columns plus ``route``, ``error_message``,
    ``session_date`` and ``event_time``; the input's own columns are kept in front.

    ``route`` is the layout letter, ``'empty'`` or ``'dropped'``. ``error_message`` is
    NULL for a loadable line, and names what failed for a reject (an empty line, too
    few fields, or the fields that do not parse). ``trimmed_type`` routes by the whole
    first field with blanks removed instead of the first character. ``session_date``
    (``yyyy-MM-dd``) overrides the date taken from ``file_col``.

    Per line the work is: strip trailing commas, split once, one regular expression
    for the layout's whole field format, one cast per numeric field (which also checks
    its range), and table lookups. Field-by-field diagnostics run only for rejects.
    """
    line = F.col(line_col)
    stripped = F.when(line.endswith(","), F.regexp_replace(line, ",+$", "")).otherwise(line)
    if trimmed_type:
        code = F.trim(F.substring_index(line, ",", 1))
        route = F.when(code.isin(*layouts), code).otherwise(F.lit(DROPPED))
    else:
        code = F.substring(line, 1, 1)
        route = (
            F.when(line == "", F.lit(EMPTY))
            .when(code.isin(*WITH_SYSTEM_EVENTS), code)
            .otherwise(F.lit(DROPPED))
        )
    if session_date is not None:
        day = F.lit(session_date).cast("date").cast("timestamp_ntz")
    elif file_col is not None:
        day = session_start_from_path(F.col(file_col))
    else:
        raise ValueError("give file_col or session_date")

    keep = [F.col(c) for c in lines.columns]
    split = lines.select(*keep, route.alias(ROUTE), stripped.alias("_line"), day.alias("_midnight"))
    r = F.col(ROUTE)
    patterns = {k: layout_pattern(v) for k, v in layouts.items()}
    format_ok = None
    for letter, pattern in patterns.items():
        test = F.col("_line").rlike(pattern)
        format_ok = F.when(r == letter, test) if format_ok is None else format_ok.when(r == letter, test)
    parts = F.split(F.col("_line"), ",")
    located = split.select(
        *keep, r, F.col("_midnight"), parts.alias("_parts"),
        format_ok.alias("_format_ok"),
        F.try_element_at(_lookup(layouts, lambda v: F.lit(v.min_fields)), r).alias("_min"),
        F.try_element_at(_lookup(layouts, lambda v: F.array(*[F.lit(v.positions.get(f, -1)) for f in _FIELDS])),
                         r).alias("_pos"),
    )
    texts = located.select(
        *keep, r, F.col("_midnight"), "_format_ok", "_min",
        F.size("_parts").alias("_n"),
        F.get(F.col("_parts"), 0).alias("_type"),
        *[F.get(F.col("_parts"), F.get(F.col("_pos"), i)).alias(f"_t_{f}") for i, f in enumerate(_FIELDS)],
    )

    def t(name: str) -> Column:
        return F.col(f"_t_{name}")

    auction = t("auction_time")
    n_auction = F.length(auction)
    hh = F.when(n_auction == 4, F.substring(auction, 1, 2)).when(n_auction == 3, F.substring(auction, 1, 1))
    mm = F.when(n_auction == 4, F.substring(auction, 3, 2)).when(n_auction == 3, F.substring(auction, 2, 2))
    # A decimal beyond the 32-bit float range reads as infinity, which is no value.
    casts = {k: t(k).try_cast(kind) if kind != "float"
             else F.when(F.abs(t(k).try_cast(kind)) < F.lit(float("inf")), t(k).try_cast(kind))
             for k, kind in _NUMERIC.items()}
    typed = texts.select(
        "*",
        *[c.alias(f"_v_{k}") for k, c in casts.items()],
        to_integer(hh, "int").alias("_hour"), to_integer(mm, "int").alias("_minute"),
    )

    def v(name: str) -> Column:
        return F.col(f"_v_{name}")

    # Range checks: the format regex passed, so a failed cast means the value is too large.
    in_range = [t(k).isNull() | v(k).isNotNull() for k in _NUMERIC]
    auction_ok = auction.isNull() | ~n_auction.isin(3, 4) | (
        F.coalesce(auction.rlike(r"^[0-9]+\z") & (F.col("_hour") <= 23) & (F.col("_minute") <= 59), F.lit(False)))
    valid = F.coalesce(F.col("_format_ok"), F.lit(False)) & auction_ok
    for c in in_range:
        valid = valid & c

    # Diagnostics for rejects only: which fields fail, one by one.
    field_fails = [
        F.when(t(k).isNotNull() & ~(F.coalesce(t(k).rlike(INTEGER_PATTERN if kind != "float" else DECIMAL_PATTERN),
                                               F.lit(False)) & v(k).isNotNull()), F.lit(k))
        for k, kind in _NUMERIC.items()
    ] + [F.when(~auction_ok, F.lit("auction_time"))]
    known = r.isin(*layouts)
    error = (
        F.when(r == EMPTY, F.lit("empty line"))
        .when(~known | valid, F.lit(None).cast("string"))
        .when(F.col("_n") < F.col("_min"),
              F.format_string("too few fields: %d, layout %s needs %d", F.col("_n"), r, F.col("_min")))
        .otherwise(F.concat(F.lit("fields do not parse: "),
                            F.array_join(F.array_compact(F.array(*field_fails)), ", ")))
    )

    midnight = F.col("_midnight")
    desc_code = F.trim(F.col("_type")) if trimmed_type else r
    offset_ms = v("seconds").cast("long") * 1000 + v("millis").cast("long")
    record = {
        "message_type": F.col("_type"),
        "message_type_descr": codes.decode(desc_code, codes.MESSAGE_TYPES),
        "sequence_number": v("sequence_number"),
        "order_reference_number": v("order_reference_number"),
        "exchange_code": t("exchange_code"),
        "exchange_code_descr": codes.decode(t("exchange_code"), codes.EXCHANGES),
        "buy_sell_indicator": t("buy_sell_indicator"),
        "buy_sell_indicator_descr": codes.decode(t("buy_sell_indicator"), codes.SIDES),
        "shares": F.coalesce(v("shares").cast("bigint"), F.lit(0).cast("bigint")),
        "stock_symbol": t("stock_symbol"),
        "price": F.coalesce(shortest_double(v("price")), F.lit(0.0)),
        "date": midnight,
        "system_code": t("system_code"),
        "system_code_descr": codes.decode(t("system_code"), codes.SYSTEMS),
        "quote_id": t("quote_id"),
        "quote_id_descr": codes.decode(t("quote_id"), codes.QUOTE_IDS),
        "event_code": t("event_code"),
        "event_code_descr": codes.decode(t("event_code"), codes.EVENT_CODES),
        "expected_sequence_number": t("expected_sequence_number"),
        "auction_type": t("auction_type"),
        "auction_type_descr": codes.decode(t("auction_type"), codes.AUCTION_TYPES),
        "auction_time": F.when(auction.isNotNull(), F.timestamp_add(
            "MINUTE", F.coalesce(F.col("_hour"), F.lit(0)) * 60 + F.coalesce(F.col("_minute"), F.lit(0)), midnight)),
        "market_imbalance": F.coalesce(shortest_double(v("market_imbalance")), F.lit(0.0)),
        "total_imbalance": F.coalesce(shortest_double(v("total_imbalance")), F.lit(0.0)),
    }
    # Only the routing tag and the verdict leave through a one-row generator. Filters on
    # them (loaded, rejected, one layout) then stay above it instead of being pushed into
    # the scan, where every field expression would be copied into the predicate; the
    # record is built after such a filter, for the rows it keeps.
    verdict = F.struct(r.alias("_r"), error.alias("_e"))
    carried = [c for c in typed.columns if c != ROUTE]
    judged = typed.select(*carried, F.inline(F.array(verdict))).select(
        *carried, F.col("_r").alias(ROUTE), F.col("_e").alias(ERROR))
    return judged.select(
        *keep,
        r,
        F.col(ERROR),
        *[record[c].cast(FEED_SCHEMA[c].dataType).alias(c) for c in FEED_COLUMNS],
        midnight.cast("date").alias(SESSION_DATE),
        F.timestamp_add("MILLISECOND", offset_ms, midnight).alias(EVENT_TIME),
    )


def loaded_rows(tagged: DataFrame, layouts: dict[str, Layout] = ORDER_BOOK_LAYOUTS) -> DataFrame:
    """Lines that parse, as the 24 feed columns."""
    return tagged.where(F.col(ROUTE).isin(*layouts) & F.col(ERROR).isNull()).select(*FEED_COLUMNS)


def rejected_lines(tagged: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no", "line")) -> DataFrame:
    """Empty lines and lines of a known layout that break a rule, with the first error."""
    return tagged.where(F.col(ERROR).isNotNull()).select(*keep, ERROR)


def with_outcome(kept: DataFrame, outcome: Column) -> DataFrame:
    """Loaded and rejected lines as one table, to be written in one pass and split by ``outcome``.

    Loaded lines fill the feed columns, rejected ones :data:`REJECT_COLUMNS`.
    """
    rejected = F.col(ERROR).isNotNull()
    return kept.select(
        *[F.when(~rejected, F.col(c)).alias(c) for c in FEED_COLUMNS],
        *[F.when(rejected, F.col(c)).alias(c) for c in REJECT_COLUMNS],
        outcome.alias("outcome"),
    )


def parse_feed(lines: DataFrame, **options) -> DataFrame:
    """Parse a DataFrame of feed lines into the 24-column table (rejects left out)."""
    layouts = options.get("layouts", ORDER_BOOK_LAYOUTS)
    return loaded_rows(tag_feed_lines(lines, **options), layouts)


def route_counts(lines: DataFrame, line_col: str = "line", file_col: str = "source_file") -> DataFrame:
    """Lines per file and routing outcome (layout letter, ``empty`` or ``dropped``)."""
    line = F.col(line_col)
    code = F.substring(line, 1, 1)
    route = (
        F.when(line == "", F.lit(EMPTY))
        .when(code.isin(*WITH_SYSTEM_EVENTS), code)
        .otherwise(F.lit(DROPPED))
    )
    return lines.groupBy(F.col(file_col).alias("source_file"), route.alias("route")).agg(F.count(F.lit(1)).alias("lines"))


def code_profile(records: DataFrame) -> DataFrame:
    """Per coded field and distinct non-NULL code: its description and how many rows carry it.

    ``message_type`` is described by its first character, the layout it was parsed with.
    Each row contributes one entry per field. Entries are first counted per description too: a
    description among the results would make Spark sort all of them instead of counting as it reads.
    """
    fields = ["message_type", "exchange_code", "buy_sell_indicator", "system_code", "quote_id", "auction_type"]
    stacked = records.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("code"), F.col(f"{f}_descr").alias("description"))
        for f in fields
    ])).alias("e")).select("e.*").where(F.col("code").isNotNull())
    counted = stacked.groupBy("field", "code", "description").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("field", "code").agg(
        F.first("description", ignorenulls=True).alias("description"), F.sum("n").alias("rows")
    )


def auction_time_profile(tagged: DataFrame) -> DataFrame:
    """Per session date and auction time text of loaded imbalance lines: the time and the line count."""
    imb = tagged.where((F.col(ROUTE) == "I") & F.col(ERROR).isNull())
    text = F.get(split_fields(F.col("line")), IMBALANCE.positions["auction_time"])
    return imb.groupBy(F.col(SESSION_DATE).alias("session_date"), text.alias("auction_text")).agg(
        F.first("auction_time").alias("auction_time"), F.count(F.lit(1)).alias("lines")
    )


def load_counts(tagged: DataFrame, layouts: dict[str, Layout] = ORDER_BOOK_LAYOUTS) -> DataFrame:
    """Per file: lines read, rows loaded, lines rejected, lines dropped, and the session date."""
    loaded = F.col(ROUTE).isin(*layouts) & F.col(ERROR).isNull()
    rejected = F.col(ERROR).isNotNull()
    out = tagged.groupBy("source_file").agg(
        F.first(SESSION_DATE, ignorenulls=True).alias("session_date"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(rejected).alias("rejected"),
    )
    return out.select(
        "source_file", "session_date", "lines", "loaded", "rejected",
        (F.col("lines") - F.col("loaded") - F.col("rejected")).alias("dropped"),
    )


def latest_order_state(tagged: DataFrame) -> DataFrame:
    """Each order reference's latest state over add, modify and delete messages.

    The latest message has the greatest event time, then sequence number, file and line.
    Shares and price come from the latest add or modify. Built as one aggregation with
    ``max_by`` on an ordering struct, so a hot order reference is combined map-side
    instead of being gathered into one task.
    """
    rows = tagged.where(F.col(ROUTE).isin("A", "M", "D") & F.col(ERROR).isNull())
    order = F.struct(F.col(EVENT_TIME), F.col("sequence_number"), F.col("source_file"), F.col("line_no"))
    is_order = F.col(ROUTE).isin("A", "M")
    last = rows.groupBy("order_reference_number").agg(
        F.max_by(F.struct(F.col(ROUTE).alias("t"), F.col("stock_symbol").alias("s")), order).alias("last"),
        F.max(order).alias("last_order"),
        F.max_by(F.struct(F.col("shares").alias("q"), F.col("price").alias("p")),
                 F.when(is_order, order)).alias("last_size"),
        F.count(F.lit(1)).alias("messages"),
    )
    return last.select(
        "order_reference_number",
        F.col("last.s").alias("stock_symbol"),
        F.col("last.t").alias("last_message_type"),
        (F.col("last.t") == "D").alias("is_deleted"),
        F.col("last_size.q").alias("shares"),
        F.col("last_size.p").alias("price"),
        F.col("last_order").getField(EVENT_TIME).alias("last_event_time"),
        "messages",
    )


def auction_imbalances(tagged: DataFrame) -> DataFrame:
    """Per symbol, session date and auction type, the last published imbalance and the largest.

    ``peak_imbalance`` is the total imbalance farthest from 0, with its sign; of two equally
    far the earlier. A line read twice counts once.
    """
    rows = tagged.where((F.col(ROUTE) == "I") & F.col(ERROR).isNull()).dropDuplicates(["source_file", "line_no"])
    order = [F.col(EVENT_TIME), F.col("sequence_number"), F.col("source_file"), F.col("line_no")]
    last = F.struct(F.col(EVENT_TIME).alias("last_event_time"), "price", "total_imbalance", "market_imbalance")
    return rows.groupBy("stock_symbol", SESSION_DATE, "auction_type").agg(
        F.max_by(last, F.struct(*order)).alias("last"),
        F.min_by("total_imbalance", F.struct(-F.abs("total_imbalance"), *order)).alias("peak_imbalance"),
        F.count(F.lit(1)).alias("updates"),
    ).select("stock_symbol", SESSION_DATE, "auction_type", "last.*", "peak_imbalance", "updates")


def symbol_session_summary(tagged: DataFrame) -> DataFrame:
    """Per symbol and session date over loaded lines: messages of each layout, first and
    last event time, and the lowest and highest non-zero price.

    One aggregation; a symbol carrying a large share of the feed is combined map-side.
    """
    loaded = tagged.where(F.col(ROUTE).isin(*ORDER_BOOK_LAYOUTS) & F.col(ERROR).isNull())
    priced = F.when(F.col("price") != 0, F.col("price"))
    return loaded.groupBy("stock_symbol", SESSION_DATE).agg(
        F.count_if(F.col(ROUTE) == "A").alias("adds"),
        F.count_if(F.col(ROUTE) == "M").alias("modifies"),
        F.count_if(F.col(ROUTE) == "D").alias("deletes"),
        F.count_if(F.col(ROUTE) == "I").alias("imbalances"),
        F.min(EVENT_TIME).alias("first_event_time"),
        F.max(EVENT_TIME).alias("last_event_time"),
        F.min(priced).alias("low_price"),
        F.max(priced).alias("high_price"),
    )


def book_depth(state: DataFrame) -> DataFrame:
    """Resting orders per symbol and price level: open orders, their shares, and the
    latest event among them, from :func:`latest_order_state` rows.

    An order rests when its last message is not a delete and it has a size; a hot
    symbol is combined map-side by the partial aggregation.
    """
    resting = state.where(~F.col("is_deleted") & F.col("price").isNotNull())
    return resting.groupBy("stock_symbol", "price").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("shares").alias("shares"),
        F.max("last_event_time").alias("last_event_time"),
    )


def records_to_json(records: DataFrame) -> DataFrame:
    """Each record as JSON text without its NULL fields, and the number of names written."""
    js = F.to_json(F.struct(*[F.col(c) for c in records.columns]))
    return records.select(js.alias("json")).select(
        "json", F.size(F.json_object_keys("json")).alias("n_fields")
    )
