"""Order-book feed jobs: parse, profile, reconcile and load the feed.

The table ``book_lines`` holds the raw feed, one row per text line:
``(source_file, line_no, line)``. Every job parses it with
:func:`feedlake.operators.feed.tag_feed_lines`, a single narrow projection, so a job
reads the lines once and shuffles only when it aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import book
from feedlake.operators import feed as ops
from feedlake.session import run_folder, unique_name
from feedlake.sources import sinks
from feedlake.sources.tables import read_table, spread


def book_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "book_lines"))


def tagged_book(spark: SparkSession, folder: str, **options) -> DataFrame:
    return ops.tag_feed_lines(book_lines(spark, folder), **options)


# ---------------------------------------------------------------------------
# Loading


@dataclass
class FeedLoad:
    """What a load produced: the target table read back and the dead letters."""

    table: DataFrame
    rejects: DataFrame
    location: str  # where both were written, one folder per outcome


def load_feed(
    lines: DataFrame,
    table: str,
    root: str,
    *,
    mode: str = "replace",
    strict: bool = False,
    layouts: dict[str, ops.Layout] = ops.ORDER_BOOK_LAYOUTS,
    trimmed_type: bool = False,
    session_date: str | None = None,
) -> FeedLoad:
    """Parse feed lines and load them into ``table``; rejected lines become dead letters.

    ``mode='replace'`` writes loaded rows and rejects in one pass (one folder per
    outcome) and then points ``table`` at the loaded rows, so the table is replaced
    atomically and a rerun leaves one copy. ``mode='append_per_class'`` appends each
    message class as its own write, creating the table if missing; a rerun appends
    again. With ``strict=True`` the first reject fails the job before the table changes.
    """
    spark = lines.sparkSession
    tagged = ops.tag_feed_lines(lines, layouts=layouts, trimmed_type=trimmed_type, session_date=session_date)
    route, error = F.col(ops.ROUTE), F.col(ops.ERROR)
    loaded = route.isin(*layouts) & error.isNull()
    rejected = error.isNotNull()
    kept = tagged.where(loaded | rejected)
    if strict:
        kept = kept.where(
            F.when(rejected, F.raise_error(F.format_string(
                "rejected feed line %s:%d: %s", F.col("source_file"), F.col("line_no"), error
            ))).otherwise(F.lit(True))
        )
    outcome = F.when(rejected, F.lit("rejected")).otherwise(route if mode == "append_per_class" else F.lit("loaded"))
    location = sinks.write_split(ops.with_outcome(kept, outcome), root, f"{table}_parsed")
    rejects = _read_outcome(spark, location, "rejected", ops.REJECT_COLUMNS)
    if mode == "replace":
        sinks.make_folder(spark, sinks.outcome_folder(location, "loaded"))
        out = sinks.point_table(spark, table, sinks.outcome_folder(location, "loaded"), ops.FEED_SCHEMA)
        return FeedLoad(out.select(*ops.FEED_COLUMNS), rejects, location)
    if mode == "append_per_class":
        sinks.ensure_table(spark, table, ops.FEED_SCHEMA, root)
        for letter in layouts:
            part = _read_outcome(spark, location, letter, ops.FEED_COLUMNS)
            sinks.append_table(part, table, root)
        return FeedLoad(spark.table(table).select(*ops.FEED_COLUMNS), rejects, location)
    raise ValueError(f"unknown mode {mode!r}")


def _read_outcome(spark: SparkSession, location: str, value: str, columns: list[str]) -> DataFrame:
    folder = sinks.outcome_folder(location, value)
    sinks.make_folder(spark, folder)
    schema = ops.FEED_SCHEMA if columns == ops.FEED_COLUMNS else None
    if schema is None:
        schema = "source_file string, line_no bigint, line string, error_message string"
    return spark.read.schema(schema).parquet(folder).select(*columns)


def load_book_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Whole feed job: parse every line, replace the book table, keep rejects aside."""
    result = load_feed(book_lines(spark, folder), unique_name("book"), run_folder(spark, "book"))
    return result.table


def load_book_appends(spark: SparkSession, folder: str) -> DataFrame:
    """Feed job variant: append adds, modifies, deletes and imbalances as four writes."""
    result = load_feed(book_lines(spark, folder), unique_name("book"), run_folder(spark, "book"),
                       mode="append_per_class")
    return result.table


def load_book_orders_only(spark: SparkSession, folder: str) -> DataFrame:
    """Load only add and modify orders, chosen by the whole trimmed first field."""
    result = load_feed(book_lines(spark, folder), unique_name("book"), run_folder(spark, "book"),
                       layouts=ops.ORDERS_ONLY, trimmed_type=True)
    return result.table


def load_book_with_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load that also keeps system-event lines with their expected sequence and event code."""
    result = load_feed(book_lines(spark, folder), unique_name("book"), run_folder(spark, "book"),
                       layouts=ops.WITH_SYSTEM_EVENTS)
    return result.table


# ---------------------------------------------------------------------------
# Parsing views


def parse_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every loadable feed line as one typed 24-column record with code descriptions."""
    return ops.parse_feed(book_lines(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every line the loader cannot parse, with its original text and the reason."""
    return ops.rejected_lines(tagged_book(spark, folder))


_ORDER_COLUMNS = [
    "message_type", "sequence_number", "order_reference_number", "exchange_code", "buy_sell_indicator",
    "shares", "stock_symbol", "price", "system_code", "quote_id",
]


def _parsed_class(spark: SparkSession, folder: str, letter: str, columns: list[str]) -> DataFrame:
    tagged = tagged_book(spark, folder)
    return tagged.where((F.col(ops.ROUTE) == letter) & F.col(ops.ERROR).isNull()).select(*columns)


def parse_add(spark: SparkSession, folder: str) -> DataFrame:
    """Add-order lines as typed order records."""
    return _parsed_class(spark, folder, "A", _ORDER_COLUMNS)


def parse_modify(spark: SparkSession, folder: str) -> DataFrame:
    """Modify-order lines as typed order records."""
    return _parsed_class(spark, folder, "M", _ORDER_COLUMNS)


def parse_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete-order lines as typed order records (no shares or price: both 0)."""
    return _parsed_class(spark, folder, "D", _ORDER_COLUMNS)


def parse_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Imbalance lines with auction type, auction time and both imbalances."""
    return _parsed_class(spark, folder, "I", [
        "message_type", "sequence_number", "stock_symbol", "price", "shares", "total_imbalance",
        "market_imbalance", "auction_type", "auction_time", "exchange_code", "system_code",
    ])


def rows_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded record as JSON text without NULL fields, with its field count."""
    return ops.records_to_json(ops.parse_feed(book_lines(spark, folder)))


# ---------------------------------------------------------------------------
# Profiles and reconciliation


def route_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file and routing outcome (layout, dropped type or empty line)."""
    return ops.route_counts(book_lines(spark, folder))


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each code seen in the loaded rows, its description and how many rows carry it."""
    return ops.code_profile(ops.parse_feed(book_lines(spark, folder)))


def auction_times(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct auction time texts per session date, as times, with their line counts."""
    return ops.auction_time_profile(tagged_book(spark, folder))


def feed_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded row's real event time: session date plus its seconds and milliseconds."""
    tagged = tagged_book(spark, folder)
    return tagged.where(F.col(ops.ROUTE).isin(*ops.ORDER_BOOK_LAYOUTS) & F.col(ops.ERROR).isNull()).select(
        "source_file", "line_no", "message_type", "sequence_number", "order_reference_number",
        "stock_symbol", ops.EVENT_TIME,
    )


def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's latest state: symbol, last message, open or deleted, latest size and price."""
    return ops.latest_order_state(tagged_book(spark, folder))


def symbol_session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and session day: message counts by layout, first/last event, price range."""
    return ops.symbol_session_summary(tagged_book(spark, folder))


def book_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Resting orders and shares per symbol and price level after every order's last message."""
    return ops.book_depth(ops.latest_order_state(tagged_book(spark, folder)))


def feed_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines read, loaded, rejected and dropped, which always add up."""
    return ops.load_counts(tagged_book(spark, folder))


def auction_imbalances(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol, session day and auction type: the last published imbalance and the largest."""
    return ops.auction_imbalances(tagged_book(spark, folder))


def best_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each symbol's best bid and ask, with their shares, whenever one of them changes."""
    return book.best_quotes(tagged_book(spark, folder))


def order_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: how many orders were added, modified and deleted, and how long the deleted ones lived."""
    return book.order_lifetimes(tagged_book(spark, folder))


def sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: sequence numbers missing between loaded lines, and those that several lines carry."""
    return book.sequence_gaps(tagged_book(spark, folder))


def quoted_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day, the time-weighted spread and how long both sides were quoted or crossed."""
    return book.quoted_spreads(tagged_book(spark, folder))
