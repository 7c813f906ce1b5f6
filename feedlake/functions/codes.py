"""Code tables of the order-book feed and the decoder that adds a description beside a code.

Matching is exact and case-sensitive; a code missing from its table decodes to NULL.
The tables are small constants, so decoding is a ``CASE`` expression that stays inside
whole-stage codegen. A caller with a larger or changing list can pass a lookup
DataFrame to :func:`decode_with_lookup` instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Message layouts, keyed by the first character of a feed line.
MESSAGE_TYPES = {
    "A": "Add a new order",
    "M": "Modify order",
    "D": "Delete order",
    "I": "Imbalance message",
    "V": "System event",
}

# Exchange codes.
EXCHANGES = {"N": "NYSE", "P": "NYSE Arca", "B": "NYSE Arca BB"}

# Buy/sell indicator.
SIDES = {"B": "Buy Order", "S": "Sell Order"}

# System codes.
SYSTEMS = {"L": "Listed", "O": "OTC", "E": "ETR", "B": "BB"}

# Quote identifiers (the first is literal text, plus sign included).
QUOTE_IDS = {"A+MPID": "attributed", "AARCA": "non-attributed"}

# Auction types of imbalance messages.
AUCTION_TYPES = {"O": "Open", "M": "Market", "H": "Halt", "C": "Closing"}

# Event codes of system-event messages.
EVENT_CODES = {"S": "Clear book by symbol"}

# Coded output column -> its table, in output order.
CODE_TABLES = {
    "message_type": MESSAGE_TYPES,
    "exchange_code": EXCHANGES,
    "buy_sell_indicator": SIDES,
    "system_code": SYSTEMS,
    "quote_id": QUOTE_IDS,
    "event_code": EVENT_CODES,
    "auction_type": AUCTION_TYPES,
}


def decode(code: Column, table: dict[str, str]) -> Column:
    """Description of ``code`` in ``table``; NULL for NULL or unknown codes."""
    pairs = list(table.items())
    first_code, first_text = pairs[0]
    expr = F.when(code == F.lit(first_code), F.lit(first_text))
    expr = reduce(lambda acc, kv: acc.when(code == F.lit(kv[0]), F.lit(kv[1])), pairs[1:], expr)
    return expr.otherwise(F.lit(None).cast("string"))


def decode_with_lookup(df: DataFrame, code_col: str, lookup: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col`` from a lookup DataFrame of ``(code, description)``.

    Spark broadcasts the lookup if its size allows and shuffles both sides otherwise.
    """
    lk = lookup.select(F.col("code").alias("_lk_code"), F.col("description").alias(out_col))
    return df.join(lk, df[code_col] == lk["_lk_code"], "left").drop("_lk_code")
