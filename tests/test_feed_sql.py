"""Feed jobs against the DuckDB statement of the same rules, over the generated tables."""

from __future__ import annotations

import pytest

from feedlake.plans import feed
from feedlake.plans import feed_sql as ref
from tests.helpers import assert_same_rows, duck_rows, spark_rows

CASES = [
    ("parse_feed", feed.parse_feed, ref.PARSED_FEED_SQL),
    ("feed_rejects", feed.feed_rejects, ref.FEED_REJECTS_SQL),
    ("route_feed_lines", feed.route_feed_lines, ref.ROUTE_COUNTS_SQL),
    ("feed_load_counts", feed.feed_load_counts, ref.LOAD_COUNTS_SQL),
    ("parse_add", feed.parse_add, ref.ADD_RECORDS_SQL),
    ("parse_modify", feed.parse_modify, ref.MODIFY_RECORDS_SQL),
    ("parse_delete", feed.parse_delete, ref.DELETE_RECORDS_SQL),
    ("parse_imbalance", feed.parse_imbalance, ref.IMBALANCE_RECORD_SQL),
    ("feed_event_time", feed.feed_event_time, ref.EVENT_TIME_SQL),
    ("decode_codes", feed.decode_codes, ref.CODE_PROFILE_SQL),
    ("auction_times", feed.auction_times, ref.AUCTION_TIMES_SQL),
    ("latest_order_state", feed.latest_order_state, ref.LATEST_ORDER_STATE_SQL),
    ("book_depth", feed.book_depth, ref.BOOK_DEPTH_SQL),
    ("symbol_session_summary", feed.symbol_session_summary, ref.SYMBOL_SESSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_sql(spark, medium, name, job, sql):
    assert_same_rows(spark_rows(job(spark, medium)), duck_rows(medium, sql, ["book_lines"]))


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_feed_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(odd, sql, ["book_lines"]))


def test_loaded_rejected_dropped_add_up(spark, medium):
    counts = feed.feed_load_counts(spark, medium).collect()
    for row in counts:
        assert row["loaded"] + row["rejected"] + row["dropped"] == row["lines"]
        assert min(row["loaded"], row["rejected"], row["dropped"]) >= 0
