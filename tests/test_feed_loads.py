"""Feed parsing rules on a hand-written feed, and the load jobs' table semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlake.operators import feed as ops
from feedlake.plans import feed as jobs
from tests.helpers import plan_text

# A hand-written feed: nine loadable lines, a system event, an unknown type, then rejects.
GOLDEN = """A,1,1001,P,B,100,ABC,25.10,34200,5,L,AARCA
A,2,1002,N,S,300,XYZ,101.2345,34200,17,E,A+MPID
A,3,1003,Z,X,50,ABC,25.15,34201,0,Q,AWXYZ
M,4,1001,200,25.12,34260,250,ABC,P,L,AARCA,B
D,5,1002,34320,999,XYZ,B,B,AARCA,S
I,6,ABC,25.11,5000,-1200,34140,0,300,O,930,P,L
I,7,XYZ,101.5,800,400,57540,10,0,C,1600,P,O
I,8,XYZ,101.5,0,0,1800,0,0,H,30,P,E
A,9,1004,P,B,1,BIG,123456.789,34400,0,L,AARCA,
V,10,11,34500,7,S,L,ABC
X,11,ignored

A,20,1
A,21,1,P,B,100,ABC,1.0,1,0,L,
A,22,1,P,B, 5,ABC,1.0,1,0,L,AARCA
A,23,1,P,B,3000000000,ABC,1.0,1,0,L,AARCA
D,24,1,noon,0,ABC,P,L,AARCA,B
I,25,ABC,1.0,1,0,1,0,0,O,2460,P,L
A,x,1,P,B,1,ABC,1.0,1,0,L,AARCA
 A,26,1,P,B,1,ABC,1.0,1,0,L,AARCA
AX,27,1,P,B,1,ABC,1.0,1,0,L,AARCA""".split("\n")

DAY = dt.datetime(2013, 4, 3)


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([("book/20130403/f.csv", i + 1, line) for i, line in enumerate(GOLDEN)],
                                 "source_file string, line_no bigint, line string")


def test_loaded_rows_follow_the_rules(lines):
    rows = {r["sequence_number"]: r for r in ops.parse_feed(lines).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 27]
    assert rows[1]["price"] == 25.1 and rows[1]["exchange_code_descr"] == "NYSE Arca"
    assert rows[1]["quote_id_descr"] == "non-attributed" and rows[2]["quote_id_descr"] == "attributed"
    assert rows[3]["exchange_code_descr"] is None and rows[3]["exchange_code"] == "Z"
    assert rows[5]["shares"] == 0 and rows[5]["price"] == 0.0 and rows[5]["exchange_code_descr"] == "NYSE Arca BB"
    assert rows[6]["auction_time"] == DAY.replace(hour=9, minute=30)
    assert rows[6]["total_imbalance"] == -1200.0 and rows[6]["market_imbalance"] == 300.0
    assert rows[7]["auction_time"] == DAY.replace(hour=16)
    assert rows[8]["auction_time"] == DAY
    assert rows[9]["price"] == 123456.79
    assert rows[27]["message_type"] == "AX" and rows[27]["message_type_descr"] == "Add a new order"
    assert all(r["date"] == DAY and r["event_code"] is None for r in rows.values())
    assert all(r["order_reference_number"] is None for k, r in rows.items() if k in (6, 7, 8))


def test_rejects_and_drops(lines):
    tagged = ops.tag_feed_lines(lines)
    rejects = {r["line_no"]: r["error_message"] for r in ops.rejected_lines(tagged).collect()}
    assert sorted(rejects) == list(range(12, 20))
    assert rejects[12] == "empty line"
    assert "too few fields" in rejects[14]
    assert rejects[15] == "fields do not parse: shares"
    dropped = {r["line_no"] for r in tagged.where(F.col("route").isin("dropped", "V")).collect()}
    assert dropped == {10, 11, 20}


def test_event_time_is_session_date_plus_seconds(lines):
    rows = {r["sequence_number"]: r["event_time"] for r in ops.tag_feed_lines(lines).where("error_message IS NULL")
            .where(F.col("route").isin("A", "M", "D", "I")).collect()}
    assert rows[1] == DAY + dt.timedelta(seconds=34200, milliseconds=5)
    assert rows[5] == DAY + dt.timedelta(seconds=34320, milliseconds=999)


def test_orders_only_matches_trimmed_type(lines):
    rows = ops.parse_feed(lines, layouts=ops.ORDERS_ONLY, trimmed_type=True).collect()
    types = sorted(r["message_type"] for r in rows)
    assert types == [" A", "A", "A", "A", "A", "M"]
    assert {r["message_type_descr"] for r in rows if r["message_type"] == " A"} == {"Add a new order"}


def test_system_events_are_loaded_when_enabled(lines):
    rows = ops.parse_feed(lines, layouts=ops.WITH_SYSTEM_EVENTS).where("message_type = 'V'").collect()
    assert len(rows) == 1
    v = rows[0]
    assert (v["sequence_number"], v["expected_sequence_number"], v["event_code"], v["event_code_descr"]) == (
        10, "11", "S", "Clear book by symbol")
    assert (v["system_code_descr"], v["stock_symbol"], v["shares"], v["price"]) == ("Listed", "ABC", 0, 0.0)


def test_decode_with_lookup_table(spark, lines):
    from feedlake.functions import codes

    lookup = spark.createDataFrame([(k, v) for k, v in codes.EXCHANGES.items()], "code string, description string")
    records = ops.parse_feed(lines)
    joined = codes.decode_with_lookup(records, "exchange_code", lookup, "looked_up")
    assert all(r["looked_up"] == r["exchange_code_descr"] for r in joined.collect())


def test_layout_pattern_covers_minimum_fields():
    import re

    pattern = re.compile(ops.layout_pattern(ops.DELETE))
    assert pattern.match("D,5,1002,34320,999,XYZ,B,B,AARCA,S")
    assert pattern.match("D,5,1002,34320,999,XYZ,B,B,AARCA,S,extra,fields")
    assert not pattern.match("D,5,1002,34320,999,XYZ,B,B,AARCA")
    assert not pattern.match("D,5,1002,noon,999,XYZ,B,B,AARCA,S")


def test_replace_is_repeatable_and_appends_double(spark, lines, scratch):
    first = jobs.load_feed(lines, "book_replace_t", scratch)
    n = first.table.count()
    assert n == 10
    assert first.rejects.count() == 8
    assert jobs.load_feed(lines, "book_replace_t", scratch).table.count() == n
    appended = jobs.load_feed(lines, "book_append_t", scratch, mode="append_per_class")
    assert appended.table.count() == n
    assert jobs.load_feed(lines, "book_append_t", scratch, mode="append_per_class").table.count() == 2 * n


def test_strict_load_fails_and_keeps_previous_table(spark, lines, scratch):
    good = lines.where("line_no <= 9")
    jobs.load_feed(good, "book_strict_t", scratch)
    before = spark.table("book_strict_t").count()
    with pytest.raises(Exception, match="rejected feed line"):
        jobs.load_feed(lines, "book_strict_t", scratch, strict=True)
    assert spark.table("book_strict_t").count() == before


def test_rows_to_json_round_trip(spark, lines):
    records = ops.parse_feed(lines)
    js = ops.records_to_json(records)
    back = spark.read.schema(ops.FEED_SCHEMA).json(js.select("json").rdd.map(lambda r: r[0]))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, records.collect()), key=repr)
    assert all(r["n_fields"] < 24 for r in js.collect())


def test_latest_order_state_against_python(spark, small):
    tagged = jobs.tagged_book(spark, small)
    got = {r["order_reference_number"]: r for r in ops.latest_order_state(tagged).collect()}
    rows = tagged.where(F.col("route").isin("A", "M", "D") & F.col("error_message").isNull()).collect()
    by_ref: dict = {}
    for r in rows:
        by_ref.setdefault(r["order_reference_number"], []).append(r)
    assert set(got) == set(by_ref)
    for ref, group in by_ref.items():
        order = sorted(group, key=lambda r: (r["event_time"], r["sequence_number"], r["source_file"], r["line_no"]))
        last = order[-1]
        sized = [r for r in order if r["route"] in ("A", "M")]
        assert got[ref]["last_message_type"] == last["route"]
        assert got[ref]["messages"] == len(group)
        assert got[ref]["shares"] == (sized[-1]["shares"] if sized else None)


def test_codes_are_counted_without_sorting_the_feed(spark, small):
    plan = plan_text(jobs.decode_codes(spark, small))
    # Steps stand above those that they read from, so the first count is the last one named.
    assert "Sort" not in plan[plan.rindex("HashAggregate"):]
    assert plan.count("HashAggregate") >= 2
