"""The last and the largest imbalance of each auction, on made-up feed lines."""

from __future__ import annotations

from feedlake.operators import feed

FILE = "book/20260302/chan000.csv"


def _line(seq: int, seconds: int, total: int, market: int = 1, kind: str = "O") -> str:
    return f"I,{seq},ABC,10.5,100,{total},{seconds},0,{market},{kind},930,P,L"


def test_last_and_largest_imbalance(spark):
    lines = [_line(1, 10, -500), _line(2, 20, 500), _line(3, 30, 40, 7), _line(4, 30, 20, 8), _line(5, 5, 9, kind="C")]
    rows = [(FILE, i, line) for i, line in enumerate(lines)]
    rows.append(rows[0])  # read twice
    rows.append((FILE, 9, lines[0]))  # sent again
    tagged = feed.tag_feed_lines(spark.createDataFrame(rows, "source_file string, line_no long, line string"))
    got = {r["auction_type"]: (r["last_event_time"].second, r["price"], r["total_imbalance"], r["market_imbalance"],
                               r["peak_imbalance"], r["updates"]) for r in feed.auction_imbalances(tagged).collect()}
    assert got == {"O": (30, 10.5, 20.0, 8.0, -500.0, 5), "C": (5, 10.5, 9.0, 1.0, 9.0, 1)}
