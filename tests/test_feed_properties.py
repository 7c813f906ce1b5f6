"""Generated feed lines: the Spark parser and the DuckDB statement of the rules agree,
and loaded, rejected and dropped lines always add up to the input."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedlake.operators import feed as ops
from feedlake.plans import feed_sql as ref
from tests.helpers import assert_same_rows, duck_rows, spark_rows

FIRST = st.sampled_from(["A", "M", "D", "I", "V", "AX", " A", "a", "X", '"A"', "Mx", ""])
VALUE = st.one_of(
    st.integers(-5, 5000).map(str),
    st.integers(2**31 - 3, 2**31 + 3).map(str),
    st.decimals(min_value=-1000, max_value=100000, places=3, allow_nan=False).map(str),
    st.sampled_from(["", " 5", "5 ", "+7", "-0", "x", "1e3", ".5", "5.", "930", "1600", "30", "2460", "0059",
                     "N", "P", "B", "S", "L", "O", "AARCA", "A+MPID", "ABC"]),
)
LINE = st.builds(lambda first, rest: ",".join([first, *rest]), FIRST, st.lists(VALUE, min_size=0, max_size=15))


def _write(lines: list[str], folder: str) -> None:
    table = pa.table({
        "source_file": ["book/20260302/chan000.csv"] * len(lines),
        "line_no": list(range(1, len(lines) + 1)),
        "line": lines,
    })
    pq.write_table(table, os.path.join(folder, "book_lines.parquet"))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=50, max_size=200))
def test_generated_lines_match_sql_statement(spark, lines):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(lines, folder)
    df = spark.read.parquet(os.path.join(folder, "book_lines.parquet"))
    tagged = ops.tag_feed_lines(df)
    assert_same_rows(spark_rows(ops.loaded_rows(tagged)), duck_rows(folder, ref.PARSED_FEED_SQL, ["book_lines"]))
    assert_same_rows(spark_rows(ops.rejected_lines(tagged)), duck_rows(folder, ref.FEED_REJECTS_SQL, ["book_lines"]))
    counts = ops.load_counts(tagged).collect()
    assert sum(r["lines"] for r in counts) == len(lines)
    assert all(r["loaded"] + r["rejected"] + r["dropped"] == r["lines"] for r in counts)
