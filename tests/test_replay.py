"""Replay of dead letters: what loads, what stays, and a stop between the two tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlake.operators import feed as ops
from feedlake.plans import feed, replay
from feedlake.session import unique_name
from feedlake.sources import sinks
from tests.helpers import assert_same_rows, spark_rows


def trimmed(line: str) -> str:
    return ",".join(field.strip(" ") for field in line.split(","))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_after_a_stop(spark, request, scratch, monkeypatch, which):
    folder = request.getfixturevalue(which)
    table, letters = unique_name("book_t"), unique_name("letters_t")
    replay.publish_load(feed.book_lines(spark, folder), table, letters, scratch)
    before, rejected = spark.table(table).count(), spark.table(letters).collect()
    assert before == feed.parse_feed(spark, folder).count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "point_table", stop)  # the rows are loaded, the dead letters not yet replaced
        with pytest.raises(RuntimeError):
            replay.replay_dead_letters(spark, table, letters, scratch, replay.trim_fields)
    assert spark.table(letters).count() == len(rejected)

    done = replay.replay_dead_letters(spark, table, letters, scratch, replay.trim_fields).collect()
    loaded = [r for r in done if r.loaded]
    assert loaded and len(done) == len(rejected)
    assert all(r.repaired == trimmed(r.line) for r in done)
    assert spark.table(table).count() == before + len(loaded)
    left = spark.table(letters)
    assert sorted(left.collect()) == sorted(r for r in rejected if (r.source_file, r.line_no) not in {(x.source_file, x.line_no) for x in loaded})

    lines = spark.createDataFrame([(r.source_file, r.repaired) for r in loaded], "source_file string, line string")
    added = spark.table(table).where(F.col(sinks.BATCH_COLUMN) != "load").select(*ops.FEED_COLUMNS)
    assert_same_rows(spark_rows(added), spark_rows(ops.parse_feed(lines)))
    again = replay.replay_dead_letters(spark, table, letters, scratch, replay.trim_fields)
    assert again.where("loaded").count() == 0 and spark.table(table).count() == before + len(loaded)
