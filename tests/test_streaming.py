"""Streams: results equal the batch jobs, also across a stop and restart from the
checkpoint, and a replayed micro-batch does not duplicate rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from feedlake.operators import feed as feed_ops
from feedlake.operators import messages as M
from feedlake.sources import sinks
from feedlake.streaming import feed as stream_feed
from feedlake.streaming import messages as stream_messages
from feedlake.streaming import run_available, table_stream
from tests.helpers import spark_rows


def _split_table(folder: str, name: str, out: str, parts: int) -> list[str]:
    """Write the table's rows as ``parts`` Parquet files named ``<name>-NN.parquet`` (not yet visible)."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = f"{out}/{name}-{i:02d}.parquet.pending"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _publish(path: str) -> None:
    os.rename(path, path[: -len(".pending")])


def test_feed_stream_restart_equals_batch(spark, small, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    pending = _split_table(small, "book_lines", inbox, 4)
    root, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    table, dead = "stream_book_t", "stream_book_rejects_t"
    for path in pending[:2]:
        _publish(path)
    lines = table_stream(spark, inbox, "book_lines", stream_feed.BOOK_LINES_SCHEMA, files_per_batch=1)
    run_available(stream_feed.start_feed_stream(lines, table, dead, root, checkpoint))
    partial = sinks.read_batches(spark, table).count()
    for path in pending[2:]:
        _publish(path)
    lines = table_stream(spark, inbox, "book_lines", stream_feed.BOOK_LINES_SCHEMA, files_per_batch=1)
    run_available(stream_feed.start_feed_stream(lines, table, dead, root, checkpoint))

    batch = spark.read.parquet(f"{small}/book_lines.parquet")
    expected = feed_ops.parse_feed(batch)
    got = sinks.read_batches(spark, table).select(*feed_ops.FEED_COLUMNS)
    assert 0 < partial < got.count()
    assert spark_rows(got) == spark_rows(expected)
    rejects = sinks.read_batches(spark, dead)
    assert spark_rows(rejects) == spark_rows(feed_ops.rejected_lines(feed_ops.tag_feed_lines(batch)))


def test_replayed_batch_is_written_once(spark, small, scratch):
    lines = spark.read.parquet(f"{small}/book_lines.parquet")
    write = stream_feed.feed_batch_writer("replay_book_t", "replay_book_rejects_t", scratch)
    write(lines, 7)
    once = sinks.read_batches(spark, "replay_book_t").count()
    write(lines, 7)
    assert sinks.read_batches(spark, "replay_book_t").count() == once == feed_ops.parse_feed(lines).count()


def test_batches_are_not_held_in_memory(spark, small, scratch, monkeypatch):
    lines = spark.read.parquet(f"{small}/book_lines.parquet")
    held = []
    monkeypatch.setattr(type(lines), "persist", lambda self, *_: held.append(self) or self)
    stream_feed.feed_batch_writer("unheld_book_t", "unheld_book_rejects_t", scratch)(lines, 0)
    assert not held


def test_replayed_staging_batch_is_written_once(spark, small, scratch):
    from feedlake.plans import messages as message_jobs

    msgs = spark.read.parquet(f"{small}/inbound_messages.parquet")
    first = message_jobs.stage_routed(spark, msgs, scratch, "replay_stg__", "replay_stg__dead", batch_id=5)
    counts = {k: spark.table(t).count() for k, t in first.items()}
    again = message_jobs.stage_routed(spark, msgs, scratch, "replay_stg__", "replay_stg__dead", batch_id=5)
    assert {k: spark.table(t).count() for k, t in again.items()} == counts
    routed = M.routed_rows(M.route_messages(M.parse_messages(msgs))).count()
    assert sum(counts.values()) == routed


def test_dead_letter_stream_exactly_once_across_restart(spark, small, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    pending = _split_table(small, "book_lines", inbox, 3)
    sink, checkpoint = f"{scratch}/sink", f"{scratch}/checkpoint"
    _publish(pending[0])
    lines = table_stream(spark, inbox, "book_lines", stream_feed.BOOK_LINES_SCHEMA, files_per_batch=1)
    run_available(stream_feed.start_dead_letter_stream(lines, sink, checkpoint))
    for path in pending[1:]:
        _publish(path)
    lines = table_stream(spark, inbox, "book_lines", stream_feed.BOOK_LINES_SCHEMA, files_per_batch=1)
    run_available(stream_feed.start_dead_letter_stream(lines, sink, checkpoint))
    got = spark.read.parquet(sink)
    expected = feed_ops.rejected_lines(feed_ops.tag_feed_lines(spark.read.parquet(f"{small}/book_lines.parquet")))
    assert sorted(bytes(r["payload"]) for r in got.collect()) == sorted(
        r["line"].encode("utf-8") for r in expected.collect())
    assert all(set(r["attributes"]) == {"timestamp", "errorMessage"} for r in got.collect())


def test_message_stream_matches_batch(spark, small, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    for path in _split_table(small, "inbound_messages", inbox, 2):
        _publish(path)
    rows, dead = "stream_routed_t", "stream_message_dead_t"
    stream = stream_messages.message_stream(spark, inbox, files_per_batch=1)
    query = (stream.writeStream.foreachBatch(stream_messages.parse_batch_writer(rows, dead, scratch))
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    run_available(query)
    batch = M.route_messages(M.parse_messages(spark.read.parquet(f"{small}/inbound_messages.parquet")))
    assert spark_rows(sinks.read_batches(spark, rows)) == spark_rows(M.routed_rows(batch))
    assert sinks.read_batches(spark, dead).count() == M.failed_messages(batch).count()


def _change(day: int, **fields) -> tuple:
    """A made-up change message of day ``day`` in March 2026."""
    text = f"2026-03-{day:02d}T10:00:00Z"
    body = {"_metadata_schema": "oms", "_metadata_timestamp": text, "_metadata_deleted": False} | fields
    return f"{day}-{fields}", dt.datetime.fromisoformat(text), None, json.dumps(body).encode()


def test_cdc_stream_merges_every_replica_across_a_restart(spark, scratch):
    first = [_change(2, _metadata_table="orders", ID=1, qty=5), _change(2, _metadata_table="orders", ID=2, qty=6),
             _change(2, _metadata_table="fills", ID=1, px="a")]
    second = [_change(3, _metadata_table="orders", ID=1, qty=7), _change(3, _metadata_table="orders", ID=2, _metadata_deleted=True),
              _change(3, _metadata_table="fills", ID=2, px="b"), _change(3, _metadata_table="fills", ID=1, _metadata_deleted=True)]
    # Older than the delete of order 2, so it must not bring the order back.
    third = [_change(2, _metadata_table="orders", ID=2, qty=8)]
    schema = "message_id string, publish_time timestamp, attributes map<string,string>, payload binary"
    empty = spark.createDataFrame([], "ID long, _metadata_timestamp timestamp, _metadata_deleted boolean")
    sinks.replace_table(stream_messages.replica_rows(empty, "oms", "orders"), "replicas_t", scratch)
    writer = stream_messages.cdc_merge_writer("replicas_t", "changes_t", scratch, "cdc_stg_t__", "cdc_dead_t", days=3)
    for part, rows in enumerate([first, second, third]):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/inbox/inbound_messages-{part}.parquet")
        stream = stream_messages.message_stream(spark, f"{scratch}/inbox")
        run_available(stream_messages.start_cdc_merge(stream, writer, f"{scratch}/checkpoint"))
    got = {(r["table_name"], r["ID"]): (r["fields"].get("qty"), r["fields"].get("px"))
           for r in stream_messages.read_replicas(spark, "replicas_t").collect()}
    assert got == {("orders", "1"): ("7", None), ("fills", "2"): (None, "b")}


def test_cdc_stream_merges_a_backlog_whole(spark, scratch):
    rows = [_change(day, _metadata_table="orders", ID=day) for day in (2, 9, 20)]
    undated = _change(3, _metadata_table="fills", ID=3)
    rows.append((undated[0], None, *undated[2:]))
    schema = "message_id string, publish_time timestamp, attributes map<string,string>, payload binary"
    empty = spark.createDataFrame([], "ID long, _metadata_timestamp timestamp, _metadata_deleted boolean")
    sinks.replace_table(stream_messages.replica_rows(empty, "oms", "orders"), "backlog_t", scratch)
    write = stream_messages.cdc_merge_writer("backlog_t", "backlog_changes_t", scratch, "backlog_stg_t__", "backlog_dead_t", days=3)
    write(spark.createDataFrame(rows, schema), 0)
    got = {(r["table_name"], r["ID"]) for r in stream_messages.read_replicas(spark, "backlog_t").collect()}
    assert got == {("orders", "2"), ("orders", "9"), ("orders", "20"), ("fills", "3")}


def test_streaming_replicas_of_the_given_tables(spark, small):
    replicas = stream_messages.cdc_stream_merge(spark, small)
    assert replicas.select("table_name").distinct().count() > 1
    keyed = replicas.where("ID IS NOT NULL")
    assert keyed.count() == keyed.select("dataset", "table_name", "ID").distinct().count()
