"""Topic messages: parsing, routing, envelopes, dead letters, templates, grouping, windows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlake.functions import errors as E
from feedlake.functions.json import format_template
from feedlake.operators import evolve as ev
from feedlake.operators import messages as M
from feedlake.plans import messages as jobs
from feedlake.sources import sinks

SCHEMA = "message_id string, publish_time timestamp, attributes map<string,string>, payload binary"
T0 = dt.datetime(2026, 3, 2, 9, 30, 15)


def _messages(spark, payloads, attributes=None):
    rows = [
        (f"m{i}", T0 + dt.timedelta(seconds=i * 40), (attributes or {}).get(i, {"source": "s1"}), p)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up change messages for the tests, including broken ones on purpose.
PAYLOADS = [
    b'{"_metadata_schema": "oms", "_metadata_table": "orders", "ID": 7, "qty": "12", "n": null}',
    b'{bad',
    b'[{"a": 1}]',
    b'',
    None,
    b'{"_metadata_schema": "oms", "_metadata_table": "ord\xffers"}',
    b'  {"_metadata_schema": "risk", "_metadata_table": "Orders", "x": {"y": [1, 2]}}  ',
    b'{"_metadata_schema": "oms", "_metadata_table": null, "ID": 1}',
    b'{"_metadata_schema": "oms", "_metadata_table": "$os"}',
]


def test_parse_keeps_failures_with_reasons(spark):
    parsed = M.parse_messages(_messages(spark, PAYLOADS)).orderBy("message_id").collect()
    ok = [r["ok"] for r in parsed]
    assert ok == [True, False, False, False, False, True, True, True, True]
    assert parsed[0]["fields"] == {"_metadata_schema": "oms", "_metadata_table": "orders", "ID": "7",
                                   "qty": "12", "n": None}
    assert parsed[6]["fields"]["x"] == '{"y":[1,2]}'
    assert all(r["error_message"] for r in parsed if not r["ok"])
    assert parsed[4]["original"] is None
    assert "�" in parsed[5]["original"]


def test_routing_rejects_missing_and_unsafe_names(spark):
    routed = M.route_messages(M.parse_messages(_messages(spark, PAYLOADS)))
    good = {r["message_id"]: (r["dataset"], r["table_name"]) for r in M.routed_rows(routed).collect()}
    assert good == {"m0": ("oms", "orders"), "m6": ("risk", "Orders")}
    failed = M.failed_messages(routed)
    assert failed.count() + len(good) == len(PAYLOADS)
    fields = M.routed_rows(routed).where("message_id = 'm0'").first()["fields"]
    assert "_metadata_schema" not in fields and "_metadata_table" not in fields


def test_constant_dataset_still_removes_both_names(spark):
    routed = M.route_messages(M.parse_messages(_messages(spark, PAYLOADS[:1])), dataset="fixed")
    row = M.routed_rows(routed).first()
    assert (row["dataset"], row["table_name"]) == ("fixed", "orders")
    assert set(row["fields"]) == {"ID", "qty", "n"}


def test_dead_letters_keep_payload_text_and_bytes(spark):
    failed = M.failed_messages(M.route_messages(M.parse_messages(
        _messages(spark, PAYLOADS, {1: None, 2: {"b": "2", "a": "1"}}))))
    rows = {r["payloadString"]: r for r in M.message_dead_letters(failed, "failure").collect()}
    assert rows["{bad"]["payloadBytes"] == b"{bad"
    assert rows["{bad"]["attributes"] == []
    assert [tuple(a) for a in rows['[{"a": 1}]']["attributes"]] == [("a", "1"), ("b", "2")]
    assert all(r["errorMessage"] for r in rows.values())


def test_dead_letter_batches_replay_without_doubling(spark, scratch):
    msgs = _messages(spark, PAYLOADS)
    table = "dl_replay_test"
    jobs.write_message_dead_letters(spark, msgs, table, scratch, batch_id=3)
    first = spark.table(table).count()
    jobs.write_message_dead_letters(spark, msgs, table, scratch, batch_id=3)
    assert spark.table(table).count() == first
    jobs.write_message_dead_letters(spark, msgs, table, scratch, batch_id=4)
    assert spark.table(table).count() == 2 * first


def test_template_fills_only_string_fields(spark):
    df = spark.createDataFrame([('{"a": "x", "b": 1, "c": null, "d": {"e": "f"}}',), ("{}",)], "t string")
    out = [r[0] for r in df.select(format_template("{a}.{b}_{c}{d}{zz}-{a}", F.col("t"))).collect()]
    assert out == ["x.{b}_{c}{d}{zz}-x", "{a}.{b}_{c}{d}{zz}-{a}"]


def test_envelopes_record_first_failing_step(spark):
    out = {r["message_id"]: r for r in M.failsafe_chain(_messages(spark, PAYLOADS)).collect()}
    assert out["m1"]["failed_step"] == 1 and out["m1"]["payload"] == "{bad"
    assert out["m0"]["failed_step"] is None and out["m0"]["error_message"] is None
    assert json.loads(out["m0"]["payload"])["_metadata_table"] == "ORDERS"
    assert json.loads(out["m0"]["payload"])["ID"] == 7
    assert out["m7"]["failed_step"] == 3
    assert out["m6"]["failed_step"] is None
    assert out["m6"]["original"].strip().startswith('{"_metadata_schema": "risk"')


def test_error_json_round_trips(spark):
    df = spark.createDataFrame([("boom", "payload \"x\""), ("boom", None)], "m string, d string")
    back = df.select(E.parse_error_json(E.error_json(F.col("m"), F.col("d"))).alias("e")).collect()
    assert [(r["e"]["message"], r["e"]["stacktrace"], r["e"]["data"]) for r in back] == [
        ("boom", None, 'payload "x"'), ("boom", None, None)]
    text = df.select(E.error_json(F.col("m"), F.col("d"))).first()[0]
    assert json.loads(text) == {"message": "boom", "stacktrace": None, "data": 'payload "x"'}


def test_combine_lines_groups_and_empty_input(spark):
    df = spark.createDataFrame([("g", "2", '{"b":2}'), ("g", "1", '{"a":1}'), ("h", "3", "{}")],
                               "k string, id string, t string")
    out = {r["k"]: (r["combined"], r["n"]) for r in M.combine_lines(df, "t", [F.col("k")], ["id"]).collect()}
    assert out == {"g": ('{"a":1},{"b":2}', 2), "h": ("{}", 1)}
    assert M.combine_lines(df.where("false"), "t", [F.col("k")], ["id"]).count() == 0


@pytest.mark.parametrize("shards", [1, 3])
def test_windowed_files_per_window_and_shard(spark, scratch, shards):
    rows = [(f"line{i}", T0 + dt.timedelta(seconds=7 * i), f"m{i}") for i in range(40)]
    df = spark.createDataFrame(rows, "text string, ts timestamp, id string")
    out = f"{scratch}/w"
    manifest = sinks.write_windowed_text(df, "ts", out, shards=shards, prefix="changes-", suffix=".json",
                                         key_cols=["id"])
    back = jobs.read_windowed_files(spark, out, "1 minute").orderBy("window_start").collect()
    assert sum(r["lines"] for r in back) == 40
    assert all(r["files"] <= shards for r in back)
    assert manifest.count() == sum(r["files"] for r in back)
    names = spark.read.text(out).select(F.col("_metadata.file_name")).distinct().collect()
    assert all(n[0].startswith("changes-") and n[0].endswith(".json") for n in names)


def test_schema_document_and_conversion(spark):
    schema, required = ev.parse_schema_document(jobs.FILLS_SCHEMA_DOCUMENT)
    assert required == ["ID"] and schema["fill_qty"].dataType.simpleString() == "bigint"
    rows = spark.createDataFrame(
        [({"ID": "1", "fill_qty": "4650", "fill_price": "2.5", "_metadata_deleted": "true",
           "_metadata_timestamp": "2026-03-02T10:00:00.5Z"},),
         ({"fill_qty": "1"},), ({"ID": "2", "fill_qty": "4.5"},)],
        "fields map<string,string>")
    out = ev.convert_fields(rows, schema, required=required).collect()
    assert out[0]["convert_error"] is None and out[0]["fill_qty"] == 4650 and out[0]["_metadata_deleted"] is True
    assert out[1]["convert_error"] and out[2]["convert_error"]


def test_new_columns_are_hinted_and_ordered(spark):
    rows = spark.createDataFrame([({"ID": "1", "n": "5", "_metadata_deleted": "false"},)], "fields map<string,string>")
    out = [tuple(r) for r in ev.new_columns(rows, ["ID"], ev.CDC_HINTS).orderBy("position").collect()]
    assert out == [("_metadata_deleted", "boolean", 2), ("n", "string", 3)]


def test_json_jobs_on_odd_rows(spark, odd):
    total = spark.read.parquet(f"{odd}/inbound_messages.parquet").count()
    assert jobs.json_to_rows_failsafe(spark, odd).count() == total
    routed = jobs.extract_destination(spark, odd).count()
    dead = jobs.messages_to_dead_letter_table(spark, odd).count()
    assert routed + dead == total
