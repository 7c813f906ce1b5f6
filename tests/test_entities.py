"""Entities: parsing exports, keys, duplicates, shapes, row conversion, store writes."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlake.functions import entities as EF
from feedlake.operators import entities as ops
from feedlake.plans import entities as jobs

# Made-up exported entities: two keys that differ only by project, and one nested entity.
EXPORTS = [
    '{"key":{"partitionId":{"projectId":"p1","namespaceId":"n"},"path":[{"kind":"K","name":"a"}]},'
    '"properties":{"x":{"integerValue":"1"}}}',
    '{"key":{"partitionId":{"projectId":"p2","namespaceId":"n"},"path":[{"kind":"K","name":"a"}]},'
    '"properties":{"x":{"integerValue":"2"}}}',
    '{"key":{"partitionId":{"projectId":"p1","namespaceId":"n"},"path":[{"kind":"K","id":"7"}]},'
    '"properties":{"t":{"arrayValue":{"values":[{"stringValue":"u"},{"stringValue":"v"},{"doubleValue":1.5}]}},'
    '"e":{"entityValue":{"properties":{"ok":{"booleanValue":true}}}}}}',
    '{"properties":{"p":{"nullValue":null}}}',
    '{"key":{"partitionId":{"projectId":"p1"},"path":[{"kind":"K","id":"9223372036854775807"}]}}',
    '{"key":{"partitionId":{"projectId":"p1"},"path":[{"kind":"K","id":"1"}]}',
    "",
]


def _lines(spark):
    return spark.createDataFrame([("f-00.json", i + 1, t) for i, t in enumerate(EXPORTS)],
                                 "source_file string, line_no bigint, entity_json string")


def test_parse_blanks_project_and_reads_quoted_ids(spark):
    rows = {r["line_no"]: r for r in ops.parse_entities(_lines(spark)).collect()}
    assert rows[1]["project"] == "" and rows[1]["namespace"] == "n"
    assert rows[3]["path"][0]["id"] == 7 and rows[3]["path"][0]["name"] is None
    assert rows[4]["ok"] and not rows[4]["keyed"] and rows[4]["path"] is None
    assert rows[5]["ok"] and rows[5]["path"][0]["id"] == 9223372036854775807
    assert not rows[6]["ok"] and rows[6]["properties"] is None
    assert not rows[7]["ok"]
    keys = {r["line_no"]: r for r in ops.parse_entities(_lines(spark), blank_project=False).collect()}
    assert keys[2]["project"] == "p2"


def test_duplicate_keys_reject_every_copy(spark):
    parsed = ops.parse_entities(_lines(spark))
    accepted, errors = ops.accepted_entities(parsed, ["line_no"])
    assert sorted(r["line_no"] for r in errors.collect()) == [1, 2, 4, 6, 7]
    assert {tuple(r["path"][0]) for r in accepted.collect()} == {("K", 7, None), ("K", 9223372036854775807, None)}
    reasons = {r["line_no"]: r["error"] for r in errors.collect()}
    assert reasons[1] == ops.DUPLICATE_ERROR and reasons[4] == ops.KEYLESS_ERROR


def test_shapes_are_canonical(spark):
    ok = ops.parse_entities(_lines(spark)).where("ok")
    shapes = dict(ok.select("line_no", EF.entity_shape(F.col("properties"))).collect())
    assert shapes[1] == '{"x":"INTEGER_VALUE"}'
    assert shapes[3] == '{"e":{"ok":"BOOLEAN_VALUE"},"t":["DOUBLE_VALUE","STRING_VALUE"]}'
    assert shapes[5] == "{}"
    census = {r["shape"]: r["count"] for r in ops.shape_census(ok).collect()}
    assert census['{"x":"INTEGER_VALUE"}'] == 2 and sum(census.values()) == ok.count()


def test_shape_of_mixed_array_orders_groups():
    shape = EF.shape_of_properties({"a": {"arrayValue": {"values": [
        {"arrayValue": {"values": [{"integerValue": "1"}]}},
        {"stringValue": "s"},
        {"entityValue": {"properties": {"z": {"nullValue": None}}}},
        {"booleanValue": True},
        {"stringValue": "t"},
    ]}}, "B": {"arrayValue": {}}})
    assert shape == '{"B":[],"a":[{"z":"NULL_VALUE"},"BOOLEAN_VALUE","STRING_VALUE",["INTEGER_VALUE"]]}'


def test_json_round_trip_of_store(spark):
    parsed = ops.parse_entities(_lines(spark))
    accepted, _ = ops.accepted_entities(parsed, ["line_no"])
    store = accepted.withColumn("project", F.lit("desk-prod"))
    lines = ops.entities_as_json(store)
    back = ops.parse_entities(lines, blank_project=False).collect()
    assert all(r["ok"] and r["project"] == "desk-prod" for r in back)
    original = {json.dumps(r["path"], default=list): r["properties"] for r in store.collect()}
    for r in back:
        props = {k: json.loads(v) for k, v in r["properties"].items()}
        want = {k: json.loads(v) for k, v in original[json.dumps(r["path"], default=list)].items()}
        assert props == want


def test_key_and_property_rules(spark):
    rows = spark.createDataFrame(
        [(1, None, "x" * 1501, b"\x00", dt.datetime(2026, 3, 2, 1, 2, 3, 179575), dt.date(2026, 3, 2)),
         (2, "é" * 750, "ok", None, None, None),
         (3, "é" * 751, None, None, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), None)],
        "id bigint, k string, s string, b binary, t timestamp, d date")
    errors = dict(rows.select("id", EF.key_error(F.col("k"), "k", rows.schema["k"].dataType)).collect())
    assert errors[1] == "Column [k] with NULL value cannot be set as Entity name."
    assert errors[2] is None
    assert errors[3] == "Column [k] exceeding 1500 bytes cannot be set as Entity name."
    values = {(r["id"], r["column_name"]): r for r in ops.property_values(rows, ["id"], skip=["k"]).collect()}
    assert values[(1, "s")]["exclude_from_indexes"] is True
    assert values[(1, "b")]["error"] == "Column [b] of type [BYTES] not supported."
    assert values[(2, "b")]["value_type"] == "NULL_VALUE" and values[(2, "b")]["error"] is None
    assert values[(1, "t")]["value"] == "2026-03-02T01:02:03.179Z"
    assert values[(3, "t")]["value"] == "1970-01-01T00:00:00.000Z"
    assert values[(1, "d")]["value_type"] == "STRING_VALUE" and values[(1, "d")]["value"] == "2026-03-02"


def test_rows_to_entities_first_failing_column_wins(spark):
    rows = spark.createDataFrame(
        [(1, "AAA", None, {"venue": "x"}), (2, None, b"\x01", None), (3, "B" * 2000, None, None)],
        "id bigint, ticker string, logo binary, listing struct<venue:string>")
    out = {r["id"]: r for r in ops.rows_to_entities(rows, "ticker", "Instrument", "equities").collect()}
    assert out[1]["cause"] == "Column [listing] of type [RECORD] not supported."
    assert out[2]["cause"] == "Column [ticker] with NULL value cannot be set as Entity name."
    assert out[3]["cause"] == "Column [ticker] exceeding 1500 bytes cannot be set as Entity name."
    ok = ops.rows_to_entities(rows.where("id = 1").drop("listing"), "ticker", "Instrument")
    row = ok.first()
    assert row["key_name"] == "AAA" and row["property_names"] == ["id", "logo"]
    assert row["exclude_from_indexes"] == []


def test_store_jobs_are_consistent(spark, medium):
    stored = jobs.import_entities(spark, medium)
    keys = stored.select("namespace", "path")
    assert keys.count() == keys.distinct().count()
    parsed = jobs.parsed_exports(spark, medium)
    accepted, errors = jobs.import_batch(parsed)
    assert stored.count() + errors.count() == parsed.count()
    deleted = jobs.delete_entities(spark, medium)
    assert deleted.count() <= stored.count()
    exported = jobs.export_entities(spark, medium).collect()
    assert all(r["kind"] == "Instrument" for r in exported)


def test_instrument_store_has_unique_names(spark, odd):
    out = jobs.instruments_to_entities(spark, odd)
    assert out.count() == out.select("key_name").distinct().count()
