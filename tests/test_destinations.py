"""Messages written to their own tables: no message is lost, and odd names stay apart."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlake.functions.convert import from_text
from feedlake.functions.entities import plain_decimal
from feedlake.plans import messages as jobs
from feedlake.sources import destinations

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def _write(spark, folder: str, bodies: list[tuple[int, str, str, dict]]) -> None:
    """Made-up messages ``(day offset, dataset, table, fields)`` as the table of a folder."""
    rows = [(f"m{i:02d}", T0 + dt.timedelta(days=day), None,
             json.dumps({"_metadata_schema": ds, "_metadata_table": tb} | fields).encode())
            for i, (day, ds, tb, fields) in enumerate(bodies)]
    spark.createDataFrame(rows, "message_id string, publish_time timestamp, attributes map<string,string>, payload binary") \
        .write.parquet(f"{folder}/inbound_messages.parquet")


def test_staging_loses_no_message(spark, scratch):
    _write(spark, scratch, [
        (0, "oms", "bare", {}), (0, "oms", "t", {"note": "a"}), (0, "oms", "t", {"Note": "b"}), (0, "oms", "T", {"x": 1}),
        (0, "007", "5", {"batch_id": "c"}), (0, "oms", "t", {"_metadata_deleted": "perhaps"}), (0, "o$", "t", {}),
    ])
    staged = {(r["dataset"], r["table_name"]): (r["rows"], r["columns"]) for r in jobs.stage_changes_routed(spark, scratch).collect()}
    assert staged == {("oms", "bare"): (1, []), ("oms", "t"): (2, ["Note", "note"]), ("oms", "T"): (1, ["x"]),
                      ("007", "5"): (1, ["batch_id"])}
    routed = {(r["dataset"], r["table_name"]): r["rows"] for r in jobs.write_routed_tables(spark, scratch).collect()}
    assert routed == {("oms", "bare"): 1, ("oms", "t"): 3, ("oms", "T"): 1, ("007", "5"): 1}


def test_later_batches_add_columns(spark, scratch):
    rows = "dataset string, table_name string, fields map<string,string>"
    for batch, fields in enumerate([{"a": "1"}, {"b": "2"}, {"b": "2"}]):
        tables = destinations.write_tables(spark.createDataFrame([("d", "t", fields)], rows), scratch, "evolve_t__",
                                           batch_id=min(batch, 1))
    back = destinations.read_tables(spark, tables, {"a": "string"}, scratch)
    assert sorted((r["a"] or "", r["fields"].get("b")) for r in back.collect()) == [("", "2"), ("1", None)]


def test_replicas_follow_the_daily_merges(spark, scratch):
    def at(day: int, **fields) -> dict:
        return {"_metadata_timestamp": f"2026-03-{day:02d}T00:00:00Z", "_metadata_deleted": False} | fields

    _write(spark, scratch, [
        (0, "oms", "a", at(2, ID=1, v="old", w="x")), (1, "oms", "a", at(3, ID=1, v="new")),
        (0, "oms", "a", at(2, ID=2)), (1, "oms", "a", at(3, ID=2, _metadata_deleted=True)),
        (0, "oms", "b", at(2, v="no id")), (0, "oms", "b", at(2, ID=1)), (1, "oms", "b", {"_metadata_timestamp": "2026-03-02"}),
        (2, "oms", "b", at(4, ID=3)),
    ])
    got = sorted((r["table_name"], r["ID"] or "", r["fields"].get("v") or "") for r in jobs.replicate_all_tables(spark, scratch).collect())
    # Table b is merged on the first and third day; the row without ID is inserted each time.
    assert got == [("a", "1", "new"), ("b", "", "no id"), ("b", "", "no id"), ("b", "1", ""), ("b", "3", "")]


def test_fields_that_differ_only_in_case(spark, scratch):
    _write(spark, scratch, [(0, "oms", "orders", {"ID": 1, "venue": "a"}), (1, "oms", "orders", {"ID": 2, "venue": "b", "Venue": "c"})])
    spark.createDataFrame([(7, None)], "ID long, note string").write.parquet(f"{scratch}/order_replica.parquet")
    loaded = jobs.load_evolving_table(spark, scratch)
    assert loaded.columns == ["ID", "note", "Venue", "venue"]
    assert sorted(tuple(r) for r in loaded.collect()) == [(1, None, None, "a"), (2, None, "c", "b")]


def test_replicas_keep_fields_that_differ_only_in_case(spark, scratch):
    same = {"_metadata_deleted": False, "_metadata_timestamp": "2026-03-02T00:00:00Z"}
    _write(spark, scratch, [(0, "oms", "t", {"ID": 1, "note": "a", "Note": "b"} | same), (1, "oms", "u", {"ID": 1, "NOTE": "c"} | same)])
    got = {r["table_name"]: r["fields"] for r in jobs.replicate_all_tables(spark, scratch).collect()}
    assert got == {"t": {"note": "a", "Note": "b"}, "u": {"NOTE": "c"}}


def test_times_need_a_zone_and_decimals_no_exponent(spark):
    times = ["2026-03-02", "2026-03-02T10:00:00", "2026-03-02T10:00:00Z", "2026-03-02T10:00:00.5+01:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert [r[0] is not None for r in df.select(from_text(F.col("t"), "timestamp")).collect()] == [False, False, True, True]
    numbers = {0.0001: "0.0001", -1.25e-5: "-0.0000125", 0.01: "0.01", 1e7: "10000000.0", 123456789.5: "123456789.5", -2.5e9: "-2500000000.0"}
    df = spark.createDataFrame([(n,) for n in numbers], "n double")
    assert [r[0] for r in df.select(plain_decimal(F.col("n"))).collect()] == list(numbers.values())
