"""User text functions: drop rules, failure routing and fan-out."""

from __future__ import annotations

import pytest

from feedlake.operators import text as ops
from feedlake.plans import text as jobs


def _texts(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, text string")


def test_transform_drops_null_and_empty_results(spark):
    out = ops.transform_text(_texts(spark, ['{"a": "straße"}', "[1]", "plain", None]), "text",
                             jobs.upper_json_objects)
    assert [r["text"] for r in out.collect()] == ['{"A": "STRASSE"}']


def test_transform_without_function_passes_text_but_drops_empty(spark):
    out = ops.transform_text(_texts(spark, ["x", "", None]), "text", None)
    assert [r["text"] for r in out.collect()] == ["x"]


def test_transform_fails_on_non_text_result(spark):
    with pytest.raises(Exception, match="not text"):
        ops.transform_text(_texts(spark, ["x"]), "text", lambda t: 5).collect()


def test_failsafe_keeps_payload_of_failures(spark):
    values = ['{bad json', '{"_metadata_schema": "risk", "x": 1}', "[1]", "ok"]
    out = {r["id"]: r for r in ops.transform_text_failsafe(_texts(spark, values), "text", jobs.checked_upper)
           .collect()}
    assert set(out) == {0, 1, 3}
    assert out[0]["ok"] is False and out[0]["payload"] == "{bad json" and "broken" in out[0]["error_message"]
    assert out[1]["ok"] is False and out[1]["payload"] == values[1]
    assert out[3]["ok"] is True and out[3]["payload"] == "OK" and out[3]["error_message"] is None


def test_flat_map_emits_zero_one_or_many_rows(spark):
    df = _texts(spark, ["A,1,xy,", "123", "a,b,c", "AB9,ok"])
    out = ops.flat_map_text(df, "text", jobs.alphabetic_fields)
    got = sorted((r["id"], r["position"], r["value"]) for r in out.collect())
    assert got == [(0, 0, "A"), (0, 1, "xy"), (2, 0, "a"), (2, 1, "b"), (2, 2, "c"), (3, 0, "ok")]


def test_flat_map_reports_failures(spark):
    def broken(line):
        raise ValueError("cannot read " + line)

    with pytest.raises(Exception, match="text function failed"):
        ops.flat_map_text(_texts(spark, ["x"]), "text", broken).collect()


def test_function_from_file(spark, scratch):
    path = f"{scratch}/user_transforms.py"
    with open(path, "w") as handle:
        handle.write("def shout(t):\n    return t.upper() + '!'\n")
    fn = ops.function_from_file(spark, path, "shout")
    assert [r["text"] for r in ops.transform_text(_texts(spark, ["hi"]), "text", fn).collect()] == ["HI!"]
