"""Inputs that look valid at first sight and must be refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlake.functions.entities import parse_entity
from feedlake.functions.fields import to_integer
from feedlake.functions.json import is_json_object, json_error, json_fields
from feedlake.operators.feed import tag_feed_lines
from feedlake.streaming import table_stream


def test_only_one_standard_object_is_json(spark):
    good = ['{"a":1}', ' {"a":{"b":[1]}}\n', "{}"]
    bad = ['{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1} junk}', "{'a':1}", '{"a":NaN}', "[{}]", "", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    for text, valid, error in df.select("t", is_json_object(F.col("t")), json_error(F.col("t"), json_fields(F.col("t")))).collect():
        assert valid == (text in good), text
        assert (error is None) == valid, text


def test_json_numbers_stay_as_written(spark):
    fields = {"a": "1.10", "b": "1e2", "c": "-0", "d": "12345678901234567890.123", "e": 'x "1.10", 2.50]', "f": '{"g":[1.50,"2.0",-3E+5],"h":null}'}
    text = '{"a":1.10,"b": 1e2 ,"c":-0,"d":12345678901234567890.123,"e":"x \\"1.10\\", 2.50]","f":{"g":[1.50,"2.0",-3E+5],"h":null}}'
    bad = ['{"a":01}', '{"a":1.}', '{"a":.5}', '{"a":+1}', '{"a":- 1}', "{1 :2}", '{"a":1 2}', '{"a":1']
    df = spark.createDataFrame([(t,) for t in [text, *bad, '{"a":"' + "x" * 500_000 + '","b":7.0}']], "t string")
    first, *others, long = [r[0] for r in df.select(json_fields(F.col("t"))).collect()]
    assert first == fields
    assert others == [None] * len(bad)
    assert long["b"] == "7.0" and len(long["a"]) == 500_000


def test_entities_have_the_form_of_entities(spark):
    good = ["{}", '{"key":null}', '{"properties":{}}', '{"key":{"path":[{"kind":"K","id":"5"}]},"properties":{"a":{"integerValue":"1"}}}']
    bad = ['{"key":"abc"}', '{"properties":5}', '{"key":{"path":7}}', '{"properties":{"a":5}}', '{"properties":[]}']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    for text, entity in df.select("t", parse_entity(F.col("t"))).collect():
        assert entity.ok == (text in good), text


def test_a_line_break_does_not_end_a_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",)], "t string")
    assert [r[0] for r in df.select(to_integer(F.col("t"))).collect()] == [12, None]


def test_auction_times_are_digits(spark):
    times = {"930": True, "0930": True, "-930": False, "1-5": False, "+930": False}
    line = "I,1,SYM,1.0,100,5,34200,1,10,O,{},P,L"
    rows = [("book/20260302/chan000.csv", i, line.format(t)) for i, t in enumerate(times)]
    tagged = tag_feed_lines(spark.createDataFrame(rows, "source_file string, line_no long, line string"))
    got = {r.line.split(",")[10]: r.error_message is None for r in tagged.collect()}
    assert got == times


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_files_and_folders(spark, scratch, files):
    rows = spark.range(30).repartition(files)
    rows.write.parquet(f"{scratch}/t.parquet")
    spark.range(5).write.parquet(f"{scratch}/t2.parquet")
    out = f"{scratch}/out"
    stream = table_stream(spark, scratch, "t", rows.schema).writeStream.format("parquet")
    stream.option("checkpointLocation", f"{scratch}/progress").trigger(availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == 30
