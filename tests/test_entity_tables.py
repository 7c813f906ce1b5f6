"""Entity tables against a plain walk over the entities' JSON."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake.operators import entities as ops
from feedlake.operators import entity_tables as et
from feedlake.plans import entities as jobs
from feedlake.sources import sinks
from tests.helpers import assert_same_rows, canonical, spark_rows

TYPES = {"integerValue": "bigint", "doubleValue": "double", "stringValue": "string", "booleanValue": "boolean", "timestampValue": "timestamp"}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_columns_of_each_kind(spark, request, which):
    folder = request.getfixturevalue(which)
    tables, rows = defaultdict(lambda: defaultdict(list)), defaultdict(int)
    for r in jobs.entities_to_json(spark, folder).collect():
        entity = json.loads(r.entity_json)
        table = entity["key"]["partitionId"].get("namespaceId", ""), entity["key"]["path"][-1]["kind"]
        rows[table] += 1
        for name, value in entity["properties"].items():
            tables[table][name].append(next(k for k in value if k.endswith("Value")))
    want = []
    for table, properties in tables.items():
        for name, tags in properties.items():
            real = [t for t in tags if t != "nullValue"]
            dtype = TYPES.get(real[0], "string") if len(set(real)) == 1 else "string"
            want.append((*table, name, dtype, rows[table], len(real)))
    want = sorted((tuple(canonical(v) for v in row) for row in want), key=repr)
    assert_same_rows(spark_rows(jobs.entities_to_tables(spark, folder)), want)


def test_values_are_kept(spark, scratch):
    # Made-up entities: names differing in case, mixed tags, a number too large for its type, nesting.
    def entity(i, **properties):
        key = {"partitionId": {"projectId": "p"}, "path": [{"kind": "K", "id": str(i)}]}
        return (json.dumps({"key": key, "properties": properties}),)

    lines = [
        entity(1, note={"stringValue": "a"}, Note={"integerValue": "7"}, mixed={"integerValue": "1"}, big={"integerValue": str(2**70)}),
        entity(2, Note={"nullValue": None}, mixed={"stringValue": "x"}, at={"timestampValue": "2026-03-02T10:00:00.123456Z"},
               nested={"entityValue": {"properties": {"a": {"integerValue": "1"}}}}, ratio={"doubleValue": "NaN"}, yes={"booleanValue": True}),
    ]
    parsed = ops.with_key(ops.parse_entities(spark.createDataFrame(lines, "entity_json string")))
    (table,) = et.write_entity_tables(parsed, scratch, "kept_t_").values()
    with sinks.session_setting(spark, "spark.sql.caseSensitive", "true"):
        first, second = spark.table(table).orderBy(F.col(et.KEY_COLUMN)[0]["id"]).collect()
    assert (first["note"], first["Note"], first["mixed"], first["big"]) == ("a", 7, "1", str(2**70))
    assert (second["Note"], second["mixed"], second["yes"]) == (None, "x", True)
    assert json.loads(second["nested"]) == {"properties": {"a": {"integerValue": "1"}}}
    assert second["at"].microsecond == 123456 and second["ratio"] != second["ratio"]
