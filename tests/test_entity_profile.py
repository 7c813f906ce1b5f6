"""Profiles of nested properties against a plain walk, and imports batch by batch."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from feedlake.functions.entities import VALUE_TAGS
from feedlake.operators import entities as ops
from feedlake.plans import entities as jobs
from feedlake.sources.tables import read_table


def walk(path: tuple, value, found: list) -> None:
    if "entityValue" in value:
        found.append((path, "ENTITY_VALUE"))
        for name, inner in (value["entityValue"].get("properties") or {}).items():
            walk((*path, name), inner, found)
    elif "arrayValue" in value:
        found.append((path, "ARRAY_VALUE"))
        for inner in value["arrayValue"].get("values") or []:
            walk((*path, "[]"), inner, found)
    else:
        found.append((path, next(name for tag, name in VALUE_TAGS.items() if tag in value)))


def plain_profile(texts: list[str]) -> dict:
    values, entities = Counter(), Counter()
    for text in texts:
        entity, found = json.loads(text), []
        kind = entity["key"]["path"][-1]["kind"] if entity.get("key") else None
        for name, value in (entity.get("properties") or {}).items():
            walk((name,), value, found)
        values.update((kind, *f) for f in found)
        entities.update((kind, *f) for f in set(found))
    return {k: (n, entities[k]) for k, n in values.items()}


def as_dict(profile) -> dict:
    return {(r.kind, tuple(r.path), r.tag): (r.value_count, r.entity_count) for r in profile.collect()}


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_profile(spark, request, which):
    folder = request.getfixturevalue(which)
    texts = [r.entity_json for r in jobs.parsed_exports(spark, folder).where("ok").select("entity_json").collect()]
    assert as_dict(jobs.property_profile(spark, folder)) == plain_profile(texts)


def test_profile_at_any_depth(spark, scratch):
    deep = {"integerValue": "1"}
    for i in range(12):
        deep = {"arrayValue": {"values": [deep, {"nullValue": None}]}} if i % 2 else {"entityValue": {"properties": {"in": deep}}}
    texts = [json.dumps({"properties": {"d": deep, "D": {"doubleValue": 1.5}}}), "{}", json.dumps({"properties": {"e": {"arrayValue": {}}}})]
    lines = [("f-00.json", i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(lines, "source_file string, line_no bigint, entity_json string").write.parquet(f"{scratch}/entity_exports.parquet")
    assert as_dict(jobs.property_profile(spark, scratch)) == plain_profile(texts)


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_batches(spark, request, which):
    folder = request.getfixturevalue(which)
    batches, store, want = defaultdict(list), set(), []
    for r in ops.with_key(ops.parse_entities(read_table(spark, folder, "entity_exports"))).collect():
        batches[r.source_file.rpartition("-")[2]].append(r)
    for batch, rows in sorted(batches.items()):
        copies = Counter(r.key for r in rows if r.ok and r.keyed)
        once = {key for key, n in copies.items() if n == 1}
        counts = (sum(not r.ok for r in rows), sum(r.ok and not r.keyed for r in rows), sum(n for n in copies.values() if n > 1))
        new = len(once - store)
        store |= once
        want.append((batch, len(rows), *counts, new, len(once) - new, len(store)))
    assert sorted(tuple(r) for r in jobs.import_entity_batches(spark, folder).collect()) == want


def test_a_failed_run_leaves_nothing(spark, scratch, monkeypatch):
    entity = '{"key":{"path":[{"kind":"K","name":"%s"}]},"properties":{"v":{"integerValue":"%d"}}}'
    lines = [("a", i, entity % (name, i)) for i, name in enumerate("xyy")] + [("a", 3, "{bad")]
    parsed = ops.parse_entities(spark.createDataFrame(lines, "source_file string, line_no bigint, entity_json string"))
    table = "entity_store_of_failed_run"
    jobs.import_run(spark, parsed, "1", table, scratch)
    first = [tuple(r) for r in jobs.published_runs(spark, table).collect()]
    assert first == [("1", 4, 1, 0, 2, 1, 0, 1)]
    with monkeypatch.context() as broken:
        broken.setattr(jobs.sinks, "point_table", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.import_run(spark, parsed.where("line_no < 2"), "2", table, scratch)
    assert [tuple(r) for r in jobs.published_runs(spark, table).collect()] == first and spark.table(table).count() == 1
    jobs.import_run(spark, parsed.where("line_no < 2"), "2", table, scratch)
    assert sorted(tuple(r) for r in jobs.published_runs(spark, table).collect()) == [*first, ("2", 2, 0, 0, 0, 1, 1, 2)]
    errors = spark.table(f"{table}_errors").groupBy("batch_id", "error").count().collect()
    assert sorted(tuple(r) for r in errors) == [("1", "duplicated", 2), ("1", "unparseable", 1)]
