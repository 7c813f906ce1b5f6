"""States of orders at other rows' moments, and the replica against the whole change log."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedlake.operators.as_of import state_at
from feedlake.plans import cdc, messages
from feedlake.sources.tables import read_table

NEVER = dt.datetime.min


def preference(change) -> tuple:
    """The greatest is the newest change."""
    deleted = change["_metadata_deleted"]
    return change["_metadata_timestamp"] or NEVER, 2 if deleted is None else int(not deleted), change["change_id"]


def changes_of(spark, folder: str) -> dict[int, list]:
    found = defaultdict(list)
    for r in read_table(spark, folder, "order_changes").where("ID IS NOT NULL").collect():
        found[r["ID"]].append(r)
    return found


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_fills_get_their_order(spark, request, which):
    folder = request.getfixturevalue(which)
    changes = changes_of(spark, folder)
    rows = messages.fills_with_orders(spark, folder).collect()
    fills = messages.extract_destination(spark, folder).where("table_name = 'fills'")
    live = fills.where("coalesce(fields['_metadata_deleted'], '') != 'true'").select("message_id").distinct().count()
    assert len(rows) == len({r.message_id for r in rows}) == live
    for r in rows:
        known = [c for c in changes[r.order_id] if r.fill_time and c["_metadata_timestamp"] and c["_metadata_timestamp"] <= r.fill_time]
        newest = max(known, key=preference, default=None)
        got = (r.change_id, r.account, r.symbol, r.side, r.status, r.limit_price, r.order_deleted)
        names = ("change_id", "account", "symbol", "side", "status", "limit_price", "_metadata_deleted")
        assert got == (tuple(newest[n] for n in names) if newest else (None,) * 7)
    assert any(r.change_id for r in rows)


def test_state_at_over_many_days(spark):
    draw = random.Random(4)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def some(n: int) -> list[tuple]:
        hour = dt.timedelta(hours=1)
        return [(i, draw.choice([1, 1, 1, 2, None]), draw.choice([None, *(start + hour * draw.randrange(200) for _ in range(9))])) for i in range(n)]

    asked, changes = some(300), some(60)
    left = spark.createDataFrame(asked, "n int, k int, t timestamp")
    right = spark.createDataFrame(changes, "id int, k int, since timestamp")
    got = {r.n: r.state and r.state.id for r in state_at(left, right, "k", "t", "since", [F.col("id")]).collect()}
    want = {}
    for n, k, t in asked:
        known = [(since, i) for i, key, since in changes if k is not None and key == k and t and since and since <= t]
        want[n] = max(known)[1] if known else None
    assert got == want


@pytest.mark.parametrize("which", ["small", "medium"])
def test_replica_drift(spark, request, which):
    folder = request.getfixturevalue(which)
    changes = changes_of(spark, folder)
    before = {r.ID: r for r in read_table(spark, folder, "order_replica").collect() if r.ID is not None}
    after = {r.ID: r for r in cdc.cdc_merge_daily(spark, folder).collect() if r.ID is not None}
    want = set()
    for key in changes.keys() | before.keys() | after.keys():
        log, old, row = max(changes[key], key=preference, default=None), before.get(key), after.get(key)
        by_old = log is None or (old and old["_metadata_timestamp"] and (log["_metadata_timestamp"] or NEVER) < old["_metadata_timestamp"])
        log = old if by_old else log
        expected = by_old or log["_metadata_deleted"] is not True
        finding = "missing" if expected and not row else "left_over" if row and not expected else None
        if expected and row and any(log[c] != row[c] for c in row.asDict()):
            finding = "outdated"
        if finding:
            want.add((key, finding, log["_metadata_timestamp"], row and row["_metadata_timestamp"]))
    got = [tuple(r) for r in cdc.replica_drift(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
