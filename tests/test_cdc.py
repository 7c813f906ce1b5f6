"""CDC merge: expected-result SQL, the rule table case by case, a differential check against
DuckDB's own MERGE, the daily replay against a day-by-day loop, and rerun behaviour."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from feedlake.operators import cdc
from feedlake.plans import cdc as jobs
from feedlake.plans import cdc_sql as ref
from feedlake.sources.tables import read_table
from tests.helpers import assert_same_rows, duck_rows, spark_rows

TABLES = ["order_changes", "order_replica"]
CASES = [
    ("retention_filter", jobs.retention_filter, ref.RETAINED_CHANGES_SQL),
    ("latest_per_key", jobs.latest_per_key, ref.LATEST_CHANGE_PER_KEY_SQL),
    ("merge_changes", jobs.merge_changes, ref.MERGED_REPLICA_SQL),
    ("merge_outcome_counts", jobs.merge_outcome_counts, ref.MERGE_OUTCOMES_SQL),
    ("cdc_merge_replica", jobs.cdc_merge_replica, ref.MERGED_REPLICA_SQL),
    ("read_query_source", jobs.read_query_source, jobs.ORDERS_BY_SYMBOL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_cdc_job_matches_sql(spark, medium, name, job, sql):
    assert_same_rows(spark_rows(job(spark, medium)), duck_rows(medium, sql, TABLES))


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_cdc_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(odd, sql, TABLES))


# Replica rows (val, ts) and staged changes (val, ts, deleted, age in days) per ID;
# times are seconds after the epoch, age is days before the as-of date.
AS_OF = dt.date(2026, 3, 31)
REPLICA = {1: ("a", 10), 2: ("b", 10), 3: ("c", 10), 4: ("d", 10), 5: ("e", 10), 6: ("f", 10),
           7: ("g", 10), 8: ("h", None), 9: ("i", 10), 14: ("n", 10)}
STAGED = [
    (1, "a1", 15, False, 0), (1, "a2", 20, False, 0), (2, "b1", 20, True, 0), (3, "c1", 5, False, 0),
    (4, "d1", 10, False, 3), (5, "e1", 20, True, 0), (5, "e2", 20, False, 0), (6, "f1", 5, True, 0),
    (7, "g1", 20, None, 0), (8, "h1", 20, False, 0), (9, "i1", 20, False, 4), (10, "j1", 20, False, 0),
    (11, "k1", 20, True, 0), (12, "l1", 20, None, 0), (13, "m1", 20, False, None),
    (None, "z1", 10, False, 0), (None, "z2", 20, False, 0),
]
EXPECTED = {1: "a2", 3: "c", 4: "d1", 5: "e2", 6: "f", 7: "g1", 8: "h", 9: "i", 10: "j1", 13: "m1",
            14: "n", None: "z2"}


def _ts(seconds):
    return None if seconds is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)


def _fixture(spark):
    replica = spark.createDataFrame(
        [(k, v, _ts(t), False) for k, (v, t) in REPLICA.items()],
        "ID bigint, val string, _metadata_timestamp timestamp, _metadata_deleted boolean",
    )
    staged = spark.createDataFrame(
        [(i, k, v, _ts(t), d, None if age is None else AS_OF - dt.timedelta(days=age))
         for i, (k, v, t, d, age) in enumerate(STAGED)],
        "change_id bigint, ID bigint, val string, _metadata_timestamp timestamp, _metadata_deleted boolean, "
        "_ingest_date date",
    )
    return replica, staged


def test_merge_rules_case_by_case(spark):
    replica, staged = _fixture(spark)
    merged = cdc.merge_changes(replica, cdc.retention_filter(staged, AS_OF, 3), ["ID"], tiebreak=["change_id"])
    got = {r["ID"]: r["val"] for r in merged.collect()}
    assert got == EXPECTED


def test_merge_agrees_with_duckdb_merge_statement(spark):
    replica, staged = _fixture(spark)
    latest = cdc.latest_per_key(cdc.retention_filter(staged, AS_OF, 3), ["ID"], tiebreak=["change_id"])
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("replica_rows", replica.toPandas())
    con.register("latest_rows", latest.toPandas())
    con.execute("CREATE TABLE r AS SELECT * FROM replica_rows")
    con.execute("""
        MERGE INTO r USING latest_rows s ON r.ID = s.ID
        WHEN MATCHED AND r._metadata_timestamp <= s._metadata_timestamp AND s._metadata_deleted THEN DELETE
        WHEN MATCHED AND r._metadata_timestamp <= s._metadata_timestamp THEN UPDATE SET
            val = s.val, _metadata_timestamp = s._metadata_timestamp, _metadata_deleted = s._metadata_deleted
        WHEN NOT MATCHED AND s._metadata_deleted = FALSE THEN INSERT
            (ID, val, _metadata_timestamp, _metadata_deleted)
            VALUES (s.ID, s.val, s._metadata_timestamp, s._metadata_deleted)
    """)
    expected = {r[0]: r[1] for r in con.execute("SELECT ID, val FROM r").fetchall()}
    merged = cdc.merge_changes(replica, latest, ["ID"], latest=True)
    assert {r["ID"]: r["val"] for r in merged.collect()} == {
        (None if k != k else k): v for k, v in expected.items()
    }


def test_outcome_counts_on_fixture(spark):
    replica, staged = _fixture(spark)
    counts = {r["outcome"]: r["keys"] for r in cdc.merge_outcome_counts(
        replica, cdc.retention_filter(staged, AS_OF, 3), ["ID"], tiebreak=["change_id"]).collect()}
    assert counts == {"update": 4, "delete": 1, "stale": 3, "untouched": 2, "insert": 3,
                      "ignored_delete": 1, "ignored_null_flag": 1}


def test_rerun_changes_nothing_but_null_keys(spark):
    replica, staged = _fixture(spark)
    retained = cdc.retention_filter(staged, AS_OF, 3)
    once = cdc.merge_changes(replica, retained, ["ID"], tiebreak=["change_id"])
    twice = cdc.merge_changes(once, retained, ["ID"], tiebreak=["change_id"])
    keyed = F.col("ID").isNotNull()
    assert spark_rows(once.where(keyed)) == spark_rows(twice.where(keyed))
    assert twice.where(~keyed).count() == once.where(~keyed).count() + 1


def _daily_loop(replica, changes, first, last):
    current = replica
    day = first
    while day <= last:
        staged = changes.where((F.col("_ingest_date") <= F.lit(day)) | F.col("_ingest_date").isNull())
        current = cdc.merge_changes(current, cdc.retention_filter(staged, day, 3), ["ID"],
                                    tiebreak=["change_id"]).checkpoint()
        day += dt.timedelta(days=1)
    return current


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_replay_equals_day_by_day_merges(spark, request, which):
    folder = request.getfixturevalue(which)
    replica = spark.read.parquet(f"{folder}/order_replica.parquet")
    changes = spark.read.parquet(f"{folder}/order_changes.parquet")
    loop = _daily_loop(replica, changes, dt.date(2026, 3, 2), dt.date(2026, 4, 5))
    assert_same_rows(spark_rows(jobs.cdc_merge_daily(spark, folder)), spark_rows(loop))


def test_daily_replay_on_fixture_accumulates_null_keys(spark):
    replica, staged = _fixture(spark)
    first, last = AS_OF - dt.timedelta(days=6), AS_OF
    loop = _daily_loop(replica, staged, first, last)
    fast = cdc.replay_daily_merges(replica, staged, ["ID"], first, last, tiebreak=["change_id"])
    assert_same_rows(spark_rows(fast), spark_rows(loop))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_history_holds_the_replica_of_every_run(spark, request, which):
    folder = request.getfixturevalue(which)
    replica, changes = (read_table(spark, folder, name) for name in ("order_replica", "order_changes"))
    history = jobs.replica_history(spark, folder).cache()
    first, last = dt.date(2026, 3, 2), dt.date(2026, 4, 5)
    assert history.select("run_date").distinct().count() == (last - first).days + 1
    for day in (first, dt.date(2026, 3, 3), dt.date(2026, 3, 14), last):
        known = changes.where(F.col("_ingest_date").isNull() | (F.col("_ingest_date") <= F.lit(day)))  # no later change
        merged = cdc.replay_daily_merges(replica, known, ["ID"], first, day, tiebreak=["change_id"])
        assert_same_rows(spark_rows(history.where(F.col("run_date") == F.lit(day)).drop("run_date")), spark_rows(merged))
