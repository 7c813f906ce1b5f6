"""Change-data-capture (CDC) merge of staged changes into a replica table.

A staged change carries the row's values plus ``_metadata_timestamp`` (time of the
change at the source), ``_metadata_deleted`` (a delete marker) and ``_ingest_date``
(the staging partition). A merge run:

1. keeps the staged rows inside the retention window (:func:`retention_filter`);
2. reduces them to the newest change per key (:func:`latest_per_key`);
3. applies that change to the replica (:func:`merge_changes`):

   ===========  =======================  ==============  ================================
   replica row  replica ts <= change ts  change deleted  result
   ===========  =======================  ==============  ================================
   present      true                     true            row removed
   present      true                     false or NULL   every listed column replaced
   present      false or NULL            any             row kept (stale change)
   absent       --                       false           change inserted
   absent       --                       true or NULL    nothing
   ===========  =======================  ==============  ================================

Keys compare with ``=``, so a NULL key never matches: its latest change is inserted
again on every run when its delete flag is false.

Every step is a declarative DataFrame operation. The newest-change step is a window
``row_number() = 1``, which Spark plans with a partial group limit before the
shuffle, so a key holding a large share of the changes is cut down map-side. The
merge itself is one full outer join on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TS = "_metadata_timestamp"
DELETED = "_metadata_deleted"
INGEST = "_ingest_date"
RUN_DATE = "run_date"

_R, _S = "_r_present", "_s_present"


def _date(value: str | dt.date | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(str(value)).cast("date")


def retention_filter(staging: DataFrame, as_of: str | dt.date | Column, days: int = 3,
                     date_col: str = INGEST) -> DataFrame:
    """Rows ingested on or after ``as_of - days``, plus rows not yet given an ingestion day."""
    d = F.col(date_col)
    return staging.where((d >= F.date_sub(_date(as_of), days)) | d.isNull())


def change_order(ts: str = TS, deleted: str = DELETED, tiebreak: list[str] | None = None) -> list[Column]:
    """Newest first: greatest timestamp (NULL lowest), then NULL, false, true delete flags,
    then the greatest tie-break columns."""
    return [
        F.col(ts).desc_nulls_last(),
        F.col(deleted).asc_nulls_first(),
        *[F.col(c).desc_nulls_last() for c in (tiebreak or [])],
    ]


def latest_per_key(staging: DataFrame, keys: list[str], ts: str = TS, deleted: str = DELETED,
                   tiebreak: list[str] | None = None) -> DataFrame:
    """One row per key (all NULL keys form one group): the newest change by :func:`change_order`."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*change_order(ts, deleted, tiebreak))
    return staging.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _joined(replica: DataFrame, latest: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    r = replica.withColumn(_R, F.lit(True))
    s = latest.select(*[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias(_S))
    cond = [r[k] == s[f"_s_{k}"] for k in keys]
    return r.join(s, cond, "full_outer")


def _outcome(ts: str, deleted: str) -> Column:
    r_present = F.col(_R).isNotNull()
    s_present = F.col(_S).isNotNull()
    newer = F.coalesce(F.col(ts) <= F.col(f"_s_{ts}"), F.lit(False))
    flag = F.col(f"_s_{deleted}")
    return (
        F.when(r_present & s_present & newer & F.coalesce(flag, F.lit(False)), F.lit("delete"))
        .when(r_present & s_present & newer, F.lit("update"))
        .when(r_present & s_present, F.lit("stale"))
        .when(r_present, F.lit("untouched"))
        .when(flag.isNull(), F.lit("ignored_null_flag"))
        .when(flag, F.lit("ignored_delete"))
        .otherwise(F.lit("insert"))
    )


def merge_changes(
    replica: DataFrame,
    changes: DataFrame,
    keys: list[str],
    *,
    ts: str = TS,
    deleted: str = DELETED,
    columns: list[str] | None = None,
    tiebreak: list[str] | None = None,
    latest: bool = False,
) -> DataFrame:
    """The replica after applying each key's newest change (see the module table).

    ``columns`` are the replica columns a change replaces (default: every replica column
    the changes also carry); other replica columns keep their values, and inserted rows
    have NULL there. Pass ``latest=True`` when ``changes`` already hold one row per key.
    """
    cols = columns or [c for c in replica.columns if c in changes.columns]
    need = list(dict.fromkeys([*keys, ts, deleted, *cols]))
    newest = changes if latest else latest_per_key(changes, keys, ts, deleted, tiebreak)
    j = _joined(replica, newest.select(*need), keys, need)
    outcome = _outcome(ts, deleted)
    take_s = outcome.isin("update", "insert")
    merged = j.where(outcome.isin("update", "insert", "stale", "untouched"))
    return merged.select(*[
        (F.when(take_s, F.col(f"_s_{c}")).otherwise(F.col(c)) if c in need else
         F.when(take_s & F.col(_R).isNull(), F.lit(None)).otherwise(F.col(c))).cast(replica.schema[c].dataType).alias(c)
        for c in replica.columns
    ])


def merge_outcome_counts(replica: DataFrame, changes: DataFrame, keys: list[str], *, ts: str = TS,
                         deleted: str = DELETED, tiebreak: list[str] | None = None) -> DataFrame:
    """How many keys each merge outcome touched: delete, update, stale, insert,
    ignored_delete, ignored_null_flag and untouched (only outcomes that occur)."""
    need = list(dict.fromkeys([*keys, ts, deleted]))
    newest = latest_per_key(changes, keys, ts, deleted, tiebreak).select(*need)
    j = _joined(replica.select(*need), newest, keys, need)
    return j.groupBy(_outcome(ts, deleted).alias("outcome")).agg(F.count(F.lit(1)).alias("keys"))


def replay_daily_merges(
    replica: DataFrame,
    changes: DataFrame,
    keys: list[str],
    first_day: str | dt.date,
    last_day: str | dt.date,
    *,
    days: int = 3,
    ts: str = TS,
    deleted: str = DELETED,
    ingest: str = INGEST,
    tiebreak: list[str] | None = None,
    tables: list[str] | None = None,
) -> DataFrame:
    """The replica after one scheduled merge per day from ``first_day`` to ``last_day``.

    Run ``d`` merges the changes ingested on ``d - days`` .. ``d`` (or not yet given a
    day) into the result of run ``d - 1``. Keys never interact, so instead of looping
    over days (one full merge and rewrite each), the replay is computed per key:

    1. each change is expanded to the runs whose retention window holds it (at most
       ``days + 1`` runs; unpartitioned changes to every run);
    2. one aggregation picks the newest change per key and run (combined map-side);
    3. each key's runs, at most one per day, are folded in day order over its replica
       row with the merge rules, inside a single SQL ``aggregate`` expression.

    ``tables`` names the key columns that say which table a change belongs to, when several
    are replayed together; a run then merges only the tables that received changes that day.

    NULL keys never match: every run whose newest NULL-key change is not a delete
    inserts another copy of that change.
    """
    joined, null_keys, need = _merge_runs(replica, changes, keys, first_day, last_day, days, ts, deleted, ingest, tiebreak, tables)
    state = F.aggregate(F.coalesce("_runs", F.array()), _replica_state(need), lambda now, run: _after_run(now, run["c"], ts, deleted))
    kept = joined.select(*replica.columns, _R, state.alias("_state")).where("_state.present")
    return _replica_rows(kept, replica, need).unionByName(_replica_copies(null_keys, replica, need))


def replica_history(
    replica: DataFrame,
    changes: DataFrame,
    keys: list[str],
    first_day: str | dt.date,
    last_day: str | dt.date,
    *,
    days: int = 3,
    ts: str = TS,
    deleted: str = DELETED,
    ingest: str = INGEST,
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """The replica as of every run of :func:`replay_daily_merges`: its columns after ``run_date``.

    The same fold gives out the state after each run of a key that has changes. A state then
    stands for all days until the next one, so rows that did not change are repeated only
    at the end, without another merge.
    """
    joined, null_keys, need = _merge_runs(replica, changes, keys, first_day, last_day, days, ts, deleted, ingest, tiebreak, None)
    start, end = _date(first_day), _date(last_day)
    first = F.struct(start.alias("since"), _replica_state(need).alias("state"))

    def add(states: Column, run: Column) -> Column:
        now = _after_run(F.element_at(states, -1)["state"], run["c"], ts, deleted)
        return F.concat(states, F.array(F.struct(run["d"].alias("since"), now.alias("state"))))

    states = joined.select(*replica.columns, _R, F.aggregate(F.coalesce("_runs", F.array()), F.array(first), add).alias("_states"))
    until = F.coalesce(F.date_sub(F.get("_states", F.col("_at") + 1)["since"], 1), end)
    spans = states.select("*", F.posexplode("_states").alias("_at", "_span")).select(
        *replica.columns, _R, F.col("_span.state").alias("_state"), F.col("_span.since").alias("_since"), until.alias("_until")
    ).where("_state.present AND _since <= _until")
    daily = spans.withColumn(RUN_DATE, F.explode(F.sequence("_since", "_until")))
    copies = null_keys.withColumn(RUN_DATE, F.explode(F.sequence("_run", end)))
    return _replica_rows(daily, replica, need, RUN_DATE).unionByName(_replica_copies(copies, replica, need, RUN_DATE))


def _merge_runs(replica, changes, keys, first_day, last_day, days, ts, deleted, ingest, tiebreak, tables
                ) -> tuple[DataFrame, DataFrame, list[str]]:
    """What each run merges: replica rows joined with their key's newest change per run (``_runs``, by
    day), the NULL-key changes that runs insert (``_run``, ``c``), and the columns that changes carry."""
    start, end = _date(first_day), _date(last_day)
    ingest_c = F.col(ingest)
    lo = F.when(ingest_c.isNull(), start).otherwise(F.greatest(ingest_c, start))
    hi = F.when(ingest_c.isNull(), end).otherwise(F.least(F.date_add(ingest_c, days), end))
    runs = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))

    cols = [c for c in replica.columns if c in changes.columns]
    need = list(dict.fromkeys([*keys, ts, deleted, *cols]))
    row_struct = F.struct(*[F.col(c).cast(replica.schema[c].dataType).alias(c) if c in replica.columns
                            else F.col(c) for c in need])
    del_rank = F.when(F.col(deleted).isNull(), 2).when(~F.col(deleted), 1).otherwise(0)
    order = F.struct(F.col(ts), del_rank, *[F.col(c) for c in (tiebreak or [])])
    expanded = changes.select(*[F.col(c) for c in dict.fromkeys([*need, *(tiebreak or [])])],
                              F.explode(runs).alias("_run"))
    if tables:
        grown = changes.select(*tables, ingest_c.alias("_run")).distinct()
        expanded = expanded.join(grown, [*tables, "_run"], "left_semi")
    per_run = (
        expanded
        .withColumn("_order", order)
        .groupBy(*keys, "_run")
        .agg(F.max_by(row_struct, F.col("_order")).alias("c"))
    )
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()

    # NULL keys: one inserted copy per run whose newest change is not a delete.
    null_copies = per_run.where(null_key & F.coalesce(~F.col(f"c.{deleted}"), F.lit(False))).select("_run", "c")

    per_key = per_run.where(~null_key).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_run").alias("d"), F.col("c").alias("c")))).alias("_runs")
    )
    r = replica.withColumn(_R, F.lit(True))
    return r.join(per_key, keys, "full_outer"), null_copies, need


def _replica_state(need: list[str]) -> Column:
    """A replica row before any run, as the fold over a key's runs carries it."""
    row = F.struct(*[F.col(c).alias(c) for c in need])
    return F.struct(F.col(_R).isNotNull().alias("present"), F.when(F.col(_R).isNotNull(), row).alias("row"))


def _after_run(acc: Column, s: Column, ts: str, deleted: str) -> Column:
    """The state ``acc`` after merging the change ``s`` (see the module table)."""
    newer = F.coalesce(acc["row"][ts] <= s[ts], F.lit(False))
    is_delete = F.coalesce(s[deleted], F.lit(False))
    is_insert = F.coalesce(~s[deleted], F.lit(False))
    return (
        F.when(acc["present"] & newer & is_delete, F.struct(F.lit(False).alias("present"), acc["row"].alias("row")))
        .when(acc["present"] & newer, F.struct(F.lit(True).alias("present"), s.alias("row")))
        .when(acc["present"], acc)
        .when(is_insert, F.struct(F.lit(True).alias("present"), s.alias("row")))
        .otherwise(acc)
    )


def _replica_rows(states: DataFrame, replica: DataFrame, need: list[str], *more: str) -> DataFrame:
    """The replica's columns, from ``_state`` where changes carry them."""
    return states.select(*more, *[
        (F.col(f"_state.row.{c}") if c in need else F.when(F.col(_R).isNotNull(), F.col(c)))
        .cast(replica.schema[c].dataType).alias(c) for c in replica.columns
    ])


def _replica_copies(changes: DataFrame, replica: DataFrame, need: list[str], *more: str) -> DataFrame:
    """Inserted changes ``c`` as rows of the replica."""
    return changes.select(*more, *[
        (F.col(f"c.{c}") if c in need else F.lit(None)).cast(replica.schema[c].dataType).alias(c) for c in replica.columns
    ])


def merge_targets(rows: DataFrame, staging: Column, replica: Column, fields: str = "fields") -> DataFrame:
    """Each distinct (staging table, replica table) pair and the sorted union of its field names.

    Field names are exploded and de-duplicated before grouping, so the per-pair list
    holds each name once however many messages a table receives.
    """
    names = rows.select(
        staging.alias("staging_table"), replica.alias("replica_table"),
        F.explode_outer(F.map_keys(F.col(fields))).alias("name"),
    ).distinct()
    return names.groupBy("staging_table", "replica_table").agg(
        F.array_sort(F.collect_list("name")).alias("columns")
    )


def replica_drift(merged: DataFrame, replica: DataFrame, changes: DataFrame, key: str, ts: str = TS, deleted: str = DELETED,
                  tiebreak: list[str] | None = None) -> DataFrame:
    """Keys whose row in ``merged``, a replica after its merges, is not what all ``changes`` together imply.

    ``replica`` is the table that the merges started from. A key's newest change decides, or its row in
    ``replica`` if that is newer or the key has no change. Findings: ``missing``, ``left_over`` (deleted but
    still there) and ``outdated`` (another row than the deciding one).
    """
    columns = merged.columns

    def one_each(rows: DataFrame, name: str, tiebreak: list[str] | None = None) -> DataFrame:
        newest = latest_per_key(rows.where(F.col(key).isNotNull()), [key], ts, deleted, tiebreak)
        return newest.select(key, F.struct(*[F.col(c).cast(merged.schema[c].dataType).alias(c) for c in columns]).alias(name))

    known = one_each(changes, "change", tiebreak).join(one_each(replica, "old", columns), key, "full_outer")
    older = F.col(f"old.{ts}").isNotNull() & F.coalesce(F.col(f"change.{ts}") < F.col(f"old.{ts}"), F.lit(True))
    by_old = F.col("change").isNull() | (F.col("old").isNotNull() & older)
    decided = known.select(key, F.when(by_old, F.col("old")).otherwise(F.col("change")).alias("log"),
                           (by_old | ~F.coalesce(F.col(f"change.{deleted}"), F.lit(False))).alias("expected"))
    both = decided.join(one_each(merged, "row", columns), key, "full_outer")
    present = F.col("row").isNotNull()
    finding = (
        F.when(F.col("expected") & ~present, "missing").when(~F.col("expected") & present, "left_over")
        .when(F.col("expected") & ~F.col("log").eqNullSafe(F.col("row")), "outdated")
    )
    return both.select(key, finding.alias("finding"), F.col(f"log.{ts}").alias("log_timestamp"),
                       F.col(f"row.{ts}").alias("replica_timestamp")).where("finding IS NOT NULL")
