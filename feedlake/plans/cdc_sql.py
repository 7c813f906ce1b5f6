"""The CDC jobs' results stated as DuckDB SQL over ``order_changes`` and ``order_replica``.

Written as set logic (kept, updated, inserted rows) rather than as one outer join, so
that they check the Spark merge by a different route. As-of date 2026-03-31 and a
retention of 3 days, as in :mod:`feedlake.plans.cdc`.
"""

# Staged changes inside the retention window or not yet given an ingestion day.
RETAINED_CHANGES_SQL = """
SELECT * FROM order_changes
WHERE _ingest_date >= DATE '2026-03-31' - 3 OR _ingest_date IS NULL
"""

# The newest staged change per ID (NULL IDs form one group).
LATEST_CHANGE_PER_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ID ORDER BY _metadata_timestamp DESC NULLS LAST,
                                 _metadata_deleted ASC NULLS FIRST, change_id DESC) AS rn
    FROM order_changes)
WHERE rn = 1
"""

_LATEST_RETAINED = """
WITH s AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ID ORDER BY _metadata_timestamp DESC NULLS LAST,
                                     _metadata_deleted ASC NULLS FIRST, change_id DESC) AS rn
        FROM order_changes
        WHERE _ingest_date >= DATE '2026-03-31' - 3 OR _ingest_date IS NULL)
    WHERE rn = 1)
"""

_COLUMNS = "ID, account, symbol, side, qty, limit_price, status, note, _metadata_timestamp, _metadata_deleted"

# The replica after merging the newest retained change per ID.
MERGED_REPLICA_SQL = _LATEST_RETAINED + f"""
SELECT r.* FROM order_replica r
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.ID = r.ID AND r._metadata_timestamp <= s._metadata_timestamp)
UNION ALL
SELECT {", ".join("s." + c for c in _COLUMNS.split(", "))} FROM order_replica r JOIN s ON s.ID = r.ID
WHERE r._metadata_timestamp <= s._metadata_timestamp AND s._metadata_deleted IS DISTINCT FROM TRUE
UNION ALL
SELECT {_COLUMNS} FROM s
WHERE s._metadata_deleted = FALSE AND NOT EXISTS (SELECT 1 FROM order_replica r WHERE r.ID = s.ID)
"""

# Keys per merge outcome.
MERGE_OUTCOMES_SQL = _LATEST_RETAINED + """
SELECT outcome, count(*) AS keys FROM (
    SELECT CASE WHEN s.ID IS NULL THEN 'untouched'
                WHEN r._metadata_timestamp <= s._metadata_timestamp AND s._metadata_deleted THEN 'delete'
                WHEN r._metadata_timestamp <= s._metadata_timestamp THEN 'update'
                ELSE 'stale' END AS outcome
    FROM order_replica r LEFT JOIN s ON s.ID = r.ID
    UNION ALL
    SELECT CASE WHEN s._metadata_deleted IS NULL THEN 'ignored_null_flag'
                WHEN s._metadata_deleted THEN 'ignored_delete'
                ELSE 'insert' END
    FROM s WHERE NOT EXISTS (SELECT 1 FROM order_replica r WHERE r.ID = s.ID)
) GROUP BY outcome
"""
