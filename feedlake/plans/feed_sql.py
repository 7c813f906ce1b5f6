"""The feed jobs' results stated as DuckDB SQL over ``book_lines``.

These statements restate the parsing rules independently of the Spark code (list
indexes here are 1-based) and state the expected results in tests.
"""

# Every order-book line with its layout fields, typed values and validity.
FEED_LINES_CTE = r"""
WITH src AS (
    SELECT source_file, line_no, line,
           CASE WHEN line = '' THEN 'empty'
                WHEN substr(line, 1, 1) IN ('A', 'M', 'D', 'I', 'V') THEN substr(line, 1, 1)
                ELSE 'dropped' END AS route,
           string_split(regexp_replace(line, ',+$', ''), ',') AS f,
           CAST(strptime(regexp_extract(source_file, '(\d{8})', 1), '%Y%m%d') AS DATE) AS session_date
    FROM book_lines
),
fields AS (
    SELECT *, len(f) AS n,
        CASE route WHEN 'A' THEN 12 WHEN 'M' THEN 12 WHEN 'D' THEN 10 WHEN 'I' THEN 13 END AS min_n,
        f[1] AS type_t,
        f[2] AS seq_t,
        CASE route WHEN 'A' THEN f[3] WHEN 'M' THEN f[3] WHEN 'D' THEN f[3] END AS ref_t,
        CASE route WHEN 'A' THEN f[4] WHEN 'M' THEN f[9] WHEN 'D' THEN f[7] WHEN 'I' THEN f[12] END AS exch,
        CASE route WHEN 'A' THEN f[5] WHEN 'M' THEN f[12] WHEN 'D' THEN f[10] END AS side,
        CASE route WHEN 'A' THEN f[6] WHEN 'M' THEN f[4] WHEN 'I' THEN f[5] END AS shares_t,
        CASE route WHEN 'A' THEN f[7] WHEN 'M' THEN f[8] WHEN 'D' THEN f[6] WHEN 'I' THEN f[3] END AS symbol,
        CASE route WHEN 'A' THEN f[8] WHEN 'M' THEN f[5] WHEN 'I' THEN f[4] END AS price_t,
        CASE route WHEN 'A' THEN f[9] WHEN 'M' THEN f[6] WHEN 'D' THEN f[4] WHEN 'I' THEN f[7] END AS sec_t,
        CASE route WHEN 'A' THEN f[10] WHEN 'M' THEN f[7] WHEN 'D' THEN f[5] WHEN 'I' THEN f[8] END AS ms_t,
        CASE route WHEN 'A' THEN f[11] WHEN 'M' THEN f[10] WHEN 'D' THEN f[8] WHEN 'I' THEN f[13] END AS sys,
        CASE route WHEN 'A' THEN f[12] WHEN 'M' THEN f[11] WHEN 'D' THEN f[9] END AS quote,
        CASE route WHEN 'I' THEN f[6] END AS total_t,
        CASE route WHEN 'I' THEN f[9] END AS market_t,
        CASE route WHEN 'I' THEN f[10] END AS atype,
        CASE route WHEN 'I' THEN f[11] END AS atime
    FROM src
),
checked AS (
    SELECT *,
        seq_t IS NULL OR (regexp_full_match(seq_t, '[+-]?[0-9]+') AND TRY_CAST(seq_t AS BIGINT) IS NOT NULL) AS seq_ok,
        ref_t IS NULL OR (regexp_full_match(ref_t, '[+-]?[0-9]+') AND TRY_CAST(ref_t AS BIGINT) IS NOT NULL) AS ref_ok,
        shares_t IS NULL OR (regexp_full_match(shares_t, '[+-]?[0-9]+') AND TRY_CAST(shares_t AS INTEGER) IS NOT NULL) AS shares_ok,
        sec_t IS NULL OR (regexp_full_match(sec_t, '[+-]?[0-9]+') AND TRY_CAST(sec_t AS INTEGER) IS NOT NULL) AS sec_ok,
        ms_t IS NULL OR (regexp_full_match(ms_t, '[+-]?[0-9]+') AND TRY_CAST(ms_t AS INTEGER) IS NOT NULL) AS ms_ok,
        price_t IS NULL OR (regexp_full_match(price_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            AND TRY_CAST(price_t AS FLOAT) IS NOT NULL) AS price_ok,
        total_t IS NULL OR (regexp_full_match(total_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            AND TRY_CAST(total_t AS FLOAT) IS NOT NULL) AS total_ok,
        market_t IS NULL OR (regexp_full_match(market_t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             AND TRY_CAST(market_t AS FLOAT) IS NOT NULL) AS market_ok,
        CASE length(atime) WHEN 4 THEN TRY_CAST(substr(atime, 1, 2) AS INTEGER)
                           WHEN 3 THEN TRY_CAST(substr(atime, 1, 1) AS INTEGER) END AS hh,
        CASE length(atime) WHEN 4 THEN TRY_CAST(substr(atime, 3, 2) AS INTEGER)
                           WHEN 3 THEN TRY_CAST(substr(atime, 2, 2) AS INTEGER) END AS mm
    FROM fields
),
judged AS (
    SELECT *,
        atime IS NULL OR length(atime) NOT IN (3, 4)
            OR (regexp_full_match(atime, '[0-9]+') AND hh <= 23 AND mm <= 59) AS auction_ok
    FROM checked
),
feed_lines AS (
    SELECT *,
        route IN ('A', 'M', 'D', 'I') AND n >= min_n AND seq_ok AND ref_ok AND shares_ok AND sec_ok AND ms_ok
            AND price_ok AND total_ok AND market_ok AND auction_ok AS loaded,
        CASE WHEN route = 'empty' THEN 'empty line'
             WHEN route NOT IN ('A', 'M', 'D', 'I') THEN NULL
             WHEN n < min_n THEN printf('too few fields: %d, layout %s needs %d', n, route, min_n)
             WHEN seq_ok AND ref_ok AND shares_ok AND sec_ok AND ms_ok AND price_ok AND total_ok
                  AND market_ok AND auction_ok THEN NULL
             ELSE 'fields do not parse: ' || concat_ws(', ',
                 CASE WHEN NOT seq_ok THEN 'sequence_number' END,
                 CASE WHEN NOT ref_ok THEN 'order_reference_number' END,
                 CASE WHEN NOT shares_ok THEN 'shares' END,
                 CASE WHEN NOT sec_ok THEN 'seconds' END,
                 CASE WHEN NOT ms_ok THEN 'millis' END,
                 CASE WHEN NOT price_ok THEN 'price' END,
                 CASE WHEN NOT total_ok THEN 'total_imbalance' END,
                 CASE WHEN NOT market_ok THEN 'market_imbalance' END,
                 CASE WHEN NOT auction_ok THEN 'auction_time' END)
        END AS error_message
    FROM judged
),
records AS (
    SELECT source_file, line_no, route,
        type_t AS message_type,
        CASE route WHEN 'A' THEN 'Add a new order' WHEN 'M' THEN 'Modify order' WHEN 'D' THEN 'Delete order'
                   WHEN 'I' THEN 'Imbalance message' END AS message_type_descr,
        CAST(seq_t AS BIGINT) AS sequence_number,
        CAST(ref_t AS BIGINT) AS order_reference_number,
        exch AS exchange_code,
        CASE exch WHEN 'N' THEN 'NYSE' WHEN 'P' THEN 'NYSE Arca' WHEN 'B' THEN 'NYSE Arca BB' END AS exchange_code_descr,
        side AS buy_sell_indicator,
        CASE side WHEN 'B' THEN 'Buy Order' WHEN 'S' THEN 'Sell Order' END AS buy_sell_indicator_descr,
        COALESCE(CAST(CAST(shares_t AS INTEGER) AS BIGINT), 0) AS shares,
        symbol AS stock_symbol,
        COALESCE(CAST(CAST(CAST(price_t AS FLOAT) AS VARCHAR) AS DOUBLE), 0.0) AS price,
        CAST(session_date AS TIMESTAMP) AS date,
        sys AS system_code,
        CASE sys WHEN 'L' THEN 'Listed' WHEN 'O' THEN 'OTC' WHEN 'E' THEN 'ETR' WHEN 'B' THEN 'BB' END AS system_code_descr,
        quote AS quote_id,
        CASE quote WHEN 'A+MPID' THEN 'attributed' WHEN 'AARCA' THEN 'non-attributed' END AS quote_id_descr,
        CAST(NULL AS VARCHAR) AS event_code,
        CAST(NULL AS VARCHAR) AS event_code_descr,
        CAST(NULL AS VARCHAR) AS expected_sequence_number,
        atype AS auction_type,
        CASE atype WHEN 'O' THEN 'Open' WHEN 'M' THEN 'Market' WHEN 'H' THEN 'Halt' WHEN 'C' THEN 'Closing' END
            AS auction_type_descr,
        CASE WHEN atime IS NOT NULL THEN CAST(session_date AS TIMESTAMP)
            + to_minutes(CAST(COALESCE(hh, 0) * 60 + COALESCE(mm, 0) AS BIGINT)) END AS auction_time,
        COALESCE(CAST(CAST(CAST(market_t AS FLOAT) AS VARCHAR) AS DOUBLE), 0.0) AS market_imbalance,
        COALESCE(CAST(CAST(CAST(total_t AS FLOAT) AS VARCHAR) AS DOUBLE), 0.0) AS total_imbalance,
        CAST(session_date AS TIMESTAMP)
            + to_milliseconds(CAST(sec_t AS BIGINT) * 1000 + CAST(ms_t AS BIGINT)) AS event_time,
        atime AS auction_text,
        session_date
    FROM feed_lines
    WHERE loaded
)
"""

FEED_COLUMNS_SQL = (
    "message_type, message_type_descr, sequence_number, order_reference_number, exchange_code, "
    "exchange_code_descr, buy_sell_indicator, buy_sell_indicator_descr, shares, stock_symbol, price, date, "
    "system_code, system_code_descr, quote_id, quote_id_descr, event_code, event_code_descr, "
    "expected_sequence_number, auction_type, auction_type_descr, auction_time, market_imbalance, total_imbalance"
)

# The 24-column record of every loadable line.
PARSED_FEED_SQL = FEED_LINES_CTE + f"SELECT {FEED_COLUMNS_SQL} FROM records"

# Every rejected line with its reason.
FEED_REJECTS_SQL = FEED_LINES_CTE + (
    "SELECT source_file, line_no, line, error_message FROM feed_lines WHERE error_message IS NOT NULL"
)

# Lines per file and routing outcome.
ROUTE_COUNTS_SQL = r"""
SELECT source_file,
       CASE WHEN line = '' THEN 'empty'
            WHEN substr(line, 1, 1) IN ('A', 'M', 'D', 'I', 'V') THEN substr(line, 1, 1)
            ELSE 'dropped' END AS route,
       count(*) AS lines
FROM book_lines GROUP BY ALL
"""

# Lines read, loaded, rejected and dropped per file.
LOAD_COUNTS_SQL = FEED_LINES_CTE + """
SELECT source_file, any_value(session_date) AS session_date, count(*) AS lines,
       count(*) FILTER (WHERE loaded) AS loaded,
       count(*) FILTER (WHERE error_message IS NOT NULL) AS rejected,
       count(*) - count(*) FILTER (WHERE loaded) - count(*) FILTER (WHERE error_message IS NOT NULL) AS dropped
FROM feed_lines GROUP BY source_file
"""

_ORDER_RECORD = """
SELECT message_type, sequence_number, order_reference_number, exchange_code, buy_sell_indicator,
       shares, stock_symbol, price, system_code, quote_id
FROM records WHERE route = """

# Loaded add, modify and delete rows, in the order-record columns.
ADD_RECORDS_SQL = FEED_LINES_CTE + _ORDER_RECORD + "'A'"
MODIFY_RECORDS_SQL = FEED_LINES_CTE + _ORDER_RECORD + "'M'"
DELETE_RECORDS_SQL = FEED_LINES_CTE + _ORDER_RECORD + "'D'"

# Loaded imbalance rows.
IMBALANCE_RECORD_SQL = FEED_LINES_CTE + """
SELECT message_type, sequence_number, stock_symbol, price, shares, total_imbalance, market_imbalance,
       auction_type, auction_time, exchange_code, system_code
FROM records WHERE route = 'I'
"""

# Each loaded row's real event time.
EVENT_TIME_SQL = FEED_LINES_CTE + """
SELECT source_file, line_no, message_type, sequence_number, order_reference_number, stock_symbol, event_time
FROM records
"""

# Codes seen in loaded rows, their descriptions and row counts.
CODE_PROFILE_SQL = FEED_LINES_CTE + """
SELECT field, code, any_value(description) AS description, count(*) AS rows FROM (
    SELECT 'message_type' AS field, message_type AS code, message_type_descr AS description FROM records
    UNION ALL SELECT 'exchange_code', exchange_code, exchange_code_descr FROM records
    UNION ALL SELECT 'buy_sell_indicator', buy_sell_indicator, buy_sell_indicator_descr FROM records
    UNION ALL SELECT 'system_code', system_code, system_code_descr FROM records
    UNION ALL SELECT 'quote_id', quote_id, quote_id_descr FROM records
    UNION ALL SELECT 'auction_type', auction_type, auction_type_descr FROM records
) WHERE code IS NOT NULL GROUP BY field, code
"""

# Distinct auction time texts per session date.
AUCTION_TIMES_SQL = FEED_LINES_CTE + """
SELECT session_date, auction_text, any_value(auction_time) AS auction_time, count(*) AS lines
FROM records WHERE route = 'I' GROUP BY session_date, auction_text
"""

# Each order's latest state over add, modify and delete messages.
LATEST_ORDER_STATE_SQL = FEED_LINES_CTE + """
, ordered AS (
    SELECT *, row_number() OVER (PARTITION BY order_reference_number
        ORDER BY event_time DESC, sequence_number DESC, source_file DESC, line_no DESC) AS rn,
        row_number() OVER (PARTITION BY order_reference_number, route IN ('A', 'M')
        ORDER BY event_time DESC, sequence_number DESC, source_file DESC, line_no DESC) AS rn_size,
        count(*) OVER (PARTITION BY order_reference_number) AS messages
    FROM records WHERE route IN ('A', 'M', 'D')
)
SELECT l.order_reference_number, l.stock_symbol, l.route AS last_message_type, l.route = 'D' AS is_deleted,
       s.shares, s.price, l.event_time AS last_event_time, l.messages
FROM (SELECT * FROM ordered WHERE rn = 1) l
LEFT JOIN (SELECT * FROM ordered WHERE rn_size = 1 AND route IN ('A', 'M')) s
  ON l.order_reference_number = s.order_reference_number
"""

# Resting orders per symbol and price level.
BOOK_DEPTH_SQL = (
    "SELECT stock_symbol, price, count(*) AS orders, sum(shares) AS shares, max(last_event_time) AS last_event_time "
    "FROM (" + LATEST_ORDER_STATE_SQL + ") WHERE NOT is_deleted AND price IS NOT NULL GROUP BY stock_symbol, price"
)

# Per symbol and session day: messages per layout, first and last event, price range.
SYMBOL_SESSION_SUMMARY_SQL = FEED_LINES_CTE + """
SELECT stock_symbol, session_date,
       count(*) FILTER (WHERE route = 'A') AS adds,
       count(*) FILTER (WHERE route = 'M') AS modifies,
       count(*) FILTER (WHERE route = 'D') AS deletes,
       count(*) FILTER (WHERE route = 'I') AS imbalances,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       min(price) FILTER (WHERE price <> 0) AS low_price, max(price) FILTER (WHERE price <> 0) AS high_price
FROM records GROUP BY stock_symbol, session_date
"""
