"""The log reports restated in plain DuckDB SQL. The tests compare the jobs with these."""

RECORD_CTES = r"""
    parsed AS (
        SELECT *, CASE WHEN regexp_full_match(
                           datetime, ' *\d{4}-\d\d?-\d\d? ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *'
                       ) AND NOT starts_with(trim(datetime), '0000')
                       THEN try_cast(trim(datetime) AS TIMESTAMP) END AS logged_at
        FROM log_records
    ),
    dated AS (SELECT DISTINCT * FROM parsed WHERE logged_at IS NOT NULL),
    faults AS (SELECT * FROM dated WHERE level IN ('ERROR', 'FATAL'))"""

_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

_MESSAGE_PARTS_CTE = rf"""
    parts AS (
        SELECT message_id, unnest(regexp_extract(
            message,
            '(?s)^([A-Z]+): (Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday) \d\d? '
                || '(?:{_MONTHS}) ([01]\d|2[0-3])[0-5]\d(?: (.*))?$',
            ['level', 'weekday', 'hour', 'details']
        ))
        FROM log_messages
    )"""

MONTH_REPORT = f"""
    WITH {RECORD_CTES},
    counts AS (
        SELECT nullif(level, '') AS level, month(logged_at) AS monthnum,
               monthname(logged_at) AS month, count(*) AS total
        FROM parsed GROUP BY 1, 2, 3
    )
    SELECT row_number() OVER (ORDER BY monthnum NULLS FIRST, level NULLS FIRST)::INT AS position,
           level, month, total
    FROM counts ORDER BY position"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"nullif(count(*) FILTER (monthname(logged_at) = '{month}'), 0) AS {month.lower()}"
    for month in _MONTHS.split("|")
)

MONTH_PIVOT = f"""
    WITH {RECORD_CTES}
    SELECT nullif(level, '') AS level, {_MONTH_PIVOT_COLUMNS},
           nullif(count(*) FILTER (logged_at IS NULL), 0) AS undated
    FROM parsed GROUP BY 1"""

MONTH_TOTALS = f"""
    WITH {RECORD_CTES}
    SELECT level, monthname(logged_at) AS month, count(*) AS total
    FROM parsed WHERE level IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2"""

LEVEL_COUNTS = """
    SELECT row_number() OVER (ORDER BY level NULLS FIRST)::INT AS position,
           level, count(datetime) AS total
    FROM log_records GROUP BY level ORDER BY position"""

MONTH_LABELS = f"""
    WITH {RECORD_CTES}
    SELECT record_id, level, monthname(logged_at) AS month, month(logged_at)::INT AS monthnum
    FROM parsed"""

CALENDAR_ROLLUP = f"""
    WITH {RECORD_CTES}
    SELECT 'month' AS grain, level, year(logged_at)::INT AS year,
           month(logged_at)::INT AS monthnum, count(*) AS total
    FROM dated GROUP BY 2, 3, 4
    UNION ALL SELECT 'year', level, year(logged_at)::INT, NULL, count(*) FROM dated GROUP BY 2, 3
    UNION ALL SELECT 'level', level, NULL, NULL, count(*) FROM dated GROUP BY 2
    UNION ALL SELECT 'all', NULL, NULL, NULL, count(*) FROM dated"""

LOAD_SUMMARY = f"""
    WITH {RECORD_CTES}
    SELECT CASE WHEN logged_at IS NULL THEN 'bad_time'
                WHEN coalesce(level, '') = '' THEN 'no_level' ELSE 'loaded' END AS outcome,
           date_trunc('month', logged_at)::DATE AS month_start,
           count(DISTINCT record_id) AS records,
           min(logged_at) AS first_at, max(logged_at) AS last_at
    FROM parsed GROUP BY 1, 2"""

MERGED_MONTH_COUNTS = f"""
    WITH {RECORD_CTES}
    SELECT level, date_trunc('month', logged_at)::DATE AS month_start, count(*) AS total,
           count(DISTINCT year(received_at))::INT AS batches, max(received_at) AS last_received_at
    FROM dated GROUP BY 1, 2"""

DAILY_ERROR_RATE = f"""
    WITH {RECORD_CTES},
    daily AS (
        SELECT logged_at::DATE AS log_date, count(*) AS records,
               count(*) FILTER (level IN ('ERROR', 'FATAL')) AS errors
        FROM dated GROUP BY 1
    )
    SELECT *, errors / records AS error_rate,
           sum(errors) OVER seven / sum(records) OVER seven AS error_rate_7d
    FROM daily WINDOW seven AS (ORDER BY log_date RANGE INTERVAL 6 DAYS PRECEDING)"""

ERROR_SPIKES = f"""
    WITH {RECORD_CTES},
    hourly AS (
        SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS errors
        FROM faults GROUP BY 1
    )
    SELECT *, coalesce(sum(errors) OVER (
               ORDER BY hour_start
               RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
           ), 0)::BIGINT AS week_errors
    FROM hourly QUALIFY errors >= 5 AND errors * 168 > 5 * week_errors"""

ERROR_BURSTS = f"""
    WITH {RECORD_CTES},
    gaps AS (
        SELECT *, epoch(logged_at) - epoch(lag(logged_at) OVER in_time) > 300 AS opens
        FROM faults WHERE source IS NOT NULL
        WINDOW in_time AS (PARTITION BY source ORDER BY logged_at, record_id)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY source ORDER BY logged_at) AS burst
        FROM gaps
    )
    SELECT source, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS errors,
           count(*) FILTER (level = 'FATAL') AS fatals
    FROM numbered GROUP BY source, burst HAVING count(*) >= 3"""

FATAL_CONTEXT = f"""
    WITH {RECORD_CTES},
    fatals AS (SELECT * FROM dated WHERE level = 'FATAL' AND source IS NOT NULL),
    warnings AS (
        SELECT source, logged_at, max(record_id) AS record_id
        FROM dated WHERE level = 'WARN' GROUP BY 1, 2
    )
    SELECT f.record_id, f.source, f.logged_at AS fatal_at, w.record_id AS warn_record_id,
           date_diff('second', w.logged_at, f.logged_at) AS seconds_since_warn,
           (SELECT count(*) FROM dated e
            WHERE e.level = 'ERROR' AND e.source = f.source AND e.logged_at < f.logged_at
              AND e.logged_at >= f.logged_at - INTERVAL 600 SECONDS) AS recent_errors
    FROM fatals f ASOF LEFT JOIN warnings w ON f.source = w.source AND f.logged_at > w.logged_at"""

ARRIVAL_DELAY = f"""
    WITH {RECORD_CTES},
    compared AS (
        SELECT source, date_diff('microsecond', logged_at, received_at) / 1e6 AS delay,
               logged_at < max(logged_at) OVER (PARTITION BY source ORDER BY record_id) AS overtaken
        FROM dated
    )
    SELECT source, count(*) AS records, count(*) FILTER (delay > 60) AS late,
           count(*) FILTER (delay < 0) AS early, max(delay) AS max_delay,
           count(*) FILTER (overtaken) AS out_of_order
    FROM compared GROUP BY source"""

SOURCE_SILENCES = """
    SELECT source, lag(received_at) OVER (whole ORDER BY received_at) AS silent_from,
           received_at AS silent_until,
           date_diff('microsecond', silent_from, received_at) / 1e6 AS seconds,
           date_diff('microsecond', min(received_at) OVER whole, max(received_at) OVER whole)
               / 1e6 / (count(*) OVER whole - 1) AS mean_gap
    FROM (SELECT DISTINCT * FROM log_records WHERE source IS NOT NULL)
    WINDOW whole AS (PARTITION BY source) QUALIFY seconds > 3600 AND seconds > 8 * mean_gap"""

MESSAGE_LEVEL_COUNTS = """
    SELECT split_part(message, ':', 1) AS level, count(*) AS total
    FROM log_messages WHERE message IS NOT NULL GROUP BY 1"""

MESSAGE_WORDS = """
    SELECT * FROM (SELECT message_id, unnest(string_split(message, ' ')) AS word FROM log_messages)
    WHERE length(word) > 1"""

MESSAGE_WEEKDAY_HOURS = f"""
    WITH {_MESSAGE_PARTS_CTE}
    SELECT nullif(level, '') AS level, nullif(weekday, '') AS weekday,
           try_cast(hour AS INT) AS hour_of_day, count(*) AS total
    FROM parts GROUP BY 1, 2, 3"""

MESSAGE_TOP_PATTERNS = rf"""
    WITH {_MESSAGE_PARTS_CTE},
    counts AS (
        SELECT level, regexp_replace(details, '\d+', '#', 'g') AS pattern, count(*) AS total,
               min(message_id) AS first_message_id
        FROM parts WHERE details <> '' GROUP BY 1, 2
    )
    SELECT level,
           row_number() OVER (PARTITION BY level ORDER BY total DESC, pattern)::INT AS position,
           pattern, total, first_message_id
    FROM counts QUALIFY position <= 20"""
