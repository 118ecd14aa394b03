"""DuckDB batch queries that compute each streaming job's expected final output for the tests."""

from lectern.exams import duckdb_sql as exam_sql
from lectern.logs import duckdb_sql as log_sql
from lectern.subtitles import duckdb_sql as subtitle_sql

MESSAGE_LEVEL_COUNTS = log_sql.MESSAGE_LEVEL_COUNTS

ERROR_BURSTS = log_sql.ERROR_BURSTS

HOURLY_COUNTS = f"""
    WITH {log_sql.RECORD_CTES}
    SELECT date_trunc('hour', logged_at) AS hour_start, level, count(*) AS total
    FROM parsed WHERE logged_at IS NOT NULL GROUP BY 1, 2"""

FIRST_DELIVERIES = f"""
    WITH {log_sql.RECORD_CTES}
    SELECT DISTINCT record_id, source, level, logged_at, received_at FROM parsed"""

TOP_KEYWORDS = f"""
    WITH {subtitle_sql.WORD_CTES}
    SELECT row_number() OVER (ORDER BY total DESC, word)::INT AS position, word, total
    FROM word_totals WHERE word NOT IN {subtitle_sql.STOP_WORDS_SUBQUERY} ORDER BY position LIMIT 50"""

UPLOAD_STATISTICS = f"""
    WITH {exam_sql.UPLOAD_CTES},
    marks AS (
        SELECT subject,
               CASE WHEN regexp_full_match(score, {exam_sql.INTEGER_PATTERN}) THEN score::INT END AS score
        FROM uploads
    )
    SELECT subject, count(*) AS results, count(score) AS scored, min(score) AS min_score,
           max(score) AS max_score, avg(score) AS average
    FROM marks GROUP BY subject"""

VISIT_TOTALS = """
    SELECT user_id,
           coalesce((SELECT min(name) FROM site_users u WHERE u.user_id = v.user_id), 'blank')
               AS name,
           count(*) AS reports, coalesce(sum(visits), 0)::BIGINT AS total_visits,
           max(counted_at) AS last_counted_at
    FROM site_visits v WHERE user_id IS NOT NULL GROUP BY user_id"""
