"""DuckDB reference queries for the visit reports, used by the tests to verify job output."""

# DuckDB maps case one character at a time, so expand the sharp s to "ss" first.
_UPPERCASE_NAME = "upper(replace(coalesce(name, 'blank'), 'ß', 'ss')) AS name"

INNER_JOIN = (
    "SELECT user_id, visits, name FROM site_visits JOIN site_users USING (user_id)"
)

LEFT_JOIN = f"""
    SELECT user_id, visits, {_UPPERCASE_NAME}
    FROM site_visits LEFT JOIN site_users USING (user_id)"""

RIGHT_JOIN = """
    SELECT user_id, coalesce(visits, 0) AS visits, name
    FROM site_visits RIGHT JOIN site_users USING (user_id)"""

FULL_JOIN = f"""
    SELECT user_id, coalesce(visits, 0) AS visits, {_UPPERCASE_NAME}
    FROM site_visits FULL JOIN site_users USING (user_id)"""

JOIN_AUDIT = f"""
    SELECT (SELECT count(DISTINCT user_id) FROM ({INNER_JOIN})) AS matched_ids,
           (SELECT count(*) FROM site_visits WHERE user_id IS NULL) AS anonymous_rows,
           (SELECT count(user_id) FROM site_visits ANTI JOIN site_users USING (user_id))
               AS orphan_rows,
           (SELECT count(*) FROM site_users ANTI JOIN site_visits USING (user_id)) AS idle_rows,
           (SELECT count(*) FROM ({INNER_JOIN})) AS inner_rows,
           (SELECT count(*) FROM ({LEFT_JOIN})) AS left_rows,
           (SELECT count(*) FROM ({RIGHT_JOIN})) AS right_rows,
           (SELECT count(*) FROM ({FULL_JOIN})) AS full_rows,
           ((SELECT count(*) FROM site_visits)::HUGEINT * (SELECT count(*) FROM site_users))
               ::DECIMAL(38, 0) AS cartesian_rows"""

MONTH_GRID = """
    WITH reports AS (
        SELECT user_id, visits, date_trunc('month', counted_at)::DATE AS month_start
        FROM site_visits WHERE counted_at IS NOT NULL
    ),
    grid AS (
        SELECT user_id, unnest((SELECT list(DISTINCT month_start) FROM reports)) AS month_start
        FROM (SELECT DISTINCT user_id FROM site_users)
    )
    SELECT user_id, month_start, coalesce(sum(visits), 0)::BIGINT AS visits
    FROM grid LEFT JOIN reports USING (user_id, month_start) GROUP BY 1, 2"""

VISIT_RANKING = """
    WITH totals AS (
        SELECT user_id, name, coalesce(sum(visits), 0)::BIGINT AS total_visits
        FROM (SELECT user_id, coalesce(min(name), 'blank') AS name FROM site_users GROUP BY 1)
        LEFT JOIN site_visits USING (user_id) GROUP BY 1, 2
    )
    SELECT row_number() OVER ranked AS position, *,
           (sum(total_visits) OVER ranked)::BIGINT AS running_visits
    FROM totals WINDOW ranked AS (ORDER BY total_visits DESC, user_id)"""

RETENTION = """
    WITH seen AS (
        SELECT DISTINCT user_id, date_trunc('month', counted_at)::DATE AS month_start,
               date_trunc('month', min(counted_at) OVER (PARTITION BY user_id))::DATE AS cohort
        FROM site_visits WHERE user_id IS NOT NULL AND visits > 0 AND counted_at IS NOT NULL
    ),
    sizes AS (SELECT cohort, count(DISTINCT user_id) AS members FROM seen GROUP BY cohort)
    SELECT cohort, date_diff('month', cohort, month_start)::INT AS months_later,
           count(*) AS visitors, count(*) / members AS share
    FROM seen JOIN sizes USING (cohort) GROUP BY cohort, months_later, members"""
