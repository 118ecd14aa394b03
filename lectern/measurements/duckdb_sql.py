"""DuckDB reference queries for the measurement reports, used by tests to verify job output."""

TOTALS = """
    SELECT fsum(value) AS total, count(*) AS row_count, count(value) AS value_count
    FROM measurements"""

ROOTS = """
    SELECT measurement_id, value,
           CASE WHEN value < 0 THEN 'NaN'::DOUBLE ELSE sqrt(value) END AS root
    FROM measurements"""
