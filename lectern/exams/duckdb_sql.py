"""DuckDB reference queries for the exam reports. Tests compare job output against these."""

INTEGER_PATTERN = r"' *[+-]?\d{1,9} *'"
_DECIMAL_PATTERN = r"' *[+-]?\d{1,9}(\.\d+)? *'"

_RESULTS_CTES = f"""
    exam_file AS (
        SELECT result_id, student_id, nullif(subject, '') AS subject, nullif(year, '') AS year,
               nullif(score, '') AS score, nullif(grade, '') AS grade
        FROM exam_results
    ),
    typed AS (
        SELECT result_id, student_id, subject, grade, year AS year_text,
               CASE WHEN regexp_full_match(year, {INTEGER_PATTERN}) THEN year::INT END AS year,
               CASE WHEN regexp_full_match(score, {INTEGER_PATTERN}) THEN score::INT END AS score,
               CASE WHEN regexp_full_match(score, {_DECIMAL_PATTERN}) THEN score::DECIMAL(18, 9) END AS mark
        FROM exam_results
    ),
    scored AS (
        SELECT * FROM typed WHERE subject IS NOT NULL AND year IS NOT NULL AND score IS NOT NULL
    )"""

_FIELD_TEMPLATE = (
    """nullif(regexp_replace(fields[{place}], '^"(.*)"$', '\\1'), '') AS {name}"""
)
_FIELD_EXPRESSIONS = ", ".join(
    _FIELD_TEMPLATE.format(place=position, name=name)
    for position, name in enumerate(
        ("student_id", "subject", "year", "score", "grade"), start=1
    )
)
UPLOAD_CTES = f"""
    uploads AS (
        SELECT file_id, line_no, {_FIELD_EXPRESSIONS}
        FROM (
            SELECT *, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS fields
            FROM exam_uploads WHERE line_no <> 1 AND trim(line, ' ') <> ''
        )
    )"""

_MODERN_ART_FROM_2007 = (
    "SELECT result_id FROM typed WHERE subject = 'Modern Art' AND year >= 2007"
)
_CELL_STATISTICS = """round(avg(mark)::DECIMAL(38, 10), 2)::DOUBLE AS average,
                      round(stddev_samp(mark), 2) AS std"""

TEXT_YEAR_FILTER = f"""
    WITH {_RESULTS_CTES} SELECT * FROM exam_file WHERE subject = 'Modern Art' AND year >= '2007'"""

NUMERIC_YEAR_FILTER = f"""
    WITH {_RESULTS_CTES} SELECT * FROM exam_file WHERE result_id IN ({_MODERN_ART_FROM_2007})"""

PREVIEW = f"""
    WITH {_RESULTS_CTES}
    SELECT row_number() OVER (ORDER BY result_id)::INT AS position, *
    FROM exam_results WHERE result_id IN ({_MODERN_ART_FROM_2007}) ORDER BY position LIMIT 10"""

PASS_FLAG = f"WITH {_RESULTS_CTES} SELECT *, coalesce(score = 'A+', false) AS pass FROM exam_file"

FRENCH_SCORES = "SELECT DISTINCT score FROM exam_results WHERE subject = 'French'"

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
           count(*) FILTER ({column} IS NULL) AS null_count,
           count(*) FILTER ({column} = '') AS empty_count,
           count(*) FILTER (regexp_full_match({column}, {INTEGER_PATTERN})) AS numeric_count,
           count(DISTINCT {column}) AS distinct_count
    FROM exam_results""" for column in ("subject", "year", "score", "grade"))

_YEAR_CELLS = ", ".join(
    f"max({measure}) FILTER (year_text = '{year}') AS {measure}_{year}"
    for year in range(2004, 2012)
    for measure in ("average", "std")
)

YEAR_PIVOT = f"""
    WITH {_RESULTS_CTES},
    cells AS (
        SELECT nullif(subject, '') AS subject, year_text, {_CELL_STATISTICS}
        FROM typed GROUP BY 1, 2
    )
    SELECT subject, {_YEAR_CELLS} FROM cells GROUP BY subject"""

DISCOVERED_YEAR_CELLS = f"""
    WITH {_RESULTS_CTES},
    grid AS (
        SELECT subject, unnest((SELECT list(DISTINCT year) FROM typed WHERE year IS NOT NULL))
                        AS year
        FROM (SELECT DISTINCT subject FROM typed)
    )
    SELECT grid.subject, grid.year, {_CELL_STATISTICS}
    FROM grid
    LEFT JOIN typed ON grid.subject IS NOT DISTINCT FROM typed.subject AND grid.year = typed.year
    GROUP BY 1, 2"""

SCORE_RANGE = f"""
    WITH {_RESULTS_CTES}
    SELECT nullif(subject, '') AS subject, trunc(max(mark))::INT AS max_score,
           trunc(min(mark))::INT AS min_score
    FROM typed GROUP BY 1"""

GRADE_GROUPS = f"""
    WITH {_RESULTS_CTES}
    SELECT row_number() OVER (ORDER BY subject NULLS FIRST, count(*), min(result_id))::INT
               AS position,
           count(*) AS total, subject, first(year ORDER BY result_id) AS year
    FROM exam_file GROUP BY subject, grade ORDER BY position"""

SUBJECT_TRENDS = f"""
    WITH {_RESULTS_CTES},
    yearly AS (
        SELECT subject, year, count(*) AS results, avg(score) AS average,
               count(*) FILTER (grade = 'A+') / count(*) AS top_share
        FROM typed WHERE subject IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2
    )
    SELECT y.*, p.average AS previous_average, p.top_share AS previous_top_share
    FROM yearly y LEFT JOIN yearly p ON p.subject = y.subject AND p.year = y.year - 1"""

SCORE_QUARTILES = f"""
    WITH {_RESULTS_CTES}
    SELECT subject, year, count(*) AS results, quantile_cont(score, 0.25) AS q1,
           quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3
    FROM scored GROUP BY 1, 2"""

SCORE_RANKS = f"""
    WITH {_RESULTS_CTES}
    SELECT result_id, subject, year, score,
           rank() OVER (PARTITION BY subject, year ORDER BY score DESC) AS score_rank,
           cume_dist() OVER (PARTITION BY subject, year ORDER BY score) AS share_at_or_below
    FROM scored"""

TOP_STUDENTS = f"""
    WITH {_RESULTS_CTES}
    SELECT subject, year, student_id, max(score) AS best_score,
           rank() OVER (PARTITION BY subject, year ORDER BY max(score) DESC)::INT AS place
    FROM scored WHERE student_id IS NOT NULL GROUP BY 1, 2, 3 QUALIFY place <= 3"""

TRANSCRIPTS = f"""
    WITH {_RESULTS_CTES},
    attempts AS (
        SELECT *, row_number() OVER (
                   PARTITION BY student_id, subject ORDER BY year DESC, result_id DESC
               ) = 1 AS is_final
        FROM scored WHERE student_id IS NOT NULL
    )
    SELECT student_id, count(*) AS attempts,
           list(subject ORDER BY subject) FILTER (is_final) AS subjects,
           avg(score) FILTER (is_final) AS average,
           first(subject ORDER BY score DESC, subject) FILTER (is_final) AS best_subject,
           min(year) AS first_year, max(year) AS last_year
    FROM attempts GROUP BY student_id"""

SUBJECT_CORRELATIONS = f"""
    WITH {_RESULTS_CTES},
    best AS (
        SELECT student_id, subject, max(score) AS mark
        FROM typed WHERE score BETWEEN 0 AND 100 GROUP BY 1, 2
    )
    SELECT a.subject AS subject_a, b.subject AS subject_b, count(*) AS students,
           CASE WHEN min(a.mark) < max(a.mark) AND min(b.mark) < max(b.mark)
                THEN round(corr(a.mark, b.mark), 9) END AS correlation
    FROM best a JOIN best b ON a.student_id = b.student_id AND a.subject < b.subject
    GROUP BY 1, 2 HAVING count(*) >= 10"""

VALIDATION_OUTCOMES = f"""
    WITH {_RESULTS_CTES}
    SELECT result_id,
           CASE WHEN f.student_id IS NULL THEN 'no_student'
                WHEN f.subject IS NULL THEN 'no_subject'
                WHEN coalesce(t.year, 0) NOT BETWEEN 1000 AND 9999 THEN 'bad_year'
                WHEN coalesce(t.score, -1) NOT BETWEEN 0 AND 100 THEN 'bad_score'
                WHEN result_id > min(result_id) OVER (
                    PARTITION BY f.student_id, f.subject, f.year, f.score, f.grade
                ) THEN 'repeat'
                ELSE 'ok' END AS outcome
    FROM exam_file f JOIN typed t USING (result_id)"""

UPLOADED_ROWS = f"WITH {UPLOAD_CTES} SELECT * EXCLUDE (line_no) FROM uploads"

MERGED_RESULTS = f"""
    WITH {_RESULTS_CTES}, {UPLOAD_CTES},
    offers AS (
        SELECT student_id::VARCHAR AS student_id, subject, year, score, grade,
               false AS uploaded, result_id AS major, 0 AS minor
        FROM exam_file
        UNION ALL
        SELECT student_id, subject, year, score, grade, true, file_id, line_no FROM uploads
    )
    SELECT student_id, subject, year,
           last(score ORDER BY uploaded, major, minor) AS score,
           last(grade ORDER BY uploaded, major, minor) AS grade,
           CASE WHEN bool_and(uploaded) THEN 'inserted'
                WHEN bool_or(uploaded) THEN 'updated' ELSE 'kept' END AS status
    FROM offers WHERE student_id IS NOT NULL AND subject IS NOT NULL AND year IS NOT NULL
    GROUP BY 1, 2, 3"""

RESULT_HISTORY = f"""
    WITH {_RESULTS_CTES}, {UPLOAD_CTES},
    reports AS (
        SELECT student_id::VARCHAR AS student_id, subject, year, score, grade,
               NULL::BIGINT AS file_id, result_id AS place
        FROM exam_file
        UNION ALL
        SELECT student_id, subject, year, score, grade, file_id, line_no FROM uploads
    ),
    marked AS (
        SELECT *, row_number() OVER in_turn AS turn,
               turn = 1 OR score IS DISTINCT FROM lag(score) OVER in_turn
                        OR grade IS DISTINCT FROM lag(grade) OVER in_turn AS opens
        FROM reports WHERE student_id IS NOT NULL AND subject IS NOT NULL AND year IS NOT NULL
        WINDOW in_turn AS (
            PARTITION BY student_id, subject, year ORDER BY file_id NULLS FIRST, place
        )
    ),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (sitting ORDER BY turn) AS version,
               count(*) FILTER (opens) OVER sitting AS versions
        FROM marked WINDOW sitting AS (PARTITION BY student_id, subject, year)
    )
    SELECT student_id, subject, year, version, score, grade, count(*) AS reports,
           max(file_id) FILTER (opens) AS from_file_id, version = max(versions) AS is_current
    FROM numbered GROUP BY 1, 2, 3, 4, 5, 6"""

UPLOAD_SCHEMAS = r"""
    WITH lines AS (
        SELECT file_id, line_no, regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS fields
        FROM exam_uploads WHERE trim(line, ' ') <> ''
    ),
    widths AS (SELECT file_id, max(len(fields)) AS width FROM lines GROUP BY file_id),
    places AS (SELECT file_id, unnest(generate_series(1, width))::INT AS position FROM widths),
    cells AS (
        SELECT *, nullif(regexp_replace(fields[position], '^"(.*)"$', '\1'), '') AS field,
               CASE WHEN line_no <> 1 THEN field END AS value
        FROM lines JOIN places USING (file_id)
    )
    SELECT file_id, position, max(field) FILTER (line_no = 1) AS column_name,
           count(*) FILTER (line_no <> 1) AS records, count(value) AS filled,
           count(*) FILTER (regexp_full_match(value, ' *[+-]?\d+(\.\d+)? *')) AS numbers,
           CASE WHEN filled = 0 THEN 'empty' WHEN numbers < filled THEN 'text'
                WHEN bool_or(contains(value, '.')) THEN 'decimal' ELSE 'integer' END AS value_type
    FROM cells GROUP BY file_id, position"""

SUBJECT_COMBINATIONS = """
    WITH RECURSIVE taken AS (
        SELECT DISTINCT student_id, subject FROM exam_results
        WHERE student_id IS NOT NULL AND subject <> ''
    ),
    everyone AS (SELECT count(DISTINCT student_id) AS n FROM taken),
    takers AS (SELECT subject, list(student_id) AS ids FROM taken GROUP BY subject),
    sets AS (
        SELECT [subject] AS subjects, ids FROM takers
        UNION ALL
        SELECT list_append(s.subjects, t.subject), list_intersect(s.ids, t.ids)
        FROM sets s JOIN takers t ON t.subject > s.subjects[-1], everyone
        WHERE len(list_intersect(s.ids, t.ids)) * 100 >= greatest(1000, n)
    )
    SELECT subjects, len(subjects)::INT AS subject_count, len(ids) AS students,
           len(ids) / n AS share
    FROM sets, everyone WHERE len(subjects) > 1"""

RESIT_GAINS = f"""
    WITH {_RESULTS_CTES},
    yearly AS (
        SELECT subject, student_id, year, max(score) AS best FROM scored
        WHERE student_id IS NOT NULL AND score BETWEEN 0 AND 100 GROUP BY 1, 2, 3
    ),
    gains AS (
        SELECT subject,
               CASE WHEN count(*) > 1 THEN arg_max(best, year) - arg_min(best, year) END AS gain
        FROM yearly GROUP BY subject, student_id
    )
    SELECT subject, count(*) AS students, count(gain) AS resitters,
           count(*) FILTER (gain > 0) AS improved, avg(gain) AS average_gain
    FROM gains GROUP BY subject"""

GRADE_MISMATCHES = f"""
    WITH {_RESULTS_CTES},
    graded AS (
        SELECT *, mode(grade) OVER (PARTITION BY subject, score) AS usual_grade
        FROM typed WHERE subject IS NOT NULL AND grade <> '' AND score BETWEEN 0 AND 100
    )
    SELECT result_id, subject, score, grade, usual_grade,
           avg((grade = usual_grade)::INT) OVER (PARTITION BY subject, score) AS usual_share
    FROM graded QUALIFY usual_share > 0.5 AND grade <> usual_grade"""
