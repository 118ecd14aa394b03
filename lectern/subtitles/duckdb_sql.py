"""DuckDB reference queries for the subtitle reports, used by the tests to verify job output."""

_CLEANED_LINE_EXPR = r"lower(regexp_replace(line, '[^a-zA-Z \t-\r]', '', 'g'))"
_IS_SPOKEN_EXPR = "regexp_matches(line, '[a-zA-Z]')"
STOP_WORDS_SUBQUERY = "(SELECT word FROM boring_words)"

WORD_CTES = f"""
    words AS (
        SELECT * FROM (
            SELECT file_id, course_id, unnest(string_split({_CLEANED_LINE_EXPR}, ' ')) AS word
            FROM subtitle_lines WHERE {_IS_SPOKEN_EXPR}
        ) WHERE length(word) > 3
    ),
    word_totals AS (SELECT word, count(*) AS total FROM words GROUP BY word),
    course_words AS (
        SELECT course_id, word, count(*) AS total, count(*) OVER (PARTITION BY word) AS courses
        FROM words WHERE course_id IS NOT NULL GROUP BY course_id, word
    ),
    word_spread AS (
        SELECT word, sum(total)::BIGINT AS total, count(*) AS courses,
               count(*) = (SELECT count(DISTINCT course_id) FROM subtitle_lines) AS universal
        FROM course_words GROUP BY word
    )"""

_RELATED_COURSES_CTES = """
    signatures AS (
        SELECT course_id, word FROM course_words
        QUALIFY row_number() OVER (PARTITION BY course_id ORDER BY total / courses DESC, word) <= 10
    ),
    related AS (
        SELECT a.course_id AS course_a, b.course_id AS course_b,
               count(*)::INT AS shared_count, list(a.word ORDER BY a.word) AS shared_words
        FROM signatures a JOIN signatures b ON a.word = b.word AND a.course_id < b.course_id
        GROUP BY 1, 2 HAVING count(*) >= 3
    )"""

TOP_WORDS = f"""
    WITH {WORD_CTES}
    SELECT row_number() OVER (ORDER BY total DESC, word)::INT AS position, word, total
    FROM word_totals ORDER BY position LIMIT 50"""

CLEAN_LINES = f"SELECT file_id, line_no, {_CLEANED_LINE_EXPR} AS cleaned FROM subtitle_lines WHERE {_IS_SPOKEN_EXPR}"

SORTED_VOCABULARY = f"""
    WITH {WORD_CTES}
    SELECT word, total, row_number() OVER (ORDER BY word) AS word_position,
           row_number() OVER (ORDER BY total DESC, word) AS count_position
    FROM word_totals ORDER BY word_position"""

KEYWORDS = f"WITH {WORD_CTES} SELECT word, total FROM word_totals WHERE word NOT IN {STOP_WORDS_SUBQUERY}"

BORING_HITS = f"WITH {WORD_CTES} SELECT word, total FROM word_totals WHERE word IN {STOP_WORDS_SUBQUERY}"

UNIVERSAL_WORDS = (
    f"WITH {WORD_CTES} SELECT word, total FROM word_spread WHERE universal"
)

SPECIFIC_WORDS = f"""
    WITH {WORD_CTES} SELECT word, total, courses FROM word_spread WHERE NOT universal"""

REFRESH_VERDICTS = f"""
    WITH {WORD_CTES},
    candidates AS (SELECT word FROM boring_words UNION SELECT word FROM word_spread WHERE universal)
    SELECT word, coalesce(courses, 0) AS courses,
           CASE WHEN universal AND word IN {STOP_WORDS_SUBQUERY} THEN 'keep'
                WHEN universal THEN 'add' ELSE 'drop' END AS verdict
    FROM candidates LEFT JOIN word_spread USING (word)"""

COURSE_TOP_KEYWORDS = f"""
    WITH {WORD_CTES}
    SELECT course_id,
           row_number() OVER (PARTITION BY course_id ORDER BY total DESC, word)::INT AS position,
           word, total
    FROM course_words WHERE word NOT IN {STOP_WORDS_SUBQUERY} QUALIFY position <= 10"""

DISTINCTIVE_WORDS = f"""
    WITH {WORD_CTES},
    scored AS (
        SELECT *, total * ln((SELECT count(DISTINCT course_id) FROM subtitle_lines) / courses)
                  AS score
        FROM course_words WHERE word NOT IN (SELECT word FROM word_spread WHERE universal)
    )
    SELECT course_id,
           row_number() OVER (PARTITION BY course_id ORDER BY round(score, 6) DESC, word)::INT
               AS position,
           word, total, courses, score
    FROM scored QUALIFY position <= 10"""

TEXT_PROFILE = f"""
    WITH {WORD_CTES},
    sizes AS (
        SELECT course_id, count(DISTINCT file_id) AS files, count(*) AS line_count,
               count(*) - count(DISTINCT (file_id, line_no)) AS repeated_lines
        FROM subtitle_lines GROUP BY course_id
    ),
    speech AS (
        SELECT course_id, count(*) AS word_count, count(DISTINCT word) AS distinct_words,
               avg((word IN {STOP_WORDS_SUBQUERY})::INT) AS boring_share
        FROM words GROUP BY course_id
    )
    SELECT sizes.*, coalesce(word_count, 0) AS word_count,
           coalesce(distinct_words, 0) AS distinct_words, boring_share
    FROM sizes LEFT JOIN speech ON sizes.course_id IS NOT DISTINCT FROM speech.course_id"""

SOURCE_KEYWORDS = rf"""
    WITH usable AS (SELECT * FROM documents WHERE source IS NOT NULL AND text IS NOT NULL),
    lines AS (SELECT source, unnest(regexp_split_to_array(text, '\r\n|\n|\r')) AS line FROM usable),
    pieces AS (
        SELECT source, unnest(string_split({_CLEANED_LINE_EXPR}, ' ')) AS word FROM lines WHERE {_IS_SPOKEN_EXPR}
    ),
    counts AS (
        SELECT source, word, count(*) AS total, count(*) OVER (PARTITION BY word) AS sources
        FROM pieces WHERE length(word) > 3 GROUP BY source, word
    )
    SELECT source,
           row_number() OVER (PARTITION BY source ORDER BY total DESC, word)::INT AS position,
           word, total
    FROM counts WHERE sources < (SELECT count(DISTINCT source) FROM usable)
    QUALIFY position <= 50"""

SEARCH_INDEX = f"""
    WITH {WORD_CTES},
    file_counts AS (
        SELECT word, count(DISTINCT file_id) AS files
        FROM words WHERE course_id IS NOT NULL GROUP BY word
    )
    SELECT word, sum(total)::BIGINT AS total, files,
           list(course_id ORDER BY course_id) AS course_ids,
           first(course_id ORDER BY course_words.total DESC, course_id) AS top_course_id
    FROM course_words JOIN file_counts USING (word)
    WHERE word NOT IN {STOP_WORDS_SUBQUERY} GROUP BY word, files"""

KEY_PHRASES = f"""
    WITH split AS (
        SELECT course_id, regexp_extract_all({_CLEANED_LINE_EXPR}, '[^ ]+') AS pieces
        FROM subtitle_lines WHERE {_IS_SPOKEN_EXPR}
    ),
    pairs AS (
        SELECT course_id, unnest(pieces) AS first_word, unnest(pieces[2:]) AS second_word FROM split
    )
    SELECT first_word, second_word, count(*) AS total, count(DISTINCT course_id) AS courses
    FROM pairs
    WHERE length(first_word) > 3 AND first_word NOT IN {STOP_WORDS_SUBQUERY}
      AND length(second_word) > 3 AND second_word NOT IN {STOP_WORDS_SUBQUERY}
    GROUP BY first_word, second_word HAVING count(*) >= 3"""

CUES = r"""
    WITH marked AS (
        SELECT DISTINCT *, regexp_full_match(line, '[ \t]*') AS is_blank,
               regexp_full_match(line, '\d\d:\d\d:\d\d,\d{3} --> \d\d:\d\d:\d\d,\d{3}') AS is_timing
        FROM subtitle_lines
    ),
    sections AS (
        SELECT *, sum((is_blank OR is_timing)::INT) OVER (PARTITION BY file_id ORDER BY line_no)
                  AS section
        FROM marked
    ),
    spoken AS (
        SELECT file_id, section, string_agg(line, ' ' ORDER BY line_no) AS speech
        FROM sections WHERE NOT (is_blank OR is_timing) GROUP BY file_id, section
    ),
    timings AS (
        SELECT *, try_cast(regexp_extract_all(line, '\d+') AS BIGINT[]) AS t
        FROM sections WHERE is_timing
    )
    SELECT file_id, line_no, course_id,
           t[1] * 3600000 + t[2] * 60000 + t[3] * 1000 + t[4] AS start_ms,
           t[5] * 3600000 + t[6] * 60000 + t[7] * 1000 + t[8] AS end_ms,
           coalesce(speech, '') AS speech
    FROM timings LEFT JOIN spoken USING (file_id, section)"""

KEYWORD_MOMENTS = f"""
    WITH pieces AS (
        SELECT file_id, start_ms, unnest(string_split({_CLEANED_LINE_EXPR}, ' ')) AS word
        FROM (SELECT *, speech AS line FROM ({CUES})) WHERE {_IS_SPOKEN_EXPR}
    )
    SELECT word, file_id, count(*) AS total, min(start_ms) AS first_ms, max(start_ms) AS last_ms
    FROM pieces WHERE length(word) > 3 AND word NOT IN {STOP_WORDS_SUBQUERY} GROUP BY word, file_id"""

LESSON_PACING = f"""
    WITH shown AS (SELECT file_id, end_ms - start_ms AS ms, length(speech) AS chars FROM ({CUES}))
    SELECT file_id, count(*) AS cues, count(*) FILTER (ms <= 0) AS mistimed,
           count(*) FILTER (ms > 0 AND chars * 1000 > ms * 20) AS rushed,
           sum(greatest(ms, 0))::BIGINT AS shown_ms,
           1000 * sum(chars) FILTER (ms > 0) / sum(ms) FILTER (ms > 0) AS chars_per_second
    FROM shown GROUP BY file_id"""

RELATED_COURSES = f"WITH {WORD_CTES}, {_RELATED_COURSES_CTES} SELECT * FROM related"

COURSE_FAMILIES = f"""
    WITH RECURSIVE {WORD_CTES}, {_RELATED_COURSES_CTES},
    links AS (
        SELECT course_a AS here, course_b AS there FROM related
        UNION ALL SELECT course_b, course_a FROM related
    ),
    reachable(course_id, other) AS (
        SELECT course_id, course_id FROM subtitle_lines WHERE course_id IS NOT NULL
        UNION SELECT course_id, there FROM reachable JOIN links ON other = here
    )
    SELECT course_id, min(other) AS family_id, count(*) AS family_size
    FROM reachable GROUP BY course_id"""

MISSPELLINGS = f"""
    WITH {WORD_CTES}
    SELECT w.word, w.total, count(*)::INT AS candidates,
           first(c.word ORDER BY c.total DESC, c.word) AS suggestion,
           max(c.total) AS suggestion_total
    FROM word_totals w JOIN word_totals c ON c.total >= 20 * w.total
    WHERE CASE WHEN abs(len(w.word) - len(c.word)) <= 1 THEN levenshtein(w.word, c.word) END = 1
    GROUP BY w.word, w.total"""
