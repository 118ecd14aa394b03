"""Small edge-case input tables. All rows are synthetic and intentionally malformed."""

from datetime import datetime, timedelta
from itertools import cycle, product

INT_MAX = 2**31 - 1


def _make_subtitle_rows(file_id, course_id, *lines):
    return [
        (file_id, 2 * index, course_id, line)
        for index, line in enumerate(lines, start=1)
    ]


_TIMING = "00:00:01,000 --> 00:00:02,500"
_FIRST_LESSON = _make_subtitle_rows(
    1,
    10,
    "﻿1",
    _TIMING,
    "Well-made COMMON common alpha  beta gamma",
    "cafés no break tab\there \t\t\t\t alpha beta",
    " \t",
    "stray line after a blank",
    "99:99:99,999 --> 00:00:00,000",
    "00:00:03,000 --> 00:00:04,000",
    "00:00:05,000 -> 00:00:06,000",
    "echo echo echo echo alpha beta the gamma boring delta",
)
SUBTITLE_LINES = [
    *_FIRST_LESSON,
    *_FIRST_LESSON[:4],
    *_make_subtitle_rows(
        2,
        20,
        "common alpha beta gamma",
        "",
        "\t\t\t\t",
        "1234 \t\t\t\t !!",
        _TIMING + " ",
    ),
    *_make_subtitle_rows(
        3, 30, "common gamma", _TIMING, "<i>日本 \U0001f600</i> alpha beta", "Padded"
    ),
    *_make_subtitle_rows(4, None, "unfiled alpha beta words", _TIMING, "long " * 2000),
    *_make_subtitle_rows(5, 2**40, "common boring lonely Kelvin \x0b\x0c\x0b\x0c"),
    (5, 3, 20, "gamma under a second course"),
    (5, INT_MAX, None, "last"),
    (6, -7, 30, _TIMING),
    (6, 70_000, 30, "far away"),
    (6, 900_000, 30, "farther still"),
]

STOP_WORDS = [
    ("boring",),
    ("boring",),
    ("common",),
    ("Padded",),
    (" beta",),
    ("",),
    ("unused",),
]

DOCUMENTS = [
    (1, "web", "shared first\r\nline\rbreaks\nhere shared"),
    (2, "web", "shared first\r\nline\rbreaks\nhere shared"),
    (3, "Web", "shared glued shared words\n\t\t\t\t\n"),
    (4, "", "SHARED, first!"),
    (5, None, "ignored words"),
    (6, "textless", None),
]

_TIMES = [
    "2021-03-14 02:30:00",
    "2021-3-14 02:35:00",
    " 2021-03-14 02:40:00  ",
    "2021-03-14 02:40:00",
    "2021-03-14 02:45:01",
    "2021-11-07 01:30:00",
    "2020-02-29 23:59:59",
    "2022-12-1 00:00:00",
    "1969-12-31 23:59:59",
    "1970-01-01 00:00:00",
    "1000-01-01 00:00:00",
    "9999-12-31 23:59:59",
    "2021-02-29 00:00:00",
    "2021-03-14 24:00:00",
    "2021-03-14 23:59:60",
    "2021-03-14 2:30:00",
    "2021-03-14T02:30:00",
    "2021-03-14 02:30:00.5",
    "2021-03-14 02:30:00\n",
    "\t2021-03-14 02:30:00",
    "2021-03-14",
    "14/03/2021 02:30:00",
    "0000-01-01 00:00:00",
    "datetime",
    "now",
    "",
    None,
]
_LEVELS = [
    "ERROR",
    "FATAL",
    "WARN",
    "warn ",
    'say "a,b"\\',
    "\U0001f600",
    "Ａ",
    "",
    None,
]
_ARRIVAL_TIMES = cycle(
    datetime(2021, 3, 14, 2, 31) + timedelta(days=days, microseconds=micros)
    for days, micros in ((0, 0), (0, 1), (-1, 0), (400, 0), (800, 123456))
)
_RECORDS = [
    ((index * 7919 % 1009 - 500) * 2**40, source, level, time, next(_ARRIVAL_TIMES))
    for index, (source, level, time) in enumerate(
        product(["api", "API ", None], _LEVELS, _TIMES)
    )
]
LOG_RECORDS = [*_RECORDS, *_RECORDS[::4], *[_RECORDS[0]] * 50]

LOG_MESSAGES = list(
    enumerate(
        [
            "WARN: Monday 8 March 0917",
            "WARN: Monday 8 March 0917 ",
            "WARN: Monday 8 March 0917  ",
            "WARN: Monday 99 March 2359 queue 12 is 5% full: a\tb",
            "WARN: Sunday 1 May 0000 queue 7 is 100% full: a\tb",
            "ERROR: Friday 1 June 1200 trace\nsecond line 3 ٣",
            "ERROR: Friday 1 June 1200\n",
            "ERROR: Friday 1 June 2400",
            "ERROR: Friday 1 June 1260",
            "ERROR: Friday 1 June 12000",
            "ERROR:  Friday 1 June 1200",
            "error: Friday 1 June 1200",
            "WARN : friday 1 June 1200",
            "no colon \U0001f600 é\U0001f600 x x",
            ": leading",
            " ",
            "",
            None,
        ]
    )
)

_SUBJECTS = [
    "Modern Art",
    "French",
    "Design, Craft",
    ' a "b"\\',
    "two\r\nlines",
    "",
    None,
]
_YEARS = [
    "2007",
    " 2007",
    "+2008",
    "2006",
    "98",
    "-5",
    "tbc",
    "2008/09",
    "2009\n",
    "",
    None,
]
_SCORES = cycle(
    [
        "81",
        "A+",
        "72.5",
        " 9",
        "09",
        "-1.9",
        "999",
        "100",
        "100",
        "0",
        "a+",
        "A+ ",
        "61,5",
        "1e2",
    ]
    + ["7.", ".5", "\t5", "1234567890", "999999999", "٣", "NaN", "", None]
)
_GRADES = cycle(["A+", "B", "", None, "A+"])
_EXAM_ATTEMPTS = [
    (student_id, subject, year, next(_SCORES), next(_GRADES))
    for student_id, subject, year in product([1, 2, 3, 4, -5, None], _SUBJECTS, _YEARS)
]
_COHORT = [
    (100 + n, subject, "2010", str(score), "C")
    for n in range(12)
    for subject, score in (("French", n * n % 7), ("Latin", 50), ("Music", 3 * n))
]
EXAM_RESULTS = [
    (5000 - 3 * index, *row)
    for index, row in enumerate([*_EXAM_ATTEMPTS, *_COHORT, *_EXAM_ATTEMPTS[::3]])
]

_HEADER = "student_id,subject,year,score,grade"
_UPLOADS = {
    1: [
        _HEADER,
        "1,French,2007,10,F",
        '1,"Design, Craft",2007,"61,5",B',
        "",
        "   ",
        ",,,,",
    ],
    2: [
        _HEADER,
        "1,French,2007,20,E",
        "1,French,2007,,",
        "01,French,2007, 30 ,D,surplus",
        "\t",
    ],
    3: [
        "9,Art,2001,1,F",
        '"77","Latin","2011","",""',
        "77,Latin",
        "#77,a\\,2011,+5,A",
        _HEADER,
    ],
}
EXAM_UPLOADS = [
    (file_id, line_no, line)
    for file_id, lines in _UPLOADS.items()
    for line_no, line in enumerate(lines, start=1)
]

SITE_USERS = [
    (1, "Straße é"),
    (1, " second name "),
    (2, None),
    (3, ""),
    (4, "idle"),
    (4, "idle"),
    (-(2**63), "lowest"),
]

SITE_VISITS = [
    *[(1, INT_MAX, datetime(2023, 1, 31, 23, 59, 59))] * 700,
    *[(None, 5, datetime(2023, 3, 12, 2, 30))] * 300,
    (1, None, datetime(2022, 1, 1)),
    (2, -4, None),
    (3, None, None),
    (9, 0, datetime(2023, 7, 1)),
    (9, 2, datetime(2023, 8, 1)),
    (None, None, None),
]

MEASUREMENTS = list(enumerate([4.0, 4.0, 0.0, -9.0, 1e-300, 1e15, 2.25, None]))

EDGE_CASE_TABLES = {
    "subtitle_lines": SUBTITLE_LINES,
    "boring_words": STOP_WORDS,
    "documents": DOCUMENTS,
    "log_records": LOG_RECORDS,
    "log_messages": LOG_MESSAGES,
    "exam_results": EXAM_RESULTS,
    "exam_uploads": EXAM_UPLOADS,
    "site_users": SITE_USERS,
    "site_visits": SITE_VISITS,
    "measurements": MEASUREMENTS,
}
