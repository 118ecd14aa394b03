"""Test column expressions on synthetic, intentionally malformed text."""

from datetime import date, datetime

from pyspark.sql import functions as F

from lectern.functions import numbers, text, times
from lectern.functions.named import register_sql_function
from tests.support import create_df, collect_tuples


def assert_function_results(spark, function, expected, input_type="string"):
    df = create_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert (
        dict(collect_tuples(df.select("given", function(F.col("given"))))) == expected
    )


def test_letters_only_removes_characters_without_replacement(spark):
    expected = {
        "Well-made": "wellmade",
        "café no break": "caf nobreak",
        " a  b\tc ": " a  b\tc ",
        "1234 !!": " ",
        "Kİ": "",
        None: None,
    }
    assert_function_results(spark, text.letters_only, expected)


def test_split_lines_splits_only_on_cr_and_lf(spark):
    assert_function_results(
        spark, text.split_lines, {"a\r\nb\rc\n\nd e": ["a", "b", "c", "", "d e"]}
    )


def test_integer_parsing(spark):
    valid = {" 09 ": 9, "+7": 7, "-1": -1, "999999999": 999999999}
    invalid = ["1000000000", "7.0", "1e2", "\t5", "5\n", "- 1", "٣", "", None]
    assert_function_results(spark, numbers.whole_number, valid | dict.fromkeys(invalid))


def test_decimal_parsing(spark):
    invalid = dict.fromkeys(["7.", ".5", "61,5", "NaN", "A+"])
    assert_function_results(
        spark, numbers.decimal_number, {" 72.5": 72.5, "-3": -3} | invalid
    )
    assert_function_results(
        spark,
        numbers.whole_part,
        {"-1.9 ": -1, "-0.5": 0, "5." + "9" * 40: 5} | invalid,
    )


def test_parse_time_requires_valid_complete_timestamps(spark):
    valid = {
        " 2015-4-2 14:32:21 ": datetime(2015, 4, 2, 14, 32, 21),
        "2020-02-29 00:00:00": datetime(2020, 2, 29),
    }
    invalid = [
        "2021-02-29 00:00:00",
        "2021-01-01 24:00:00",
        "2021-01-01",
        "2021-01-01 1:00:00",
    ]
    assert_function_results(spark, times.parse_time, valid | dict.fromkeys(invalid))


def test_epoch_hours_ignore_dst_and_support_dates_before_1970(spark):
    hour_starts = {
        datetime(2021, 3, 14, 2, 30): datetime(2021, 3, 14, 2),
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23),
    }
    assert_function_results(
        spark,
        lambda ts: times.from_epoch_hours(times.to_epoch_hours(ts)),
        hour_starts,
        "timestamp_ntz",
    )


def test_month_name_and_month_start(spark):
    assert_function_results(
        spark, times.month_name, {1: "January", 12: "December", None: None}, "int"
    )
    month_starts = {datetime(2023, 1, 31, 23, 59): date(2023, 1, 1)}
    assert_function_results(spark, times.month_start, month_starts, "timestamp_ntz")


def test_registered_function_is_callable_from_sql_and_dataframe_api(spark):
    doubled = register_sql_function(spark, "doubled", "n INT", "INT", "n * 2")
    assert collect_tuples(spark.sql("SELECT doubled(4)")) == [(8,)]
    assert_function_results(spark, doubled, {3: 6, None: None}, "int")
