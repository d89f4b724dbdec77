"""Test string parsing, and date arithmetic that is independent of the session time zone.

The input strings are synthetic, and many are intentionally malformed.
"""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from funnelmill.functions import dates, measures, parsing
from tests.support import make_df, collect_sorted_rows


def assert_function_results(spark, function, expected: dict, dtype="string"):
    input_df = make_df(spark, f"value {dtype}", [(value,) for value in expected])
    assert (
        dict(collect_sorted_rows(input_df.withColumn("result", function(col("value")))))
        == expected
    )


def test_timestamps_are_parsed_as_utc(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "  2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10T02:30:00.25Z": datetime(2024, 3, 10, 2, 30, 0, 250000),
        "2024-03-10 02:30:00.123456": datetime(2024, 3, 10, 2, 30, 0, 123456),
        "2024-01-01T01:00:00+05:30": datetime(2023, 12, 31, 19, 30),
        " " * 15
        + "2024-01-01 01:00:00.000001-00:30 ": datetime(2024, 1, 1, 1, 30, 0, 1),
    }
    invalid_inputs = [
        None,
        "",
        "2024",
        "2024-1-1",
        "2023-02-29",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00",
        "2024-01-01 23:59:60",
        "2024-01-01 10:00:00.1234567",
        "2024-01-01Z",
        "2024-01-01\n",
        "\t2024-01-01",
        "01/02/2024",
        "２０２４-01-01",
        "now",
    ]
    assert_function_results(
        spark, parsing.read_utc_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize(
    ("day_first", "ambiguous", "late_in_month"),
    [(True, date(2023, 11, 1), date(2023, 11, 28)), (False, date(2023, 1, 11), None)],
)
def test_dates_are_parsed_without_time_zone_conversion(
    spark, day_first, ambiguous, late_in_month
):
    expected = {
        " 1/11/2023 ": ambiguous,
        "28/11/2023": late_in_month,
        "2023-11-01T23:00:00-09:00": date(2023, 11, 1),
    }
    invalid_inputs = [
        None,
        "junk",
        "1/11/23",
        "001/11/2023",
        "1/11/2023 10:00:00",
        "2023-11-01 25:00:00",
    ]
    assert_function_results(
        spark,
        partial(parsing.read_date, day_first=day_first),
        expected | dict.fromkeys(invalid_inputs),
    )


def test_integer_parsing_accepts_only_32_bit_whole_numbers(spark):
    valid_cases = {
        "7": 7,
        " +7.00 ": 7,
        "-0": 0,
        "0" * 40 + "7": 7,
        "-2147483648": -(2**31),
        "7 ": 7,
    }
    invalid_inputs = [None, "", "7.5", "7.", ".0", "1e3", "1,000", "many", "2147483648"]
    assert_function_results(
        spark, parsing.read_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


@pytest.mark.parametrize("strict", [True, False])
def test_strict_mode_affects_only_unrecognized_flags(spark, strict):
    recognized = dict.fromkeys(["1", "-0.001", " tRuE "], True) | dict.fromkeys(
        ["0", "-00.0", "False "], False
    )
    unrecognized = dict.fromkeys([None, "", "no", "yes", "1e0", "NaN"], not strict)
    assert_function_results(
        spark, partial(parsing.read_flag, strict=strict), recognized | unrecognized
    )


def test_contact_emails_are_lowercased_and_trimmed(spark):
    assert_function_results(
        spark,
        parsing.read_contact,
        {" JOÃO@Example.test ": "joão@example.test", "  ": None, None: None},
    )


@pytest.mark.parametrize(
    ("zone", "hour"), [("Etc/GMT+3", 9), ("America/Sao_Paulo", 10), ("UTC", 12)]
)
def test_dst_applies_only_to_region_based_time_zones(spark, zone, hour):
    expected = {datetime(2018, 12, 1, 12): datetime(2018, 12, 1, hour), None: None}
    assert_function_results(
        spark, partial(dates.to_local_time, zone=zone), expected, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (dates.time_of_day, "02:30:00.500000"),
        (dates.start_of_hour, datetime(2024, 3, 10, 2)),
        (dates.month_of, "2024-03"),
        (dates.epoch_micros, 1_710_037_800_500_000),
        (dates.to_instant, datetime(2024, 3, 10, 2, 30, 0, 500000)),
    ],
)
def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(
    spark, function, expected
):
    assert_function_results(
        spark,
        function,
        {datetime(2024, 3, 10, 2, 30, 0, 500000): expected, None: None},
        "timestamp_ntz",
    )


def test_month_key_pads_or_truncates_month(spark):
    expected = {3: "2024-03", 13: "2024-13", 123: "2024-12", -1: "2024--1", None: None}
    assert_function_results(spark, partial(dates.month_key, lit(2024)), expected, "int")


def test_ratio_is_null_for_zero_divisor(spark):
    assert_function_results(
        spark, partial(measures.ratio, lit(3)), {2: 1.5, 0: None, None: None}, "int"
    )
