"""Edge-case tests for the column functions. All malformed inputs are synthetic."""

import html
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from tests.made_up import at, make_df
from tickmart.functions import clock, money, parsing, text
from tickmart.functions.markup import unescape_html
from tickmart.headlines.titles import Publisher, standardize


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, cases, data_type="STRING"):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        results = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    return assert_outputs


def test_parse_number_accepts_only_finite_decimals(check):
    invalid = ["", " ", "1,234", "NaN", "Infinity", "1e999", "1d", "0x10", "-", None]
    valid = {" 12 ": 12.0, "+5": 5.0, "-0.5": -0.5, ".5": 0.5, "1.2E7": 1.2e7}
    check(parsing.parse_number, valid | dict.fromkeys(invalid))


def test_parse_flag_is_case_sensitive(check):
    check(parsing.parse_flag, {"Y": True, "N": False, "y": None, "": None, None: None})


def test_parse_seoul_time_requires_seoul_offset(check):
    invalid = [
        "2025-03-31T09:00:00Z",
        "2025-03-31T09:00:00",
        "2025-02-30T09:00:00+09:00",
        "soon",
    ]
    valid = {
        "2025-03-31T09:00:00+09:00": at("09:00"),
        "2025-03-31T09:00:00.25+09:00": at("09:00:00.250"),
    }
    check(parsing.parse_seoul_time, valid | dict.fromkeys(invalid))


def test_parse_day_requires_valid_yyyymmdd_date(check):
    invalid = [
        "20250229",
        "2025-03-31",
        "2025033",
        "20250331 ",
        "00000101",
        "2025",
        "",
        None,
    ]
    check(parsing.parse_day, {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid))


def test_parse_rfc822_preserves_local_time(check):
    invalid = [
        "just now",
        "31 Feb 2025 09:00:00 GMT",
        "31 Mar 2025 25:00:00 GMT",
        "",
        None,
    ]
    valid = {
        "Mon, 31 Mar 2025 23:59:58 +0900": at("23:59:58"),
        "31 MAR 2025 23:59:58 GMT": at("23:59:58"),
        "Sun, 9 Mar 25 02:30 -0800": datetime(2025, 3, 9, 2, 30),
        "1 Jan 99 00:00:00": datetime(1999, 1, 1),
    }
    check(parsing.parse_rfc822, valid | dict.fromkeys(invalid))


def test_parse_json_object_requires_single_complete_object(check):
    malformed = [
        '{"a": "x", "b',
        '{"a": "x"} tail',
        '{"a": "x"}{}',
        '{"a": "x"}, {}',
        "{'a': 'x'}",
    ]
    other_invalid = ['[{"a": "x"}]', '{"a": "x", "n": NaN}', '"a"', "null", "", None]
    suffixes = [
        '],"x":[{"a":"y"}',
        '],"closed":true} junk',
        '],"objects":[{}',
        ",{}]}",
        "]}",
    ]
    other_invalid += [f'{{"a": "x"}}{suffix}' for suffix in suffixes]
    valid = {
        '{"a": 0}': ("0", None),
        " {} ": (None, None),
        '{"b": [1], "a": "x"}': ("x", None),
    }
    check(
        lambda value: parsing.parse_json_object(value, "a STRING, b STRUCT<c STRING>"),
        valid | dict.fromkeys(malformed + other_invalid),
    )


def test_unescape_html_matches_standard_library(check):
    rng = random.Random(7)
    code_points = [
        *range(300),
        0xD800,
        0xFDD0,
        0xFEFF,
        0xFFFE,
        0x1F4C8,
        0x10FFFF,
        0x110000,
        10**30,
    ]
    fragments = [
        "&",
        "#",
        "x",
        ";",
        "amp",
        "lt",
        "not",
        "in",
        "39",
        "0",
        "zz",
        " ",
        "가",
        "📈",
        "\n",
    ]
    inputs = [f"a&{name}z" for name in html5]
    inputs += [f"&#{code};&#x{code:x};&#X{code:08X} &#{code}" for code in code_points]
    inputs += ["&" + "".join(rng.choices(fragments, k=6)) for _ in range(3000)]
    check(unescape_html, {value: html.unescape(value) for value in inputs})


def test_standardize_unescapes_normalizes_whitespace_and_strips_publisher(check):
    check(
        standardize,
        {
            None: "",
            "A &amp;amp; B": "A &amp; B",
            "　금리&nbsp; 인하\t\n": "금리 인하",
            "금리 - 가상일보 경제 | QX": "금리",
            "금리|qx wire": "금리",
            "금리 - QX": "금리 - QX",
            "|가상일보": "",
        },
    )
    check(
        lambda title: standardize(title, Publisher("A.B (news)", "Z+")),
        {"x - A.B (news)": "x"},
    )


def test_market_hours_use_minute_granularity(check):
    in_hours = [at("09:00"), at("15:30:59.999999")]
    off_hours = [at("08:59:59"), at("15:31"), at("10:00", date(2025, 3, 29))]
    cases = dict.fromkeys(in_hours, True) | dict.fromkeys(off_hours, False)
    check(clock.in_market_hours, cases, "TIMESTAMP_NTZ")


def test_lookback_bounds_are_inclusive(check):
    window_end = clock.timestamp_ntz_lit(at("15:30"))
    cases = {at("15:27"): True, at("15:30"): True}
    cases |= {at("15:26:59.999999"): False, at("15:30:00.000001"): False}
    check(
        lambda time: clock.within_lookback(time, window_end, 3), cases, "TIMESTAMP_NTZ"
    )


def test_time_functions_ignore_session_time_zone_dst_gap(check):
    dst_start = date(2025, 3, 9)
    cases = {
        at("01:50:00.000001", dst_start): at("02:00", dst_start),
        at("02:30", dst_start): at("02:30", dst_start),
    }
    cases[at("23:55")] = datetime(2025, 4, 1)
    check(lambda time: clock.ceil_time(time, 10), cases, "TIMESTAMP_NTZ")
    times = [at("02:30", dst_start), at("02:30:00.120", dst_start)]
    check(clock.iso_text, {time: time.isoformat() for time in times}, "TIMESTAMP_NTZ")
    check(clock.compact_text, dict.fromkeys(times, "20250309T023000"), "TIMESTAMP_NTZ")


def test_to_seoul_time_converts_timezone_aware_datetime():
    assert clock.to_seoul_time(datetime(2025, 3, 31, 6, 30, tzinfo=UTC)) == at("15:30")


def test_price_and_volume_casts(check):
    out_of_range = dict.fromkeys([float("nan"), float("inf"), 1e19])
    check(
        money.to_price,
        {2.675: Decimal("2.68"), -2.675: Decimal("-2.68")} | out_of_range,
        "DOUBLE",
    )
    check(money.to_volume, {1.5: 2, 2.5: 2, 2.6: 3} | out_of_range, "DOUBLE")
    check(money.to_volume, {2**60 + 1: 2**60 + 1}, "BIGINT")


def test_price_formatting(check):
    cases = {
        "51230": "51,230원",
        "1250.5": "1,250.5원",
        "0": "0원",
        "-1000.05": "-1,000.05원",
    }
    check(
        money.price_text,
        {Decimal(price): expected for price, expected in cases.items()},
        "DECIMAL(18,2)",
    )


def test_text_helpers(check):
    check(text.trim_space, {"  a  b　\n": "a  b", " ": ""})
    check(text.last_url_segment, {"http://a/b//": "b", "b": "b", "//": ""})
    check(text.tokens, {"금리 +0.25%p·a 인하-QZ": ["금리", "+0", "25%p", "인하-QZ"]})
