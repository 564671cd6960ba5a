import math
from datetime import datetime

from pyspark.sql.functions import col, lit, transform, when

from spokeline.functions.clock import (
    parse_timestamp,
    from_seconds,
    to_microseconds,
    to_seconds,
)
from spokeline.functions.text import (
    ascii_lower,
    fingerprint,
    is_blank,
    name_order,
    trim_spaces_and_controls,
)
from spokeline.functions.trip_fields import (
    day_of,
    parse_duration,
    four_digit_year,
    is_finite,
)
from tests.support import make_dataframe


def assert_maps(spark, function, cases):
    df = make_dataframe(spark, [(text,) for text in cases], "text STRING")
    assert dict(df.select("text", function(col("text"))).collect()) == cases


def test_is_blank_matches_whitespace_except_non_breaking_spaces(spark):
    blank = [None, "", " ", "\t\n\x0b\x1c", "\u1680\u2003\u2028\u205f\u3000"]
    non_blank = [
        "a",
        " a",
        "~~",
        "\u00a0",
        "\u2007",
        "\u202f",
        "\u200b",
        "\x00",
        "\x85",
        "\u2003é",
    ]
    assert_maps(
        spark, is_blank, dict.fromkeys(blank, True) | dict.fromkeys(non_blank, False)
    )


def test_trim_and_lowercase_only_affect_ascii(spark):
    cases = {"\x00\t A b\r\n": "a b", "\u2003É\u00a0": "\u2003É\u00a0"}
    assert_maps(spark, lambda text: ascii_lower(trim_spaces_and_controls(text)), cases)


def test_names_sort_by_utf16_code_units(spark):
    names = ["B", "a", "a ", "é", "\U0001f6b2", "\uff5e"]
    df = make_dataframe(spark, [(name,) for name in reversed(names)], "name STRING")
    assert [row.name for row in df.orderBy(name_order("name")).collect()] == names


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = make_dataframe(spark, pairs * 2, "a STRING, b STRING")
    fingerprints_df = df.select(fingerprint(df.a, df.b))
    assert len(set(fingerprints_df.collect())) == len(pairs)


def test_day_of_extracts_prefix_without_parsing_date(spark):
    cases = {
        "not-a-date!": "not-a-date",
        "2024-10-01": "2024-10-01",
        "2024-10": None,
        None: None,
    }
    assert_maps(spark, day_of, cases)


def test_parse_duration_formats(spark):
    valid = {
        "1,204.0": 1204,
        "1,5": 15,
        " 7\t": 7,
        "1e3": 1000,
        "12d": 12,
        "0x1p3": 8,
        "-5": -5,
    }
    invalid = [
        None,
        "",
        "n/a",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "00:12:30",
        "1_0",
        "\u00a07",
    ]

    def parse_finite_duration(text):
        return when(is_finite(parse_duration(text)), parse_duration(text))

    assert_maps(spark, parse_finite_duration, valid | dict.fromkeys(invalid))


def test_parse_duration_normalizes_negative_zero(spark):
    assert (
        math.copysign(1, spark.range(1).select(parse_duration(lit("-0.0"))).first()[0])
        == 1
    )


def test_birth_year_is_exactly_four_ascii_digits(spark):
    invalid = ["1985\n", " 1985", "1985.0", "\u0661\u0669\u0668\u0665"]
    assert_maps(spark, four_digit_year, {"0007": "0007"} | dict.fromkeys(invalid))


def test_timestamp_parsing_is_strict_and_ignores_dst(spark):
    valid = ["2024-03-10 02:30:00", "2024-02-29 23:59:59", "0001-01-01 00:00:00"]
    invalid = [
        "2024-11-31 08:00:00",
        "2024-10-01 24:00:00",
        "2024-10-01 08:00:60",
        "2024-10-01T08:00:00",
        "2024-10-01 08:00",
        " 2024-10-01 08:00:00",
        "2024-10-01 08:00:00\n",
        "0000-01-01 00:00:00",
    ]

    def round_trip(text):
        return from_seconds(to_seconds(parse_timestamp(text))).cast("string")

    assert_maps(
        spark, round_trip, {text: text for text in valid} | dict.fromkeys(invalid)
    )


def test_to_microseconds_preserves_precision(spark):
    timestamp = datetime(9999, 12, 31, 23, 59, 59, 999_999)
    cases = {str(timestamp): (timestamp - datetime.min) // datetime.resolution}
    assert_maps(spark, lambda text: to_microseconds(text.cast("timestamp_ntz")), cases)


def make_record_parser(dialect):
    return lambda record: transform(
        dialect.cells(record), lambda cell: dialect.value(cell)
    )
