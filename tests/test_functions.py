"""Tests for column functions. The malformed keys, numbers and dates are synthetic."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlake.functions import dates, finance, numbers, text
from tests.builders import make_value_df, make_df


def assert_maps(column_func, expected, data_type="string"):
    rows = (
        make_value_df(data_type, expected)
        .select("value", column_func(F.col("value")))
        .collect()
    )
    assert dict(rows) == expected


def test_keys_are_normalized_and_zero_padded_without_truncation(spark):
    assert_maps(
        text.clean_key,
        {
            "11.111.111/0001-11": "11111111000111",
            " 191\n": "00000000000191",
            "123456789012345": None,
            "011111111000111": None,
            "00.000.000/0000-00": None,
            "1.#IND": None,
            "١٩١": None,
            "": None,
            None: None,
        },
    )
    assert_maps(text.zero_pad, {"1": "00000000000001", "1" * 15: "1" * 15})


def test_null_tokens_require_exact_match(spark):
    assert_maps(
        text.null_if_token, {"NA": None, "": None, "na": "na", " NA": " NA", "ND": "ND"}
    )


def test_file_patterns_match_whole_names(spark):
    expected = {
        "cad.csv": True,
        "cad_1.csv": True,
        "cadxcsv": False,
        "cad/1.csv": False,
    }
    assert_maps(
        lambda name: text.name_matches(name, "cad*.csv"),
        expected | {"cad.csv.gz": False},
    )


def test_valid_numbers_are_rounded_to_twelve_decimal_places(spark):
    expected = {
        "1,5": "1.5",
        " -2.25 ": "-2.25",
        "+.5": "0.5",
        "5.": "5",
        "1,2E+03": "1200",
        "0.0000000000005": "0.000000000001",
        "-0.0000000000005": "-0.000000000001",
        "0" * 50 + "7." + "0" * 50: "7",
        "999999999999999999.9999999999994": "999999999999999999.999999999999",
    }
    assert_maps(
        numbers.parse_number, {raw: Decimal(parsed) for raw, parsed in expected.items()}
    )


def test_invalid_numbers_parse_to_zero_but_try_number_returns_null(spark):
    malformed = [
        None,
        "",
        ".",
        "1.234,56",
        "inf",
        "NaN",
        "1 2",
        "1d",
        "\t1",
        "1\n",
        "١",
    ]
    out_of_range = ["1e18", "999999999999999999.9999999999995", "1e999999999"]
    zeros = ["0", "-0,0", "4e-13", "1e-999999999", "0e999999999", "0e50"]
    assert_maps(
        numbers.parse_number, dict.fromkeys(malformed + out_of_range + zeros, 0)
    )
    assert_maps(
        numbers.try_number,
        dict.fromkeys(malformed + out_of_range) | dict.fromkeys(zeros, 0),
    )


def test_parse_date_requires_valid_date_and_exact_format(spark):
    invalid = [
        "2023-02-29",
        "2024-1-2",
        "2024-01-02 ",
        "2024-01-02\n",
        "02/01/2024",
        "2024",
        None,
    ]
    assert_maps(
        dates.parse_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid)
    )
    assert_maps(
        lambda value: dates.parse_date(value, ["dd/MM/yyyy"]),
        {"02/01/2024": date(2024, 1, 2), "2024-01-03": date(2024, 1, 3), "junk": None},
    )


def test_weeks_start_on_monday(spark):
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    assert_maps(dates.week_start, {sunday: date(2024, 1, 1), monday: monday}, "date")
    assert_maps(dates.is_weekday, {sunday: False, monday: True}, "date")


MILLIONTHS = st.integers(-(10**18) + 1, 10**18 - 1) | st.integers(-3, 10**9)
# Quote pairs whose return falls on or next to a rounding tie at its last decimal place.
NEAR_TIES = st.builds(
    lambda scale, tie_index, offset: (
        scale * (2_000_001 + 2 * tie_index) + offset,
        scale * 2_000_000,
    ),
    st.integers(1, 10**11),
    st.integers(-1000, 1000),
    st.integers(-1, 1),
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(MILLIONTHS, MILLIONTHS) | NEAR_TIES, min_size=60, max_size=60)
)
def test_percent_changes_are_exact_and_round_half_away_from_zero(spark, pairs):
    def compute_exact_pct_change(quote, base, places):
        if not base:
            return None
        scaled_pct = Fraction(quote - base, base) * 100 * 10**places
        rounded = math.floor(abs(scaled_pct) + Fraction(1, 2))
        return Decimal(rounded if scaled_pct > 0 else -rounded).scaleb(-places)

    quotes = [[Decimal(value).scaleb(-6) for value in pair] for pair in pairs]
    quote, base = F.col("quote"), F.col("base")
    result_df = make_df("quote decimal(18,6), base decimal(18,6)", quotes).select(
        finance.return_pct(quote, base), finance.drawdown_pct(quote, base)
    )
    assert list(map(tuple, result_df.collect())) == [
        (compute_exact_pct_change(*p, 4), compute_exact_pct_change(*p, 2))
        for p in pairs
    ]
