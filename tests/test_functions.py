"""Test column expressions against hand-written cases and exact arithmetic."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, lit

from tests.builders import create_df
from tillhouse.functions.dates import parse_date
from tillhouse.functions.numbers import (
    divide_to_cents,
    parse_percent,
    parse_price,
    parse_quantity,
)
from tillhouse.functions.text import capitalize, fold, is_blank, is_white_space


def assert_column_results(spark, column_fn, expected: dict, expect_null_for: list = ()):
    expected = expected | dict.fromkeys(expect_null_for)
    input_df = create_df(spark, [(text,) for text in expected], "text")
    assert dict(input_df.select("text", column_fn("text")).collect()) == expected


def to_decimals(cases: dict) -> dict:
    return {text: Decimal(value) for text, value in cases.items()}


def test_parse_percent_accepts_percent_sign_and_decimal_comma(spark):
    valid = {
        "15%": "15",
        "12,5": "12.5",
        " -5\r": "-5",
        "-2.505": "-2.51",
        "999.99": "999.99",
    }
    invalid = ["10 %", "+5", ".5", "1x5", "999.995", "", None]
    assert_column_results(spark, parse_percent, to_decimals(valid), invalid)


def test_parse_price_accepts_only_plain_decimal_notation(spark):
    valid = {"+3": "3", "10.105\r": "10.11", "-0.005": "-0.01", "0" * 60 + "1": "1"}
    assert_column_results(
        spark,
        parse_price,
        to_decimals(valid),
        ["9,99", "$5", "1e2", "5.", "99999999.995", "٣"],
    )


def test_parse_quantity_accepts_only_32_bit_integers(spark):
    valid = {"+2": 2, "-1": -1, "\t007\r\n": 7, "2147483647": 2147483647}
    assert_column_results(
        spark, parse_quantity, valid, ["2.0", "2147483648", "1 2", "\x011", "two"]
    )


def test_parse_date_accepts_only_valid_year_month_day_dates(spark):
    valid = {" 2024-1-3 ": date(2024, 1, 3), "2024-02-29": date(2024, 2, 29)}
    invalid = [
        "2023-02-29",
        "0999-01-01",
        "2024-01-01\n",
        "2024-01-01 10:00",
        "2024-01",
        "1/2/2024",
    ]
    assert_column_results(spark, parse_date, valid, invalid)


def test_capitalize_uppercases_only_first_character(spark):
    cases = {
        "  nEW yORK ": "New york",
        "AL-MAR": "Al-mar",
        "éva": "Éva",
        "\tAB": "\tab",
        " ": "",
    }
    assert_column_results(spark, capitalize, cases, [None])


def test_is_blank_matches_spaces_and_is_white_space_matches_ascii_whitespace(spark):
    assert_column_results(
        spark, is_blank, {None: True, "  ": True, "\r": False, "a": False}
    )
    assert_column_results(
        spark,
        is_white_space,
        {None: True, " \t\r\v\f\n": True, "\N{NO-BREAK SPACE}": False},
    )


def test_fold_strips_diacritics_and_preserves_distinct_letters(spark):
    decomposed = "E\N{COMBINING ACUTE ACCENT}LITE"
    assert_column_results(
        spark,
        fold,
        {"Élite": "elite", decomposed: "elite", "ブ": "フ", "Øß ": "øß "},
        [None],
    )


def test_divide_to_cents_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(1)
    cents = [(1, 200), (-1, 200), (10**12 - 1, 2 * 10**14), (10**27, 700), (5, -1000)]
    cents += [
        (rng.randint(-(10**9), 10**9), rng.choice([200, 800, -300, 7]))
        for _ in range(300)
    ]
    input_df = create_df(
        spark, [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cents], "a b"
    )
    divisor = col("b").cast("decimal(32,2)")
    for a, b, result in input_df.select(
        "*", divide_to_cents(col("a"), divisor)
    ).collect():
        exact = Fraction(a) / Fraction(b) * 100
        magnitude = math.floor(abs(exact) + Fraction(1, 2))
        assert Fraction(result) * 100 == (magnitude if exact > 0 else -magnitude)
    assert input_df.select(divide_to_cents(col("a"), lit(0))).first()[0] is None
