"""Numeric parsing for dirty strings, and exact money arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    translate,
    try_divide,
    try_mod,
    when,
)

PERCENT_TYPE = "decimal(5,2)"
PRICE_TYPE = "decimal(10,2)"
AMOUNT_TYPE = "decimal(22,2)"
TOTAL_TYPE = "decimal(32,2)"

# Accepted input formats for each kind of number.
PERCENT_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
QUANTITY_PATTERN = r"[+-]?[0-9]+"
PRICE_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def parse_percent(text: Column | str) -> Column:
    """Parse a percentage like "15", "15%" or "12,5"; return null on invalid input or overflow."""
    normalized = translate(_strip(text), ",%", ".")
    return _cast_if_matches(normalized, PERCENT_PATTERN, PERCENT_TYPE)


def parse_quantity(text: Column | str) -> Column:
    """Parse a signed integer; return null on fractions, invalid input or overflow."""
    return _cast_if_matches(_strip(text), QUANTITY_PATTERN, "int")


def parse_price(text: Column | str) -> Column:
    """Parse a signed decimal, rounded to cents; return null on invalid input or overflow."""
    return _cast_if_matches(_strip(text), PRICE_PATTERN, PRICE_TYPE)


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0, preserving the column's numeric type."""
    return coalesce(number, lit(0).cast("tinyint"))


def sum_money(amount: Column | str) -> Column:
    """Sum a group's amounts as an exact decimal."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_money_if(condition: Column, amount: str) -> Column:
    """Return the exact sum over a group's rows that match the condition, or 0 if none match."""
    return sum_money(when(condition, col(amount)).otherwise(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding; return null where the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_to_cents(
    numerator: Column, denominator: Column, result_type: str = TOTAL_TYPE
) -> Column:
    """Divide and round half away from zero to two decimals; return null where the denominator is 0.

    Decimal division already rounds, so double rounding could turn 0.00499999... into a whole cent.
    Subtracting the remainder first truncates the quotient to three decimals instead.
    """
    thousandths = numerator.cast(TOTAL_TYPE) * 1000
    truncated_quotient = try_divide(
        thousandths - try_mod(thousandths, denominator), denominator
    )
    return (truncated_quotient * lit(Decimal("0.001"))).cast(result_type)


def _strip(text: Column | str) -> Column:
    return btrim(text, lit(ASCII_WHITE_SPACE))


def _cast_if_matches(text: Column, pattern: str, target_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(target_type))
