"""Expressions for parsing numbers from free text and for summing and formatting money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    conv,
    format_string,
    length,
    lit,
    pmod,
    regexp_extract,
    when,
)

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"

_LEADING_DECIMAL_PATTERN = r"\A\p{IsWhite_Space}*([+-]?(?!0[xX])[0-9]+)"
_LEADING_HEX_PATTERN = r"\A\p{IsWhite_Space}*([+-]?)0[xX]0*([0-9a-fA-F]+)"
_HEX_DIGITS_IN_64_BITS = 16


def parse_leading_integer(text: Column | str) -> Column:
    """Parse the leading integer of ``text`` like JavaScript's ``parseInt``; null if there is none.

    Accepts leading whitespace, a sign and a ``0x`` prefix for hexadecimal. The result is a double
    so that very large values do not overflow to null and appear to be missing.
    """
    decimal_digits = regexp_extract(text, _LEADING_DECIMAL_PATTERN, 1)
    hex_digits = regexp_extract(text, _LEADING_HEX_PATTERN, 2)
    hex_sign = when(regexp_extract(text, _LEADING_HEX_PATTERN, 1) == "-", -1).otherwise(
        1
    )
    hex_magnitude = when(
        length(hex_digits) > _HEX_DIGITS_IN_64_BITS, float("inf")
    ).when(hex_digits != "", conv(hex_digits, 16, 10).cast("double"))
    return coalesce(decimal_digits.try_cast("double"), hex_magnitude * hex_sign)


def parse_strict_id(col_name: str) -> Column:
    """Parse a serial ID, returning null for non-canonical forms such as ``012`` and ``12 ``."""
    parsed_id = col(col_name).try_cast("bigint")
    return when(parsed_id.cast("string") == col(col_name), parsed_id)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sum_money(amount_col: str = "amount", where: Column | None = None) -> Column:
    """Return the exact sum of the amounts that satisfy ``where``, or 0 if there are none."""
    filtered_amount = col(amount_col) if where is None else when(where, col(amount_col))
    return coalesce_zero(F.sum(filtered_amount)).cast(MONEY_TOTAL_TYPE)


def format_thousands(value: Column | str) -> Column:
    """Format a number with thousands separators and no trailing decimal zeros, e.g. ``1,234.5``."""
    return call_function("format_number", value, lit("#,##0.###"))


def format_dollars(amount: Column | str) -> Column:
    """Format a total for dashboard cards, e.g. ``$1,234.5``."""
    return concat(lit("$"), format_thousands(amount))


def format_dollars_and_cents(amount_col: str) -> Column:
    """Format a decimal amount for invoices, e.g. ``$1234.50``."""
    return concat(lit("$"), col(amount_col).cast("string"))


def format_fixed_point(value: Column | str, digits: int) -> Column:
    """Format a double to exactly ``digits`` decimal places, rounding half up, without separators."""
    return format_string(f"%.{digits}f", F.round(value, digits))
