"""Rounding, NaN-safe aggregation, and parsing and formatting of spreadsheet numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldreach.functions.text import matches_fully


def half_even(value: Column, decimals: int = 0) -> Column:
    """Round a double by scaling it, rounding half to even, and scaling back.

    All published figures use this rule. ``bround`` rounds the value's decimal representation instead,
    so its results can differ near a tie.
    """
    scale = 10**decimals
    return F.rint(value * scale) / scale


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide non-negative integers using exact arithmetic, rounding to the nearest integer with ties to even."""
    quotient = F.call_function("div", numerator, denominator)
    twice_remainder = (numerator % denominator) * 2
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (quotient % 2 == 1)
    )
    return quotient + round_up.cast("long")


def percent(part: Column, whole: Column) -> Column:
    """Compute ``part / whole * 100`` in double precision, dividing first; return null if ``whole`` is 0."""
    return F.try_divide(part, whole) * 100


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_sum(value: Column, where: Column | None = None) -> Column:
    """Sum the finite values across rows matching ``where``; return 0 if there are none."""
    filtered_value = (
        finite_or_null(value) if where is None else F.when(where, finite_or_null(value))
    )
    return F.coalesce(F.sum(filtered_value), F.lit(0.0))


def parse_count(cell: Column) -> Column:
    """Parse a count exported by a spreadsheet, such as ``30`` or ``30.0``; return null for anything else."""
    cell = F.trim(cell)
    return F.when(
        matches_fully(cell, r"\d{1,9}(?:\.0)?"),
        F.substring_index(cell, ".", 1).cast("int"),
    )


def parse_amount(cell: Column) -> Column:
    """Parse an amount such as ``-12,345.60``; return null for anything else."""
    digits = F.replace(F.trim(cell), F.lit(","), F.lit(""))
    return F.when(matches_fully(digits, r"-?\d{1,15}(?:\.\d+)?"), digits.cast("double"))


def parse_integer(cell: Column) -> Column:
    """Parse any ``parse_count`` format, or any other integer that fits in an int, such as ``-1``."""
    cell = F.trim(cell)
    return F.when(
        matches_fully(cell, r"-?\d+(?:\.0)?"),
        F.substring_index(cell, ".", 1).try_cast("int"),
    )


def parse_double(cell: Column) -> Column:
    """Parse any ``parse_amount`` format, or a floating-point literal such as ``2.5E7`` or ``NaN``."""
    trimmed = F.trim(cell)
    is_float_literal = matches_fully(
        trimmed, r"[-+]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?|Inf(?:inity)?)|NaN"
    )
    return F.when(is_float_literal, trimmed.try_cast("double")).otherwise(
        parse_amount(cell)
    )


def decimal_text(value: Column) -> Column:
    """Format a double losslessly in decimal notation, e.g. ``25000000.5`` rather than ``2.50000005E7``.

    Only values far outside the range of monetary amounts stay in scientific notation.
    """
    default_text = value.cast("string")
    fixed_point_text = F.regexp_replace(
        value.try_cast("decimal(38,18)").cast("string"), r"(?<=\d)0+\z", ""
    )
    return (
        F.when(~default_text.contains("E"), default_text)
        .when(fixed_point_text.try_cast("double") == value, fixed_point_text)
        .otherwise(default_text)
    )
