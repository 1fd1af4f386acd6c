"""Exact token amounts from raw integer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bridgeflow.schemas import MONEY

# A raw amount or decimals text is valid only as a nonempty run of ASCII digits.
DIGITS_ONLY = r"\A[0-9]+\z"

AMOUNT_LIMIT = 10**15


def is_digits(text: Column) -> Column:
    """True when ``text`` is a nonempty run of ASCII digits; NULL text gives NULL."""
    return text.rlike(DIGITS_ONLY)


def token_amount(value: Column, decimals: Column) -> Column:
    """``value / 10^decimals`` exactly, rounded half away from zero to 18 places.

    The raw value can have 78 digits, more than any Spark decimal, so it stays text and
    the shift is written as an exponent that the decimal cast applies exactly.  Invalid
    text, and amounts of ``10^15`` or more (impostor tokens), give NULL.
    """
    valid = is_digits(value) & is_digits(decimals)
    shifted = F.concat(value, F.lit("e-"), decimals).try_cast(MONEY)
    return F.when(valid & (shifted < F.lit(AMOUNT_LIMIT)), shifted)
