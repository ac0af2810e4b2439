"""Numeric column functions with engine-independent rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or exponent number, optionally signed, as the release files write
# quantities ("1250.5", "1.2e3", "-3", ".5").
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def share4(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded to 4 places, half away from zero.

    Computed on integers as (2 * n * 10000 + d) div (2 * d), so the rounding
    is exact rather than applied to a binary double.  NULL when d is 0.
    For non-negative counts only.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    scaled = (F.lit(2) * n * F.lit(10000) + d) / (F.lit(2) * d)
    return F.when(d > 0, (F.floor(scaled).cast("double") / F.lit(10000.0)))


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def exact_mean4(value: Column) -> Column:
    """Mean of non-NULL values rounded to 4 places, half away from zero, from the exact decimal mean.

    Each double is read as its shortest decimal form (as written in the
    source), summed as a decimal, and divided and rounded in decimal
    arithmetic, so the result does not depend on binary rounding of the sum.
    """
    return F.round(F.avg(value.cast("decimal(30,12)")), 4).cast("double")
