"""Numeric parsing, rounding and binning."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from zellige.functions.logic import first_matching_label

_NUMBER_PATTERN = (
    r"^[ \t]*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[ \t]*+\z"
)
_INTEGER_PATTERN = r"^[ \t]*+[+-]?[0-9]++[ \t]*+\z"
_BIGINT_LIMIT = 2.0**63


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double, returning null for any other input.

    A plain cast is too permissive: it accepts '12d', 'NaN' and 'Infinity'.
    """
    number = text.try_cast("double")
    return F.when(
        text.rlike(_NUMBER_PATTERN), F.when(F.abs(number) < float("inf"), number)
    )


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer as a bigint, returning null on invalid input or 64-bit overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def round_to_integer(number: Column) -> Column:
    """Round half to even, returning null if the result does not fit in a bigint."""
    return F.when(
        (number >= -_BIGINT_LIMIT) & (number < _BIGINT_LIMIT),
        F.rint(number).cast("bigint"),
    )


def rounded_ratio(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Divide and round half to even to `decimals` places using double arithmetic. Return null for a zero divisor."""
    scale = 10.0**decimals
    return F.rint(F.try_divide(dividend, divisor) * scale) / scale


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp `number` to the range [low, high], returning `low` for null."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def bin_by_upper_bounds(
    number: Column, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bound greater than `number`. The extra, final label is the overflow bin."""
    conditions = [*(number < bound for bound in upper_bounds), number.isNotNull()]
    return first_matching_label(dict(zip(labels, conditions, strict=True)))


def bin_by_edges(
    number: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the matching (low, high] bin between consecutive edges, or null if out of range."""
    conditions = [(number > low) & (number <= high) for low, high in pairwise(edges)]
    return first_matching_label(dict(zip(labels, conditions, strict=True)))
