"""Helpers for combining boolean conditions and mapping them to labels."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none is true."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
