"""Strict date parsing and calendar field extraction, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for any other input.

    A plain cast is too permissive: it accepts '2024', '2024-1-5' and trailing text.
    """
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def normalize_to_iso_date(text: Column, pattern: str) -> Column:
    """Reformat strings matching the Spark datetime `pattern` as yyyy-MM-dd, leaving other values unchanged."""
    date = F.call_function("try_to_date", text, F.lit(pattern))
    return F.coalesce(date.cast("string"), text)


def extract_calendar_fields(date: Column) -> tuple[Column, Column, Column]:
    """Return the year, month and quarter of a date as bigints."""
    return (
        F.year(date).cast("bigint"),
        F.month(date).cast("bigint"),
        F.quarter(date).cast("bigint"),
    )
