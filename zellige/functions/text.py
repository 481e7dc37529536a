"""Normalization of manually entered labels and keyword extraction from free text."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property. Spark's trim removes only ASCII spaces by default.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a word delimiter other than a space. The ASCII ranges are redundant but speed up matching.
_WORD_BREAK_PATTERN = r"([^a-z A-Z\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def resolve_alias(text: Column, aliases: Mapping[str, str]) -> Column:
    """Trim and lowercase a label, then replace it if it exactly matches a key in `aliases`."""
    label = F.lower(strip_whitespace(text))
    return F.coalesce(_map_values(label, aliases), label) if aliases else label


def capitalize_first(text: Column) -> Column:
    """Capitalize the first character and leave the rest unchanged."""
    return F.concat(F.initcap(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))


def capitalize_words(text: Column) -> Column:
    """Convert to title case, capitalizing every letter that does not follow a cased letter: El-Jadida, M'Diq.

    `initcap` splits words only on spaces, so a temporary space is inserted after each non-space delimiter.
    """
    spaced = F.regexp_replace(text, _WORD_BREAK_PATTERN, "$1 ")
    capitalized = F.regexp_replace(F.initcap(spaced), _WORD_BREAK_PATTERN + " ", "$1")
    return F.when(text.rlike(_WORD_BREAK_PATTERN), capitalized).otherwise(
        F.initcap(text)
    )


def find_label_in_leading_words(
    text: Column, labels: Sequence[str], max_words: int
) -> Column:
    """Return the first of `labels` that is a case-insensitive substring of the first `max_words` words of `text`."""
    prefix = F.lower(F.regexp_extract(text, rf"(?U)^(?:\s*+\S++){{0,{max_words}}}", 0))
    label_by_keyword = {label.lower(): label for label in labels}
    keywords = [re.escape(keyword) for keyword in label_by_keyword]
    # Regex alternatives are tried in order, so label order takes precedence over position in the text.
    lookahead_pattern = "|".join(f".*?(?={keyword})" for keyword in keywords)
    return _map_values(
        F.regexp_extract(
            prefix, f"(?s)^(?:{lookahead_pattern})({'|'.join(keywords)})", 1
        ),
        label_by_keyword,
    )


def extract_distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphabetic tokens in `text`, or an empty array for null."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    return F.array_distinct(words)


def _map_values(text: Column, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), text
    )
