"""Text cleaning and tokenization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmart.functions.binding import let

# A headline token: two or more Hangul syllables, Latin letters, digits, %, + or -.
TOKEN_PATTERN = "[가-힣A-Za-z0-9%+-]{2,}"


def is_missing(text: Column) -> Column:
    """Return whether a string is null or empty. Whitespace-only strings are not missing."""
    return F.coalesce(text, F.lit("")) == ""


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def trim_space(text: Column) -> Column:
    """Strip Unicode whitespace from both ends, including no-break and ideographic spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of Unicode whitespace with a single space and trim the result."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def tokens(text: Column) -> Column:
    """Tokenize a headline, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def last_url_segment(url: Column) -> Column:
    """Return the part of a URL after the last slash, ignoring trailing slashes."""
    return F.substring_index(F.regexp_replace(url, r"(?<!/)/+\z", ""), "/", -1)


def join_with_commas(values: Column) -> Column:
    """Format an array as ``a, b, c``, or return null if the result is empty."""
    return let(F.array_join(values, ", "), lambda joined: F.when(joined != "", joined))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in the given order."""
    return join_with_commas(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
