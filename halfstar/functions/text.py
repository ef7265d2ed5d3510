"""String parsing expressions. Malformed input returns null and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a 64-bit integer.
_INTEGER_PATTERN = r"\A *([0-9]{1,18}) *\z"
_NUMBER_PATTERN = r"\A *(-?[0-9]+(?:\.[0-9]+)?) *\z"

# Titles end with the release year in parentheses; only the last seven characters are searched.
_TITLE_SUFFIX_LENGTH = 7
_FIRST_BRACKETED_NUMBER_PATTERN = r"\A[^()]*\(([0-9]+)\)"


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def parse_integer(field: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits, optionally space-padded, as a bigint."""
    return F.regexp_extract(field, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_number(field: Column | str) -> Column:
    """Parse a plain decimal (``4``, ``3.5``, ``-1``), optionally space-padded, as a double."""
    return F.regexp_extract(field, _NUMBER_PATTERN, 1).try_cast("double")


def release_year(title: Column | str = "title") -> Column:
    """Extract the year from the first parentheses in a title's suffix: ``Zem (2004)`` gives 2004."""
    suffix = F.right(title, F.lit(_TITLE_SUFFIX_LENGTH))
    return F.regexp_extract(suffix, _FIRST_BRACKETED_NUMBER_PATTERN, 1).try_cast("int")


def single_genres(genres: Column | str = "genres") -> Column:
    """Split a ``|``-delimited string into distinct non-empty genres, without normalizing them."""
    return F.array_distinct(F.array_remove(F.split(genres, r"\|"), ""))
