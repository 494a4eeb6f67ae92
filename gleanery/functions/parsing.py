"""Parse strings into typed values. Invalid input becomes null, whether or not ANSI mode is enabled."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    find_in_set,
    lit,
    nullif,
    regexp_extract,
    regexp_like,
    split_part,
    try_make_timestamp_ntz,
    when,
)

from gleanery.functions.text import WHITE_SPACE, blank_to_null

MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_INTEGER = "[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DAY_MONTH_YEAR = r"[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def strict_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer. No surrounding characters are allowed."""
    return when(is_full_match(text, _INTEGER), text).try_cast("bigint")


def lenient_int(text: Column) -> Column:
    """Parse like `strict_int`, but allow surrounding whitespace, as pages often pad with ``&nbsp;``."""
    digits = regexp_extract(text, rf"\A{WHITE_SPACE}*+({_INTEGER}){WHITE_SPACE}*+\z", 1)
    return blank_to_null(digits).try_cast("bigint")


def strict_double(text: Column) -> Column:
    """Parse optionally signed ASCII digits with at most one decimal point. Exponents and ``Infinity`` return null."""
    return when(is_full_match(text, _DECIMAL), text).try_cast("double")


def assemble_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts. Return null if any part is null or the date is invalid."""
    zero = lit(0)
    parts = (part.try_cast("int") for part in (year, month, day))
    return try_make_timestamp_ntz(*parts, zero, zero, zero).cast("date")


def lenient_date(text: Column) -> Column:
    """Parse a day.month.year date. Zero-padding is optional for day and month; the year must have four digits."""
    day, month, year = (
        split_part(text, lit("."), lit(position)) for position in (1, 2, 3)
    )
    return when(is_full_match(text, _DAY_MONTH_YEAR), assemble_date(year, month, day))


def month_number(text: Column) -> Column:
    """Map the lowercase names ``jan`` through ``dec`` to 1-12. Strings of ASCII digits are cast to integers."""
    by_name = nullif(find_in_set(text, lit(",".join(MONTH_NAMES))), lit(0))
    return coalesce(by_name, when(is_full_match(text, "[0-9]+"), text).try_cast("int"))


def map_boolean(text: Column, meanings: Mapping[str, bool]) -> Column:
    """Map a string to a boolean by exact lookup in ``meanings``. Unmapped values become null."""
    true_values, false_values = (
        [key for key, value in meanings.items() if value is flag]
        for flag in (True, False)
    )
    return when(text.isin(true_values), True).when(text.isin(false_values), False)
