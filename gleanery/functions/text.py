"""Cleaning functions for text from scraped pages and input files. Nulls propagate unless documented otherwise."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    split_part,
)

# Characters in the labels that portals display around a value. Each string is a character set, not a prefix or suffix.
SEPARATOR_CHARACTERS = ", "
CURRENCY_CHARACTERS = "CHF .—–"
ROOM_LABEL_CHARACTERS = " Zimer"
AREA_UNIT_CHARACTERS = " m²"
THOUSANDS_MARK = "’"

WHITE_SPACE = r"\p{IsWhite_Space}"


def get_nth_node(nodes: Column, position: int) -> Column:
    """Return the array element at a 1-based position, or an empty string if there is none."""
    return coalesce(get(nodes, position - 1), lit(""))


def first_non_empty(values: Column) -> Column:
    """Return the first array element that is neither null nor empty. Whitespace counts as non-empty."""
    return get(F.filter(values, lambda value: value != ""), 0)


def nth_token(text: Column, position: int) -> Column:
    """Split on every space and return the token at a 1-based position, or an empty string if there is none."""
    return split_part(text, lit(" "), lit(position))


def trim_separators(text: Column) -> Column:
    """Trim commas and spaces: ``", SG"`` becomes ``"SG"``."""
    return btrim(text, lit(SEPARATOR_CHARACTERS))


def trim_currency(text: Column) -> Column:
    """Trim the currency label: ``"CHF 1850.—"`` becomes ``"1850"``. Keep ASCII hyphens, which may be minus signs."""
    return btrim(text, lit(CURRENCY_CHARACTERS))


def trim_room_label(text: Column) -> Column:
    """Trim the room label: ``"3,5 Zimmer"`` becomes ``"3,5"``."""
    return btrim(text, lit(ROOM_LABEL_CHARACTERS))


def trim_area_unit(text: Column) -> Column:
    """Trim the area unit: ``"85 m²"`` becomes ``"85"``, while ``"85 m2"`` is unchanged."""
    return btrim(text, lit(AREA_UNIT_CHARACTERS))


def trim_white_space(text: Column) -> Column:
    """Trim Unicode whitespace, including non-breaking spaces, from both ends."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def drop_thousands_mark(text: Column) -> Column:
    """Remove thousands separators: ``"1’850"`` becomes ``"1850"``. ASCII apostrophes are kept."""
    return replace(text, lit(THOUSANDS_MARK), lit(""))


def decimal_comma(text: Column) -> Column:
    """Replace decimal points with commas: ``"3.5"`` becomes ``"3,5"``."""
    return replace(text, lit("."), lit(","))


def dots_to_underscores(text: Column) -> Column:
    """Replace dots with underscores: ``"basic.4y"`` becomes ``"basic_4y"``."""
    return replace(text, lit("."), lit("_"))


def sentinel_to_null(text: Column, sentinel: str) -> Column:
    """Replace values that exactly match the missing-value sentinel with null."""
    return nullif(text, lit(sentinel))


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    return sentinel_to_null(text, "")
