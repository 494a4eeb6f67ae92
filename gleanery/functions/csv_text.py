"""Parse CSV records whose column count and order are not known in advance."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    startswith,
    transform,
    when,
)

from gleanery.functions.parsing import is_full_match

# Strings that represent null in input files.
NULL_VALUES = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

_FIELD = '(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
# Matches the opening quote, an escaped (doubled) quote, or the closing quote with any trailing text.
_QUOTING = r'(?s)\A"|"(")|"(.*)'


def has_unclosed_quote(text: Column) -> Column:
    """Check whether text starting a record has an unclosed quoted field. Quotes inside unquoted fields are ignored."""
    return contains(text, lit('"')) & ~is_full_match(text, f"{_FIELD}(?:,{_FIELD})*+")


def csv_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Return null if a quoted field is never closed."""

    def unquote(field: Column) -> Column:
        return when(
            startswith(field, quote), regexp_replace(field, _QUOTING, "$1$2")
        ).otherwise(field)

    quote = lit('"')
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD})"), 1)
    is_closed = ~has_unclosed_quote(line)
    return when(~contains(line, quote), split(line, ",")).when(
        is_closed, transform(fields, unquote)
    )


def csv_header(line: Column) -> Column:
    """Parse column names from a header line, ignoring any byte-order mark. Return null if the header is empty."""
    header = regexp_replace(line, r"\A\x{FEFF}+", "")
    return when(header != "", csv_fields(header))


def parse_csv_values(line: Column) -> Column:
    """Split a line with `csv_fields` and replace any of the `NULL_VALUES` with null."""
    return transform(csv_fields(line), missing_to_null)


def missing_to_null(field: Column) -> Column:
    """Replace any of the `NULL_VALUES` with null."""
    return when(~field.isin(*NULL_VALUES), field)
