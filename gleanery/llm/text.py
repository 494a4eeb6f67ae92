"""Column functions for document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, translate


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")
