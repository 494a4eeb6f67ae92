"""Track the pages that a job skipped so they can be distinguished from empty pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, when

from gleanery.functions.markup import get_conversion_error
from gleanery.operators.selectors import with_document
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Store, Upsert


def build_skipped_struct(url: Column, reason: Column) -> Column:
    """Build the ``skipped`` column: a (url, reason) struct, or null if ``reason`` is null."""
    return when(reason.isNotNull(), struct(url.alias("url"), reason.alias("reason")))


def read_documents(pages: DataFrame) -> DataFrame:
    """Apply `with_document` to fetched pages and set ``skipped`` for those that cannot be converted."""
    documents = with_document(pages)
    return documents.withColumn(
        "skipped",
        build_skipped_struct(
            documents["url"], get_conversion_error(documents["document"])
        ),
    )


def skipped_pages(parsed_pages: DataFrame) -> Upsert:
    """Build an upsert of the ``skipped`` pages as (seq, url, reason), keyed by fetch so that reruns are idempotent."""
    return Upsert(
        parsed_pages.filter("skipped IS NOT NULL").select("seq", "skipped.*"), ["seq"]
    )


def record_skipped_pages(parsed_pages: DataFrame, target: str | None) -> DataFrame:
    """Upsert into ``skipped_pages`` if a target is given, and return the input (one row per fetch) unchanged.

    The pages are checkpointed before the write to avoid parsing them twice.
    """
    if target:
        parsed_pages = checkpoint(parsed_pages)
        Store(parsed_pages.sparkSession, target).commit(
            {"skipped_pages": skipped_pages(parsed_pages)}
        )
    return parsed_pages
