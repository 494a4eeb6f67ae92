"""Cast and validate scraped ad items, recording the first failed rule for each rejected item."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.parsing import lenient_date, lenient_int
from gleanery.functions.text import blank_to_null
from gleanery.operators.stages import (
    Stage,
    Step,
    filter_accepted,
    apply_stages,
    make_cleaning_stage,
    make_optional_columns_stage,
    filter_rejected,
    make_validation_stage,
)
from gleanery.plans.ads.extraction import read_ad_pages
from gleanery.plans.crawl.layouts import LAYOUTS, Layout
from gleanery.plans.crawl.skipping import record_skipped_pages
from gleanery.sources.store import Replace, Store, Upsert
from gleanery.sources.tables import column_names, read_pages, read_table

ITEM_COLUMNS = tuple(
    "zip_code" if name == "zip" else name for name in column_names("listings")
)

FIELD_PARSERS: Mapping[str, Step] = {
    "price_chf": lenient_int,
    "area_m2": lenient_int,
    "utilities_chf": lenient_int,
    "date_available": lenient_date,
}
# Conditions that an item must satisfy after casting, keyed by reject reason. Only the first failure is reported.
VALIDATION_RULES = {
    "bad_price": "price_chf IS NOT NULL",
    "bad_zip": r"zip_code RLIKE r'\A\p{Nd}{4}\z'",
    "no_rooms": "rooms IS NOT NULL",
    "no_location": "address IS NOT NULL AND city IS NOT NULL AND canton IS NOT NULL",
}
_TEXT_FIELDS = ("address", "zip_code", "city", "canton", "rooms", "floor")

# Apply defaults, then cast, then validate. The gaps between priorities leave room for custom stages.
ITEM_STAGES: Mapping[int, Stage] = {
    10: make_optional_columns_stage(
        "area_m2", "floor", "utilities_chf", "date_available"
    ),
    20: make_cleaning_stage(
        **dict.fromkeys(_TEXT_FIELDS, blank_to_null), **FIELD_PARSERS
    ),
    30: make_validation_stage(**VALIDATION_RULES),
}
PRE_CAST_PRIORITY = 15
# Selects the text that caused the rejection from the output of `validate_items`.
BAD_TEXT_SQL = "CASE reject_reason WHEN 'bad_price' THEN scraped.price_chf WHEN 'bad_zip' THEN zip_code END AS bad_text"


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraped items from the data directory, deduplicated by ``seq``."""
    return read_table(spark, data_dir, "raw_listings").dropDuplicates(["seq"])


def validate_items(
    items: DataFrame, stages: Mapping[int, Stage] = ITEM_STAGES
) -> DataFrame:
    """Cast and validate items, adding ``reject_reason`` and preserving the raw values in the ``scraped`` struct."""
    return apply_stages(items.selectExpr("*", "struct(*) AS scraped"), stages)


def rejected_items(validated: DataFrame) -> Upsert:
    """Build an upsert of rejected items and their reasons, keyed by fetch so that reruns are idempotent."""
    return Upsert(
        filter_rejected(validated).selectExpr(
            "seq", "url", "reject_reason", "to_json(scraped) AS scraped"
        ),
        ["seq"],
    )


def find_rejected_pages(
    pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS, target: str | None = None
) -> DataFrame:
    """Return ad pages that yield no valid item, with the columns needed to reprocess. Only their HTML is shuffled."""
    items = read_ad_pages(
        pages.selectExpr("*", "struct(run_id, request_url, canton, html) AS page"),
        layouts,
    )
    columns = (
        "seq",
        "portal",
        "url",
        "date_scraped AS fetch_date",
        "reject_reason",
        BAD_TEXT_SQL,
        "page.*",
        "skipped",
    )
    rejected = (
        filter_rejected(validate_items(items))
        .selectExpr(*columns)
        .dropDuplicates(["seq"])
    )
    return record_skipped_pages(rejected, target).drop("skipped")


def validate_listing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every scraped item and report its first failed rule, in the order price, postcode, rooms, location."""
    return validate_items(read_items(spark, data_dir)).select(
        *ITEM_COLUMNS, "reject_reason"
    )


def export_item_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the accepted items to the ``item_feed`` table as UTF-8 JSON Lines and return the written table."""
    items = filter_accepted(validate_listing_items(spark, data_dir))
    return (
        Store(spark, target)
        .commit({"item_feed": Replace(items, "json")})
        .read("item_feed")
    )


def quarantine_ad_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert ad pages that yield no valid listing into ``quarantined_pages`` and return that table without HTML."""
    upsert = Upsert(
        find_rejected_pages(read_pages(spark, data_dir), target=target), ["seq"]
    )
    quarantine = (
        Store(spark, target)
        .commit({"quarantined_pages": upsert})
        .read("quarantined_pages")
    )
    return quarantine.select(
        "seq", "portal", "url", "fetch_date", "reject_reason", "bad_text"
    )
