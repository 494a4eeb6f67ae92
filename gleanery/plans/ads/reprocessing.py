"""Reprocess archived and quarantined pages after a layout fix, without refetching them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode_outer, expr, lit, when

from gleanery.operators.keyed import with_membership_flag
from gleanery.operators.selectors import (
    extract_field_texts,
    clean_field_texts,
    with_document,
)
from gleanery.operators.stages import Stage
from gleanery.operators.tables import prevent_filter_pushdown
from gleanery.plans.ads.extraction import read_ad_pages
from gleanery.plans.ads.ingest import (
    ingest_pages,
    new_listings,
    opening_prices,
    touch_last_seen,
)
from gleanery.plans.ads.validation import (
    BAD_TEXT_SQL,
    ITEM_STAGES,
    validate_items,
    quarantine_ad_pages,
)
from gleanery.plans.crawl.archive import archive_pages
from gleanery.plans.crawl.layouts import (
    LAYOUTS,
    REVISED_LAYOUTS,
    Layout,
    filter_pages,
    dispatch_by_portal,
)
from gleanery.plans.crawl.requests import attach_context
from gleanery.plans.crawl.result_pages import read_result_pages, extract_sightings
from gleanery.sources.folders import checkpoint, scratch_table
from gleanery.sources.store import Append, Store, Upsert
from gleanery.sources.tables import column_names, read_pages, read_table, spread


def find_changed_fields(
    versions: DataFrame, old_layouts: Sequence[Layout], new_layouts: Sequence[Layout]
) -> DataFrame:
    """Return one row per archived ad or price page and field whose value differs between the old and new layouts.

    Each page is parsed once for both layouts, and only fields whose definitions differ are extracted.
    """
    new_by_portal = {layout.portal: layout for layout in new_layouts}
    old_layouts = [layout for layout in old_layouts if layout.portal in new_by_portal]
    if not old_layouts:
        raise ValueError("no portal has both an old and a new layout")

    def diff_field_definitions(old_layout: Layout) -> dict:
        sides = {
            "old": old_layout.fields,
            "new": new_by_portal[old_layout.portal].fields,
        }
        fields = {
            (side, name): field
            for side, side_fields in sides.items()
            for name, field in side_fields.items()
        }
        return {
            key: field
            for key, field in fields.items()
            if sides["old"].get(key[1]) != sides["new"].get(key[1])
        }

    def extract_texts(old_layout: Layout) -> Column:
        return (
            extract_field_texts(col("document"), fields)
            if (fields := diff_field_definitions(old_layout))
            else array()
        )

    def build_value_pairs(old_layout: Layout) -> Column:
        values = clean_field_texts(col("texts"), diff_field_definitions(old_layout))
        defaults = {
            name: col("canton") if name == "canton" else expr("string(NULL)")
            for _, name in values
        }
        rows = (
            array(
                lit(n), *(values.get((side, n), defaults[n]) for side in ("old", "new"))
            )
            for n in defaults
        )
        return array(*rows).cast("array<array<string>>")

    documents = with_document(filter_pages(versions, old_layouts, "ad", "price"))
    compared = documents.withColumn(
        "texts", prevent_filter_pushdown(dispatch_by_portal(old_layouts, extract_texts))
    ).withColumn(
        "pair", explode_outer(dispatch_by_portal(old_layouts, build_value_pairs))
    )
    return compared.filter("pair[1] IS DISTINCT FROM pair[2]").selectExpr(
        "url",
        "version_no",
        "seq",
        "portal",
        "pair[0] AS field_name",
        "pair[1] AS old_value",
        "pair[2] AS new_value",
    )


def reprocess_quarantined_pages(
    store: Store,
    requests: DataFrame,
    sightings: DataFrame,
    layouts: Sequence[Layout] = REVISED_LAYOUTS,
    stages: Mapping[int, Stage] = ITEM_STAGES,
) -> DataFrame:
    """Revalidate the store's ``quarantined_pages`` and insert the ads that are now valid and not yet stored.

    ``requests`` supplies missing cantons, and ``sightings`` (url, date) gives the days on which the ads were linked.
    A single commit appends the ads and their opening prices, removes all valid pages from quarantine and updates
    the reject reason of the rest. Returns each page with its ``outcome``.
    """
    quarantine = store.read("quarantined_pages")
    listings = store.read("listings")
    items = read_ad_pages(
        quarantine.selectExpr("*", "'ad' AS kind", "fetch_date AS fetched_at"), layouts
    ).selectExpr(
        *column_names("raw_listings"),
        "portal",
        "run_id",
        "request_url",
        "struct(reject_reason, bad_text) AS old",
    )
    validated = checkpoint(
        validate_items(
            _with_search_canton(items, requests, layouts), stages
        ).selectExpr("*", BAD_TEXT_SQL)
    )
    released = scratch_table(
        touch_last_seen(new_listings(validated, listings), sightings)
    )
    new_reasons = validated.filter(
        "reject_reason IS NOT NULL AND struct(reject_reason, bad_text) != old"
    )
    quarantine_updates = (
        quarantine.drop("reject_reason", "bad_text")
        .hint("merge")
        .join(new_reasons.select("seq", "reject_reason", "bad_text"), "seq")
    )
    store.commit(
        {
            "listings": Append(released),
            "prices": Append(opening_prices(released)),
            "quarantined_pages": Upsert(
                quarantine_updates.select(quarantine.columns),
                ["seq"],
                withdrawn=validated.filter("reject_reason IS NULL"),
            ),
        }
    )
    outcome_sql = "CASE WHEN is_known THEN 'known' WHEN date_last_seen IS NOT NULL THEN 'released' ELSE 'duplicate' END"
    return (
        with_membership_flag(
            validated.drop("date_last_seen"), listings, ["url"], "is_known"
        )
        .join(released.select("seq", "date_last_seen"), "seq", "left")
        .selectExpr(
            "seq",
            "url",
            "old.reject_reason AS old_reason",
            f"coalesce(reject_reason, {outcome_sql}) AS outcome",
            "canton",
            "price_chf",
            "date_last_seen",
        )
    )


def _with_search_canton(
    items: DataFrame, requests: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Fill null cantons from the request if the layout has no canton field. The items carry no HTML to shuffle."""
    uses_search_canton = col("portal").isin(
        [layout.portal for layout in layouts if "canton" not in layout.fields]
    )
    enriched = attach_context(items.selectExpr("*", "canton AS own_canton"), requests)
    canton = coalesce("own_canton", when(uses_search_canton, col("canton")))
    return enriched.withColumn("canton", canton).select(items.columns)


def reextract_archive(
    spark: SparkSession,
    data_dir: str,
    archive: str | None = None,
    old_layouts: Sequence[Layout] = LAYOUTS,
    new_layouts: Sequence[Layout] = REVISED_LAYOUTS,
) -> DataFrame:
    """Re-extract the archived page versions with the new layouts and report every field whose value changes.

    ``archive`` is the target of `archive_page_versions`. An existing archive is never modified; if there is none,
    it is first built there from the fetched pages.
    """
    store = Store(spark, archive)
    if "page_versions" not in store:
        store = archive_pages(read_table(spark, data_dir, "fetched_pages"), store.root)
    return find_changed_fields(
        spread(store.read("page_versions")), old_layouts, new_layouts
    )


def release_quarantined_ads(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    layouts: Sequence[Layout] = REVISED_LAYOUTS,
    stages: Mapping[int, Stage] = ITEM_STAGES,
) -> DataFrame:
    """Reprocess the quarantined ad pages with corrected layouts and store the recovered ads.

    If the target has no quarantine table yet, both portals are first ingested and quarantined with the default layouts.
    The ``outcome`` is a page's new reject reason, or ``known``, ``released`` or ``duplicate``.
    """
    input_tables = {
        table: read_table(spark, data_dir, table) for table in ("listings", "prices")
    }
    pages = read_pages(spark, data_dir)
    store = Store(spark, target)
    if "quarantined_pages" not in store:
        for layout in LAYOUTS:
            ingest_pages(
                pages,
                input_tables["listings"],
                input_tables["prices"],
                store.root,
                [layout],
            )
        quarantine_ad_pages(spark, data_dir, store.root)
    requests = read_table(spark, data_dir, "crawl_requests")
    sightings = extract_sightings(read_result_pages(pages, layouts), layouts)
    return reprocess_quarantined_pages(
        Store(spark, store.root, input_tables), requests, sightings, layouts, stages
    )
