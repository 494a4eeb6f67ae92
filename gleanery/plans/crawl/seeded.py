"""Replay a full crawl over recorded pages, from the seed searches through pagination and links to stored listings.

The ingest jobs process every recorded page. This job processes only pages reachable from the seeds, assigns each ad the
canton of the search that found it, and tracks which requests have no recorded response yet.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gleanery.operators.depths import compute_shortest_depths
from gleanery.operators.keyed import first_per_key, skew_join
from gleanery.operators.stages import Stage
from gleanery.operators.tables import union_sources
from gleanery.plans.ads.extraction import with_item_columns
from gleanery.plans.ads.ingest import (
    listing_changes,
    new_listings,
    opening_prices,
    starting_tables,
)
from gleanery.plans.ads.validation import ITEM_STAGES, validate_items, rejected_items
from gleanery.plans.crawl.layouts import (
    LAYOUTS,
    Layout,
    filter_pages,
    dispatch_by_portal,
)
from gleanery.plans.crawl.requests import (
    SEARCH_CONTEXT_COLUMNS,
    build_seed_requests,
    build_candidate_requests,
    with_domain_check,
    with_request_key,
)
from gleanery.plans.crawl.result_pages import (
    RESULT_KINDS,
    extract_sightings,
    with_page_limit_check,
    with_result_columns,
)
from gleanery.plans.crawl.skipping import read_documents, skipped_pages
from gleanery.sources.folders import scratch_table
from gleanery.sources.store import Append, Replace, Store
from gleanery.sources.tables import column_names, read_pages, read_table

_REQUEST_KEY = ["run_id", "portal", "request_key"]


def crawl_pages(
    searches: DataFrame,
    portals: DataFrame,
    pages: DataFrame,
    listings: DataFrame,
    prices: DataFrame | None = None,
    target: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    stages: Mapping[int, Stage] = ITEM_STAGES,
) -> DataFrame:
    """Crawl each run's recorded pages, starting from its portal's seeds (see `build_seed_requests`).

    A single commit updates the same tables as `ingest_pages` and overwrites ``open_requests``, the fetcher's backlog.
    Returns each run's requests with their ``depth``, the ``seq`` of their response and their ``outcome``:
    ``unanswered``, ``followed``, ``inserted``, ``known``, or the ad's rejection reason.
    """
    store = Store(pages.sparkSession, target, {"listings": listings, "prices": prices})
    stored_listings = store.read("listings")
    crawled_pages = filter_pages(pages, layouts, "ad", *RESULT_KINDS)
    run_searches = with_request_key(
        crawled_pages.select("run_id", "portal").distinct().join(searches, "portal")
    )
    seeds = scratch_table(
        first_per_key(run_searches, _REQUEST_KEY, ["canton", "request_url"])
    )
    responses = _get_first_responses(crawled_pages, seeds, layouts)
    candidates = build_candidate_requests(
        filter_pages(responses, layouts, *RESULT_KINDS), stored_listings, layouts
    )
    requests = _find_reachable_requests(
        seeds, with_domain_check(candidates, portals).filter("allowed"), responses
    )

    visited = responses.join(
        requests.filter("seq IS NOT NULL").selectExpr("seq", "canton AS search_canton"),
        "seq",
    )
    canton = dispatch_by_portal(
        layouts,
        lambda layout: col("canton" if "canton" in layout.fields else "search_canton"),
    )
    items = (
        visited.filter("kind = 'ad'")
        .withColumn("canton", canton)
        .select("portal", *column_names("raw_listings"))
    )
    validated = scratch_table(validate_items(items, stages))
    inserted = scratch_table(new_listings(validated, stored_listings))
    pending = requests.filter("seq IS NULL")
    store.commit(
        {
            "listings": listing_changes(
                stored_listings, inserted, extract_sightings(visited, layouts)
            ),
            "prices": Append(opening_prices(inserted)),
            "rejected_items": rejected_items(validated),
            "skipped_pages": skipped_pages(visited),
            "open_requests": Replace(
                pending.select(
                    "run_id", "portal", "kind", "request_url", *SEARCH_CONTEXT_COLUMNS
                )
            ),
        }
    )

    item_outcomes = validated.join(
        inserted.selectExpr("seq", "'inserted' AS fate"), "seq", "left"
    )
    item_outcomes = item_outcomes.selectExpr(
        "seq", "coalesce(reject_reason, fate, 'known') AS outcome"
    )
    completed = (
        requests.filter("seq IS NOT NULL")
        .join(item_outcomes, "seq", "left")
        .fillna({"outcome": "followed"})
    )
    outcomes = completed.unionByName(pending.withColumn("outcome", lit("unanswered")))
    return outcomes.selectExpr(
        *_REQUEST_KEY, "int(depth) AS depth", "canton", "seq", "outcome"
    )


def _get_first_responses(
    crawled_pages: DataFrame, seeds: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return the parsed fields of the first non-empty page per run and request key. Only seeds have a ``page_template``."""
    documents = read_documents(with_request_key(crawled_pages.filter("html != ''")))
    parsed = with_item_columns(with_result_columns(documents, layouts), layouts).drop(
        "document", "page_template"
    )
    responses = first_per_key(parsed, _REQUEST_KEY, ["seq"])
    return scratch_table(
        with_page_limit_check(
            responses.join(
                seeds[[*_REQUEST_KEY, "page_template"]], _REQUEST_KEY, "left"
            )
        )
    )


def _find_reachable_requests(
    seeds: DataFrame, candidates: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the seeds and all requests reachable from them, each with its response and its nearest seed's context.

    Only result pages have outgoing links, so the graph is limited to them. The far more numerous ads are joined afterwards.
    """
    response_lookup = responses.selectExpr(
        *_REQUEST_KEY, "seq", "kind != 'ad' AS leads_on"
    )
    seed_requests = seeds.join(response_lookup, _REQUEST_KEY, "left").selectExpr(
        "*", "request_url AS start_url", "0L AS depth"
    )
    links = candidates.select(*_REQUEST_KEY, "request_url", "kind", "source_seq")
    links = scratch_table(skew_join(links, response_lookup, _REQUEST_KEY))
    roots = seed_requests.filter("leads_on").selectExpr(
        "run_id AS graph", "seq AS root", *SEARCH_CONTEXT_COLUMNS
    )
    edges = links.filter("leads_on").selectExpr(
        "run_id AS graph", "source_seq AS source", "seq AS target"
    )
    depths = skew_join(
        compute_shortest_depths(roots, edges), roots, ["graph", "root"], "inner"
    )
    nearest_seeds = first_per_key(depths, ["node"], ["depth", "canton"])
    sources = nearest_seeds.selectExpr(
        "node AS source_seq", "depth + 1 AS depth", *SEARCH_CONTEXT_COLUMNS
    )
    requests = union_sources(
        seed_requests, skew_join(links, sources, ["source_seq"], "inner")
    )
    order_by = ["depth", "canton", "source_seq", "request_url", "kind"]
    return scratch_table(first_per_key(requests, _REQUEST_KEY, order_by))


def crawl_from_seeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Crawl both portals' recorded pages, starting from the canton searches, and list the requests still to fetch."""
    portals = read_table(spark, data_dir, "portals")
    searches = build_seed_requests(
        read_table(spark, data_dir, "search_regions"), portals
    )
    initial_tables = starting_tables(spark, data_dir, target)
    return crawl_pages(
        searches, portals, read_pages(spark, data_dir), *initial_tables, target
    )
