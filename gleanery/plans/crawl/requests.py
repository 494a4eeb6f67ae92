"""Plan requests for an external fetcher: start pages, new ads and subsequent result pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from gleanery.functions.urls import matches_domain, request_key, url_host
from gleanery.operators.keyed import first_per_key, skew_join
from gleanery.operators.sketches import build_bloom_filter, with_bloom_test
from gleanery.operators.tables import union_sources
from gleanery.plans.ads.stored import get_known_urls
from gleanery.plans.crawl.layouts import (
    LAYOUTS,
    Layout,
    filter_pages,
    dispatch_by_portal,
)
from gleanery.plans.crawl.result_pages import (
    RESULT_KINDS,
    extract_ad_links,
    extract_next_page_links,
    build_pagination_requests,
    parse_results,
    with_page_limit_check,
)
from gleanery.plans.crawl.skipping import skipped_pages
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Append, Change, Replace, Store
from gleanery.sources.tables import read_table, spread

SEARCH_CONTEXT_COLUMNS = ("start_url", "page_template", "canton")


def build_seed_requests(regions: DataFrame, portals: DataFrame) -> DataFrame:
    """Build a request for each region's first result page, including its pagination URL template."""
    searches = regions.join(portals, "portal").selectExpr(
        "*", "replace(url_template, '{slug}', slug) AS search"
    )
    return searches.selectExpr(
        "portal",
        "canton",
        "'start' AS kind",
        "replace(search, '{page}', '1') AS request_url",
        "IF(contains(url_template, '{page}'), search, NULL) AS page_template",
    )


def with_domain_check(requests: DataFrame, portals: DataFrame) -> DataFrame:
    """Add ``host`` and ``allowed``. Requests must match their portal's domain, except for price checks."""
    with_host = requests.withColumn("host", url_host(requests["request_url"]))
    joined = with_host.join(
        portals.select("portal", "allowed_domain"), "portal", "left"
    )
    is_allowed = expr("kind = 'price'") | matches_domain(
        joined["host"], joined["allowed_domain"]
    )
    return joined.withColumn("allowed", is_allowed).drop("allowed_domain")


def with_request_key(requests: DataFrame) -> DataFrame:
    """Add ``request_key``, used to deduplicate requests within a run."""
    return requests.withColumn("request_key", request_key(requests["request_url"]))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the earliest request per run and request key, with the number of requests in that group."""
    earliest_sql = (
        "min(struct(issued_at, request_id, request_url, kind, canton)) AS earliest"
    )
    return (
        with_request_key(requests.dropDuplicates(["request_id"]))
        .groupBy("run_id", "request_key")
        .agg(expr(earliest_sql), expr("count(*) AS n_requests"))
        .select("run_id", "request_key", "earliest.*", "n_requests")
        .drop("issued_at")
    )


def attach_context(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``request_id`` and search context to each page from its run's earliest matching request with context."""
    join_keys = ["run_id", "request_url"]
    earliest = first_per_key(
        requests.filter("canton IS NOT NULL"), join_keys, ["issued_at", "request_id"]
    )
    return skew_join(
        pages.drop(*SEARCH_CONTEXT_COLUMNS),
        earliest.select(*join_keys, "request_id", *SEARCH_CONTEXT_COLUMNS),
        join_keys,
    )


def filter_new_links(links: DataFrame, listings: DataFrame) -> DataFrame:
    """Return links to ads that are not stored yet."""
    return skew_join(
        links, get_known_urls(listings).toDF("link_key"), ["link_key"], "left_anti"
    )


def filter_seen_links(links: DataFrame, listings: DataFrame) -> DataFrame:
    """Return links to ads that are already stored and do not need to be fetched."""
    return skew_join(
        links, get_known_urls(listings).toDF("link_key"), ["link_key"], "left_semi"
    )


def build_candidate_requests(
    results: DataFrame, listings: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Build requests for new ads and later result pages from `parse_results`; ``source_seq`` is the referring page."""
    source_columns = ("run_id", "portal", "canton", "seq AS source_seq")
    candidates = union_sources(
        filter_new_links(extract_ad_links(results, layouts), listings).selectExpr(
            *source_columns, "link_url AS request_url", "'ad' AS kind"
        ),
        build_pagination_requests(results).selectExpr(
            *source_columns, "request_url", "'results' AS kind"
        ),
        extract_next_page_links(results).selectExpr(
            *source_columns, "next_url AS request_url", "'results' AS kind"
        ),
    )
    return with_request_key(candidates)


def next_requests(
    results: DataFrame,
    listings: DataFrame,
    portals: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Deduplicate the output of `build_candidate_requests` within each run and drop offsite requests."""
    keys = ["run_id", "portal", "request_key"]
    # Requests with the same key share a host, so deduplicate first and check the domain on fewer rows.
    deduplicated = first_per_key(
        build_candidate_requests(results, listings, layouts),
        keys,
        ["source_seq", "request_url", "kind"],
    )
    allowed = with_domain_check(deduplicated, portals).filter("allowed")
    return allowed.select(*keys, "request_url", "kind", "canton", "source_seq")


def publish_plan(
    plan: DataFrame, runs: DataFrame, target: str | None = None, **extra_changes: Change
) -> Store:
    """Replace the requests of ``runs`` with ``plan``, writing plain Parquet that any reader can consume directly."""
    store = Store(plan.sparkSession, target)
    if (
        "requests" not in store
        or skew_join(store.read("requests"), runs, ["run_id"], "left_semi").isEmpty()
    ):
        return store.commit({"requests": Append(plan), **extra_changes})
    other_run_requests = skew_join(
        store.read("requests"), runs, ["run_id"], "left_anti"
    )
    return store.commit(
        {"requests": Replace(plan.unionByName(other_run_requests)), **extra_changes}
    )


def find_failed_requests(pages: DataFrame) -> DataFrame:
    """Return the latest attempt of each request that yielded only errors or empty pages within a run."""
    attempts = pages.groupBy("run_id", "request_url").agg(
        expr(
            f"max_by(struct(portal, kind, {', '.join(SEARCH_CONTEXT_COLUMNS)}), seq) AS request"
        ),
        expr("count(DISTINCT seq) AS n_attempts"),
        expr("count_if(html != '') AS n_served"),
    )
    return attempts.filter("n_served = 0").select(
        "run_id", "request_url", "request.*", "n_attempts"
    )


def start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a crawl with one request per portal and canton."""
    return build_seed_requests(
        read_table(spark, data_dir, "search_regions"),
        read_table(spark, data_dir, "portals"),
    )


def filter_offsite_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request matches its portal's domain. Look-alike hosts count as offsite."""
    requests = read_table(spark, data_dir, "crawl_requests").dropDuplicates(
        ["request_id"]
    )
    checked = with_domain_check(requests, read_table(spark, data_dir, "portals"))
    return checked.select("request_id", "request_url", "host", "allowed")


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each run's first request for a URL, ignoring fragments and query parameter order."""
    return deduplicate_requests(read_table(spark, data_dir, "crawl_requests"))


def restore_page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing search context on crawled pages from their originating requests."""
    pages = read_table(spark, data_dir, "fetched_pages").filter(
        "kind != 'price' AND canton IS NULL"
    )
    pages_without_context = pages.select("seq", "run_id", "request_url").distinct()
    restored = attach_context(
        pages_without_context, read_table(spark, data_dir, "crawl_requests")
    )
    return restored.select("seq", "request_url", "request_id", *SEARCH_CONTEXT_COLUMNS)


def plan_next_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fetcher's next requests to the ``requests`` table, replacing any earlier plan for the same runs."""
    listings, portals = (
        read_table(spark, data_dir, table) for table in ("listings", "portals")
    )
    pages = read_table(spark, data_dir, "fetched_pages")
    runs = filter_pages(pages, LAYOUTS, *RESULT_KINDS).select("run_id").distinct()
    results = checkpoint(with_page_limit_check(parse_results(spread(pages))))
    plan = next_requests(results, listings, portals)
    return publish_plan(plan, runs, target, skipped_pages=skipped_pages(results)).read(
        "requests"
    )


def retry_failed_fetches(
    spark: SparkSession, data_dir: str, target: str | None = None, max_attempts: int = 3
) -> DataFrame:
    """Write requests that returned only errors or empty pages, and have attempts left, to ``retry_requests``."""
    retries = find_failed_requests(read_table(spark, data_dir, "fetched_pages")).filter(
        f"n_attempts < {max_attempts}"
    )
    return (
        Store(spark, target)
        .commit({"retry_requests": Replace(retries)})
        .read("retry_requests")
    )


def approx_known_url_screen(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a Bloom filter of stored URLs to ``known_url_filter`` and test ad requests against the filter alone.

    There are no false negatives: a stored ad is always ``maybe_known``, so any other URL is definitely new.
    """
    bloom_filter = build_bloom_filter(read_table(spark, data_dir, "listings"), "url")
    store = Store(spark, target).commit({"known_url_filter": Replace(bloom_filter)})
    requests = read_table(spark, data_dir, "crawl_requests").filter("kind = 'ad'")
    link_key = coalesce(
        dispatch_by_portal(
            LAYOUTS, lambda layout: layout.ad_key(requests["request_url"])
        ),
        "request_url",
    )
    keys = requests.select(link_key.alias("link_key")).distinct()
    return with_bloom_test(
        keys, "link_key", store.read("known_url_filter"), "maybe_known"
    )
