"""Parse search result pages to extract ad links and pagination."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, get, isnotnull, to_date, when

from gleanery.functions.parsing import lenient_int
from gleanery.functions.urls import resolve_url
from gleanery.functions.xpath import extract_nodes
from gleanery.plans.crawl.layouts import (
    LAYOUT_A,
    LAYOUT_B,
    LAYOUTS,
    Layout,
    filter_pages,
    dispatch_by_portal,
)
from gleanery.plans.crawl.skipping import (
    record_skipped_pages,
    read_documents,
    build_skipped_struct,
)
from gleanery.sources.tables import read_pages

RESULT_KINDS = ("start", "results")
# Upper bound on result pages per search. A larger page count is really another value, such as an id or an ad count.
MAX_PAGES = 1_000_000

_PAGES_PER_BLOCK = 10_000


def with_result_columns(documents: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add ``hrefs``, ``base_url``, ``page_count`` and ``next_href`` to pages that have a ``document`` column.

    Spark evaluates only the XPaths whose columns are used, and only on result pages.
    """
    document = col("document")
    is_start = expr("kind = 'start'")
    is_result = col("kind").isin(*RESULT_KINDS)

    def extract_first(path: str | None) -> Column:
        return get(extract_nodes(document, path), 0) if path else expr("string(NULL)")

    extracted = documents.withColumns(
        {
            "hrefs": when(
                is_result,
                dispatch_by_portal(
                    layouts, lambda layout: extract_nodes(document, layout.links)
                ),
            ),
            "page_count": when(
                is_start,
                dispatch_by_portal(
                    layouts, lambda layout: extract_first(layout.page_count)
                ),
            ),
            "next_href": when(
                is_result,
                dispatch_by_portal(
                    layouts, lambda layout: extract_first(layout.next_page)
                ),
            ),
            "base_href": when(
                is_result & document.contains("<base "), extract_first("//base/@href")
            ),
            "page_url": documents["url"],
            "date": to_date("fetched_at"),
        }
    )
    base_url = when(
        isnotnull("base_href"),
        resolve_url(extracted["page_url"], extracted["base_href"]),
    )
    return extracted.withColumn("base_url", coalesce(base_url, "page_url")).drop(
        "base_href"
    )


def read_result_pages(
    pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse result pages using `with_result_columns`, keeping their search context and any duplicate rows."""
    results = with_result_columns(
        read_documents(filter_pages(pages, layouts, *RESULT_KINDS)), layouts
    )
    context_columns = (
        "seq",
        "run_id",
        "portal",
        "page_template",
        "canton",
        "page_url",
        "date",
    )
    return results.select(
        *context_columns, "hrefs", "base_url", "page_count", "next_href", "skipped"
    )


def parse_results(pages: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return `read_result_pages` with one row per fetch, deduplicating after the HTML has been dropped."""
    return read_result_pages(pages, layouts).dropDuplicates(["seq"])


def extract_ad_links(
    results: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode `parse_results` output to one row per link, with its absolute ``link_url`` and its ad's ``link_key``."""
    links = results.selectExpr(
        "*", "posexplode_outer(hrefs) AS (link_index, href)"
    ).filter("href IS NOT NULL")
    resolved = links.withColumns(
        {
            "link_no": expr("link_index + 1"),
            "link_url": resolve_url(links["base_url"], links["href"]),
        }
    )
    keyed = resolved.withColumn(
        "link_key",
        dispatch_by_portal(layouts, lambda layout: layout.ad_key(resolved["link_url"])),
    )
    return keyed.drop("hrefs", "href", "link_index")


def extract_sightings(
    results: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return a (url, date) row per result page link, recording that the ad with that key was online that day."""
    return extract_ad_links(results, layouts).selectExpr("link_key AS url", "date")


def with_page_limit_check(results: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Mark parsed result pages as ``skipped`` if their page count is too high for `build_pagination_requests`."""
    reason = when(lenient_int(results["page_count"]) > max_pages, "absurd_pager")
    return results.withColumn(
        "skipped",
        coalesce("skipped", build_skipped_struct(results["page_url"], reason)),
    )


def build_pagination_requests(
    results: DataFrame, max_pages: int = MAX_PAGES
) -> DataFrame:
    """Generate ``page_no`` and ``request_url`` for pages 2 to N of each paginated start page in `parse_results`.

    A page count above ``max_pages`` yields no rows and does not affect other pages; `with_page_limit_check` reports it.
    """
    page_counts = results.filter("page_template IS NOT NULL").select(
        "seq",
        "run_id",
        "portal",
        "canton",
        "page_template",
        lenient_int(results["page_count"]).alias("n_pages"),
    )
    # Expand in blocks so that a large page range does not end up in a single array or a single task.
    block_starts_sql = f"sequence(2L, n_pages, {_PAGES_PER_BLOCK})"
    blocks = page_counts.filter(f"n_pages BETWEEN 2 AND {max_pages}").selectExpr(
        "*", f"explode({block_starts_sql}) AS low"
    )
    expanded = blocks.repartition("seq", "low").selectExpr(
        "*",
        f"explode(sequence(low, least(low + {_PAGES_PER_BLOCK - 1}, n_pages))) AS page_no",
    )
    return expanded.selectExpr(
        "seq",
        "page_no",
        "run_id",
        "portal",
        "canton",
        "replace(page_template, '{page}', page_no) AS request_url",
    )


def extract_next_page_links(results: DataFrame) -> DataFrame:
    """Return the `parse_results` rows that have a next-page link, resolved to an absolute ``next_url``."""
    next_url = resolve_url(results["base_url"], results["next_href"]).alias("next_url")
    return results.filter("next_href IS NOT NULL").select(
        "seq", "run_id", "portal", "canton", "page_url", next_url
    )


def extract_result_links(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List every link on both portals' result pages, with its absolute URL and ad key."""
    links = extract_ad_links(
        record_skipped_pages(parse_results(read_pages(spark, data_dir)), target)
    )
    return links.select("seq", "link_no", "portal", "page_url", "link_url", "link_key")


def expand_result_pages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Build requests for pages 2 to N of every search on portal a, where N is the page count on the start page."""
    start_pages = parse_results(
        read_pages(spark, data_dir).filter("kind = 'start'"), [LAYOUT_A]
    )
    return build_pagination_requests(
        record_skipped_pages(with_page_limit_check(start_pages, max_pages), target),
        max_pages,
    ).drop("portal")


def next_page_edges(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract the next-page link of each result page on portal b, including links to earlier pages."""
    return extract_next_page_links(
        record_skipped_pages(
            parse_results(read_pages(spark, data_dir), [LAYOUT_B]), target
        )
    ).drop("portal")
