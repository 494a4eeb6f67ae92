"""Traverse pagination and redirect chains of any length, including those with cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, expr

from gleanery.functions.urls import strip_query
from gleanery.operators.depths import compute_shortest_depths
from gleanery.operators.graphs import resolve_terminal_nodes
from gleanery.operators.keyed import first_per_key, skew_join, with_membership_flag
from gleanery.operators.stages import Step
from gleanery.plans.ads.stored import get_known_urls
from gleanery.plans.crawl.layouts import (
    LAYOUT_B,
    LAYOUTS,
    Layout,
    filter_pages,
    dispatch_by_portal,
)
from gleanery.plans.crawl.result_pages import extract_next_page_links, parse_results
from gleanery.plans.crawl.skipping import record_skipped_pages
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Append, Replace, Store
from gleanery.sources.tables import read_table, spread


def find_reachable_pages(
    pages: DataFrame, layouts: Sequence[Layout] = (LAYOUT_B,), target: str | None = None
) -> DataFrame:
    """Return the URLs reachable via next-page links per run and start page, with ``depth`` and a ``fetched`` flag."""
    roots = filter_pages(pages, layouts, "start").selectExpr(
        "run_id AS graph", "url AS root"
    )
    edges = extract_next_page_links(
        record_skipped_pages(parse_results(spread(pages), layouts), target)
    )
    depths = compute_shortest_depths(
        roots,
        edges.selectExpr("run_id AS graph", "page_url AS source", "next_url AS target"),
    )
    reachable = depths.selectExpr(
        "graph AS run_id", "root AS root_url", "node AS url", "int(depth) AS depth"
    )
    flagged = with_membership_flag(
        reachable, pages.filter("html IS NOT NULL"), ["run_id", "url"], "fetched"
    )
    return flagged.select(*reachable.columns, "fetched")


def resolve_redirects(pages: DataFrame, ad_key: Step = strip_query) -> DataFrame:
    """Resolve each redirected ad's final URL, normalizing URLs with ``ad_key`` and following their latest redirects."""
    edge_columns = {
        "source": ad_key(pages["request_url"]),
        "target": ad_key(pages["url"]),
    }
    fetches = pages.filter("kind IN ('ad', 'price')").withColumns(edge_columns)
    redirects = first_per_key(
        fetches.filter("source != target"),
        ["source"],
        [desc("fetched_at"), desc("seq")],
    )
    return resolve_terminal_nodes(redirects).selectExpr(
        "source AS url",
        "target AS final_url",
        "int(hops) AS hops",
        "target IS NULL AS in_cycle",
    )


def find_moved_ads(
    pages: DataFrame, listings: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return stored ads that moved to a unique ``final_url``, with both URLs normalized to their portal's ad key.

    Withdrawn ads also redirect, but are excluded because their target is a non-ad page, another stored ad, or a URL
    that other ads redirect to as well.
    """
    known_urls = get_known_urls(listings)
    resolved = resolve_redirects(
        pages,
        lambda url: dispatch_by_portal(layouts, lambda layout: layout.ad_key(url)),
    )
    is_ad = resolved["final_url"].rlike(
        "|".join(layout.ad_address for layout in layouts)
    )
    redirected = resolved.filter(is_ad).join(known_urls, "url", "left_semi")
    targets = redirected.groupBy("final_url").agg(
        expr("min(url) AS url"), expr("count(*) AS n_ads")
    )
    new_targets = targets.join(known_urls.toDF("final_url"), "final_url", "left_anti")
    return new_targets.filter("n_ads = 1").select("url", "final_url")


def replace_moved_urls(df: DataFrame, moves: DataFrame) -> DataFrame:
    """Replace ``url`` with the final URL for each ad in ``moves``, the output of `find_moved_ads`."""
    return (
        skew_join(df, moves, ["url"])
        .withColumn("url", coalesce("final_url", "url"))
        .select(df.columns)
    )


def follow_pagination(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """List the result pages of portal b that are reachable from each start page in each run."""
    return find_reachable_pages(
        read_table(spark, data_dir, "fetched_pages"), target=target
    )


def resolve_moved_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow redirects to each moved ad's final URL, so its listing and history can remain linked."""
    return resolve_redirects(read_table(spark, data_dir, "fetched_pages"))


def merge_moved_ads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rekey each moved ad's listing and price history to its final URL, so the price check can find them.

    Both tables are updated in one commit, which also logs the moves in ``ad_moves``. Returns this run's moves.
    """
    tables = ("listings", "prices")
    store = Store(
        spark, target, {table: read_table(spark, data_dir, table) for table in tables}
    )
    moves = checkpoint(
        find_moved_ads(
            read_table(spark, data_dir, "fetched_pages"), store.read("listings")
        )
    )
    changes = {
        table: Replace(replace_moved_urls(store.read(table), moves)) for table in tables
    }
    store.commit({**changes, "ad_moves": Append(moves)})
    return moves
