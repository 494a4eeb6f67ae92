"""Entity resolution: match ads for the same flat across portals and over time, so that analyses count it once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from gleanery.operators.graphs import connected_components
from gleanery.operators.keyed import skew_join, top_n_per_key
from gleanery.operators.similarity import find_pairs_within_two_edits
from gleanery.operators.tables import union_sources
from gleanery.plans.ads.stored import get_portal_from_url, stored_ads
from gleanery.sources.folders import checkpoint
from gleanery.sources.tables import read_table

_NORMALIZED_ADDRESS_SQL = (
    "translate(replace(lower(address), 'strasse', 'str'), '. ', '')"
)
_BLOCKING_KEYS = ["zip", "rooms"]
_ADDRESS_MATCH_KEYS = [*_BLOCKING_KEYS, "plain_address"]
_DETAIL_MATCH_KEYS = [
    *_BLOCKING_KEYS,
    "area_m2",
    "price_chf",
    "utilities_chf",
    "date_available",
]
_PERIOD_COLUMNS = ["date_scraped", "date_last_seen"]


def get_ads_with_normalized_address(listings: DataFrame) -> DataFrame:
    """Deduplicate listings and add ``plain_address``: lowercased, "strasse" abbreviated, dots and spaces removed."""
    return stored_ads(listings).selectExpr(
        "*", f"{_NORMALIZED_ADDRESS_SQL} AS plain_address"
    )


def match_cross_portal_ads(listings: DataFrame) -> DataFrame:
    """Match ads on portals a and b with the same postcode and room count, overlapping periods and similar addresses.

    Distinct addresses are fuzzy-matched first. Their ads are then joined only within 32-day buckets in which both
    were online, which avoids a Cartesian product for frequently advertised addresses.
    """
    valid_ads = get_ads_with_normalized_address(listings).filter(
        "date_scraped <= date_last_seen"
    )
    ads = checkpoint(
        valid_ads.selectExpr(
            "url",
            *_BLOCKING_KEYS,
            "plain_address AS text",
            "price_chf",
            *_PERIOD_COLUMNS,
        )
    )
    ads_a, ads_b = (
        ads.filter(get_portal_from_url(ads["url"]) == portal) for portal in "ab"
    )
    address_pairs = find_pairs_within_two_edits(ads_a, ads_b, _BLOCKING_KEYS)

    buckets_sql = f"explode(sequence({_build_date_bucket_sql('date_scraped')}, {_build_date_bucket_sql('date_last_seen')})) AS season"
    ad_struct_sql = "struct(url, price_chf, date_scraped, date_last_seen)"
    left = ads_a.selectExpr(
        *_BLOCKING_KEYS, "text AS left_text", *_PERIOD_COLUMNS, f"{ad_struct_sql} AS a"
    )
    matched_left = skew_join(
        left, address_pairs, [*_BLOCKING_KEYS, "left_text"], "inner"
    ).selectExpr("*", buckets_sql)
    right = ads_b.selectExpr(
        *_BLOCKING_KEYS, "text AS right_text", f"{ad_struct_sql} AS b", buckets_sql
    )
    return (
        skew_join(
            matched_left, right, [*_BLOCKING_KEYS, "right_text", "season"], "inner"
        )
        .selectExpr("*", "greatest(a.date_scraped, b.date_scraped) AS both_online")
        .filter(
            f"both_online <= least(a.date_last_seen, b.date_last_seen) AND season = {_build_date_bucket_sql('both_online')}"
        )
        .selectExpr(
            "a.url AS url_a",
            "b.url AS url_b",
            "zip",
            "edits AS address_edits",
            "try_subtract(b.price_chf, a.price_chf) AS price_gap_chf",
        )
    )


def _build_date_bucket_sql(date_column: str) -> str:
    return f"shiftright(unix_date({date_column}), 5)"


def previous_ads(listings: DataFrame) -> DataFrame:
    """Join each ad to the other ad at its address that was last seen most recently before it appeared.

    This is an as-of join over a timeline of at most three rows per address and day. Two end events are kept because
    an ad with reversed dates ends before it starts and must not be matched to itself.
    """
    ads = checkpoint(
        get_ads_with_normalized_address(listings).select(
            "url", "seq", "price_chf", *_ADDRESS_MATCH_KEYS, *_PERIOD_COLUMNS
        )
    )
    end_events = top_n_per_key(
        ads, [*_ADDRESS_MATCH_KEYS, "date_last_seen"], [desc("seq")], 2, "place"
    ).selectExpr(
        *_ADDRESS_MATCH_KEYS,
        "date_last_seen AS day",
        "seq",
        "struct(url, price_chf, date_last_seen) AS ended",
    )
    start_events = ads.selectExpr(
        *_ADDRESS_MATCH_KEYS, "date_scraped AS day"
    ).distinct()
    window_sql = f"IGNORE NULLS OVER (PARTITION BY {', '.join(_ADDRESS_MATCH_KEYS)} ORDER BY day, seq NULLS FIRST)"
    timeline = union_sources(end_events, start_events).selectExpr(
        "*",
        f"lag(ended, 1) {window_sql} AS latest",
        f"lag(ended, 2) {window_sql} AS runner_up",
    )
    predecessors = timeline.filter("ended IS NULL").selectExpr(
        *_ADDRESS_MATCH_KEYS, "day AS date_scraped", "latest", "runner_up"
    )
    return (
        skew_join(
            ads,
            predecessors.filter("latest IS NOT NULL"),
            [*_ADDRESS_MATCH_KEYS, "date_scraped"],
            "inner",
        )
        .selectExpr("*", "IF(latest.url = url, runner_up, latest) AS previous")
        .filter("previous IS NOT NULL")
        .selectExpr(
            "url",
            "previous.url AS previous_url",
            "datediff(date_scraped, previous.date_last_seen) AS gap_days",
            "price_chf",
            "previous.price_chf AS previous_price_chf",
            "IF(price_chf > 0 AND previous.price_chf > 0, price_chf / previous.price_chf, NULL) AS price_ratio",
        )
    )


def resolve_flat_identities(listings: DataFrame) -> DataFrame:
    """Assign the same ``flat_id`` to all ads that are transitively connected by matching addresses or details.

    Ads at the same address form a single node. Nodes with matching details are linked to their minimum node ID
    rather than pairwise, so the graph has fewer edges than there are ads.
    """
    ads = checkpoint(
        get_ads_with_normalized_address(listings).select(
            "url", "seq", "date_scraped", "plain_address", *_DETAIL_MATCH_KEYS
        )
    )
    address_nodes = ads.groupBy(*_ADDRESS_MATCH_KEYS).agg(expr("min(seq) AS node"))
    ads_with_node = checkpoint(
        skew_join(ads, address_nodes, _ADDRESS_MATCH_KEYS).drop("seq", "plain_address")
    )
    complete_ads = ads_with_node.dropna(subset=_DETAIL_MATCH_KEYS)
    detail_groups = complete_ads.groupBy(*_DETAIL_MATCH_KEYS).agg(
        expr("min(node) AS target"), expr("max(node) AS highest")
    )
    edges = skew_join(
        complete_ads,
        detail_groups.filter("target < highest"),
        _DETAIL_MATCH_KEYS,
        "inner",
    )
    components = connected_components(edges.selectExpr("node AS source", "target"))
    resolved_ads = checkpoint(
        skew_join(ads_with_node, components, ["node"]).selectExpr(
            "url", "coalesce(component, node) AS flat_id", "date_scraped"
        )
    )
    flats = resolved_ads.groupBy("flat_id").agg(
        expr("count(*) AS n_ads"), expr("min(date_scraped) AS first_scraped")
    )
    return skew_join(resolved_ads, flats, ["flat_id"]).select(
        "url", "flat_id", "n_ads", "first_scraped"
    )


def cross_portal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flats advertised on both portals at the same time, with an address edit distance of at most two."""
    return match_cross_portal_ads(read_table(spark, data_dir, "listings"))


def relisted_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each ad to the same flat's previous ad to measure the time to relisting and the change in rent."""
    return previous_ads(read_table(spark, data_dir, "listings"))


def flat_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a common ID to all ads for the same flat, across portals, relistings and misspelt addresses."""
    return resolve_flat_identities(read_table(spark, data_dir, "listings"))
