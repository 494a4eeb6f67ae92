"""Estimate a fair rent from the earlier ads with the same postcode and room count that are closest in area.

Comparing every ad with every earlier one is quadratic in the number of ads per postcode, so the date range is
bisected recursively. Any two distinct days are separated by exactly one split (the ``cut`` column), and an ad belongs
to at most one split per level: as a candidate in the earlier half, or as a query in the later half. Within a split,
every candidate precedes every query, so the nearest neighbours can be found by sorting on area.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, unix_date

from gleanery.operators.keyed import skew_join, top_n_per_key
from gleanery.operators.tables import union_sources
from gleanery.plans.ads.stored import RUN_DATE, is_active_ad, stored_ads
from gleanery.sources.folders import checkpoint
from gleanery.sources.tables import read_table

_AREA_GROUP_KEYS = ["zip", "rooms", "cut", "area_m2"]


def with_comparables(
    listings: DataFrame, run_date: date = RUN_DATE, n: int = 5
) -> DataFrame:
    """Return each active ad with its ``n`` comparables and the rent implied by their median rent per square metre.

    Ties in area difference are broken in favour of the most recent ad.
    """
    valid_ads = stored_ads(listings).filter("price_chf > 0 AND area_m2 > 0")
    dated_ads = valid_ads.withColumns(
        {"day": unix_date("date_scraped"), "is_running": is_active_ad(run_date)}
    )
    ads = checkpoint(
        dated_ads.select(
            "url", "seq", "zip", "rooms", "area_m2", "price_chf", "day", "is_running"
        )
    )
    day_range = ads.selectExpr("coalesce(min(day), 0)", "coalesce(max(day), 0)").first()
    candidates = ads.selectExpr(
        "*", f"explode({_build_time_splits_sql(*day_range, half=0)}) AS cut"
    )
    queries = ads.filter("is_running").selectExpr(
        "*", f"explode_outer({_build_time_splits_sql(*day_range, half=1)}) AS cut"
    )
    median_sql = "(get(rates, int((size - 1) DIV 2)) + get(rates, int(size DIV 2))) / 2"
    return (
        skew_join(
            queries, _find_nearest_per_split(candidates, queries, n), _AREA_GROUP_KEYS
        )
        # The collected list is bounded: each ad has at most n candidates per level.
        .groupBy("url", "price_chf", "area_m2")
        .agg(
            expr(
                f"slice(sort_array(flatten(collect_list(closest))), 1, {n}) AS closest"
            )
        )
        .selectExpr("*", "sort_array(closest.per_m2) AS rates", "size(closest) AS size")
        .selectExpr(
            "url",
            "price_chf",
            "closest.url AS comparable_urls",
            f"area_m2 * ({median_sql}) AS fair_rent_chf",
        )
    )


def _build_time_splits_sql(first_day: int, last_day: int, half: int) -> str:
    """Build SQL for the array of splits whose earlier (0) or later (1) half contains ``day``.

    Each split is identified by the start of its later half, as an offset from ``first_day``.
    """
    split_exprs = []
    for level in range(max(1, (last_day - first_day).bit_length())):
        bucket_sql = f"shiftright(day - ({first_day}), {level})"
        split_exprs.append(
            f"IF({bucket_sql} % 2 = {half}, shiftleft({bucket_sql} | 1, {level}), NULL)"
        )
    return f"array_compact(array({', '.join(split_exprs)}))"


def _find_nearest_per_split(
    candidates: DataFrame, queries: DataFrame, n: int
) -> DataFrame:
    """Find the ``n`` nearest candidates for each queried area in a split. The window runs over one row per area."""
    latest = top_n_per_key(
        candidates, _AREA_GROUP_KEYS, [desc("day"), desc("seq")], n, "place"
    )
    candidate_ads = latest.selectExpr(
        *_AREA_GROUP_KEYS, "struct(area_m2, day, seq, url, price_chf) AS ad"
    )
    area_groups = (
        union_sources(candidate_ads, queries.select(*_AREA_GROUP_KEYS).distinct())
        .groupBy(*_AREA_GROUP_KEYS)
        .agg(
            expr("IF(count(ad) > 0, collect_list(ad), NULL) AS ads"),
            expr("bool_or(ad IS NULL) AS is_asked"),
        )
    )
    window_sql = "IGNORE NULLS OVER (PARTITION BY zip, rooms, cut ORDER BY area_m2)"
    neighbours_sql = ", ".join(
        f"{func}(ads, {offset}) {window_sql}"
        for func in ("lag", "lead")
        for offset in range(1, n + 1)
    )
    sortable_ads_sql = """
        transform(flatten(array_compact(near)), ad -> struct(
            abs(ad.area_m2 - area_m2) AS gap, -ad.day AS age, ~ad.seq AS fetch_age,
            ad.url AS url, ad.price_chf / ad.area_m2 AS per_m2))"""
    queried_areas = area_groups.selectExpr(
        "*", f"array(ads, {neighbours_sql}) AS near"
    ).filter("is_asked")
    return queried_areas.selectExpr(
        *_AREA_GROUP_KEYS, f"slice(sort_array({sortable_ads_sql}), 1, {n}) AS closest"
    )


def comparable_rents(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each active ad's rent with a fair rent estimated from the five most similar earlier ads in its postcode."""
    return with_comparables(read_table(spark, data_dir, "listings"), run_date)
