"""Shared constants and helpers for jobs that read the listings table."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

from gleanery.operators.keyed import first_per_key

# Default run date. Jobs never read the system clock.
RUN_DATE = date(2024, 1, 30)
# An ad is considered active for this many days from the date a result page last linked to it.
HORIZON_DAYS = 7
# Ad URL prefix for each portal.
AD_URL_PREFIXES = {"a": "https://a.example/", "b": "https://b.example/"}


def get_known_urls(listings: DataFrame) -> DataFrame:
    """Return the distinct stored URLs."""
    return listings.select("url").distinct()


def stored_ads(listings: DataFrame) -> DataFrame:
    """Deduplicate listings by URL, keeping the row with the lowest ``seq``."""
    return first_per_key(listings, ["url"], ["seq"])


def get_last_seen_dates(listings: DataFrame) -> DataFrame:
    """Return the latest ``date_last_seen`` for each URL."""
    return listings.groupBy("url").agg(expr("max(date_last_seen) AS date_last_seen"))


def is_active_ad(run_date: date = RUN_DATE, horizon_days: int = HORIZON_DAYS) -> Column:
    """Return whether ``date_last_seen`` is strictly after the run date minus the horizon."""
    return expr(f"date_last_seen > DATE '{run_date - timedelta(days=horizon_days)}'")


def get_portal_from_url(url: Column) -> Column:
    """Return the portal of a stored URL, or ``other`` if no prefix matches."""
    portals = (
        when(url.startswith(prefix), portal)
        for portal, prefix in AD_URL_PREFIXES.items()
    )
    return coalesce(*portals, lit("other"))
