"""Detect and correct values that pass validation but would distort an analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from gleanery.operators.keyed import skew_join
from gleanery.operators.quantiles import compute_exact_quantiles
from gleanery.plans.ads.stored import get_portal_from_url, stored_ads
from gleanery.sources.folders import checkpoint
from gleanery.sources.tables import read_table


def find_location_corrections(listings: DataFrame) -> DataFrame:
    """Return the ads whose city or canton can be corrected using the most frequent value for their postcode.

    City frequencies use only portal a, since portal b's layout truncates the city to its first word. A canton must
    have a strict majority within the postcode.
    """
    ads = checkpoint(stored_ads(listings).select("url", "zip", "city", "canton"))
    locations = ads.select(
        "zip",
        "canton",
        when(get_portal_from_url(ads["url"]) == "a", ads["city"]).alias("city"),
    )
    counts = (
        locations.unpivot("zip", ["city", "canton"], "field", "name")
        .dropna()
        .groupBy("zip", "field", "name")
        .count()
    )
    postcode_modes = counts.groupBy("zip").agg(
        expr("min(IF(field = 'city', struct(-count, name), NULL)).name AS usual_city"),
        expr("max(IF(field = 'canton', struct(count, name), NULL)) AS leader"),
        expr("sum(IF(field = 'canton', count, 0)) AS n_ads"),
    )
    corrected = skew_join(ads, postcode_modes, ["zip"]).selectExpr(
        "url",
        "zip",
        "city",
        "IF(startswith(usual_city, city || ' '), usual_city, city) AS new_city",
        "canton",
        "IF(2 * leader.count > n_ads, leader.name, canton) AS new_canton",
    )
    return corrected.filter("new_city != city OR new_canton != canton")


def find_rent_outliers(
    listings: DataFrame, iqr_multiplier: float = 3.0, min_ads: int = 8
) -> DataFrame:
    """Return ads whose rent is more than ``iqr_multiplier`` IQRs outside the quartiles for their canton and room count."""
    group_keys = ["canton", "rooms"]
    ads = checkpoint(stored_ads(listings).select("url", *group_keys, "price_chf"))
    quartiles = compute_exact_quantiles(
        ads, group_keys, "price_chf", {"q1_chf": 0.25, "q3_chf": 0.75}
    ).filter(f"n >= {min_ads}")
    margin_sql = f"{iqr_multiplier}D * (q3_chf - q1_chf)"
    side_sql = f"CASE WHEN price_chf < q1_chf - {margin_sql} THEN 'low' WHEN price_chf > q3_chf + {margin_sql} THEN 'high' END"
    flagged = skew_join(ads, quartiles, group_keys, "inner").selectExpr(
        *ads.columns, "q1_chf", "q3_chf", f"{side_sql} AS side"
    )
    return flagged.filter("side IS NOT NULL")


def repair_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore city names that were truncated to their first word, and correct cantons inconsistent with the postcode."""
    return find_location_corrections(read_table(spark, data_dir, "listings"))


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausible rents, such as placeholders, yearly rents and sale prices."""
    return find_rent_outliers(read_table(spark, data_dir, "listings"))
