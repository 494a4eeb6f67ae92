"""Build the listings research dataset and compute asking rent statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.operators.quantiles import compute_exact_quantiles
from gleanery.plans.ads.stored import (
    RUN_DATE,
    is_active_ad,
    get_portal_from_url,
    stored_ads,
)
from gleanery.sources.store import Replace, Store
from gleanery.sources.tables import read_table

IS_PLAUSIBLE_RENT = "price_chf BETWEEN 200 AND 20000"
DAYS_ONLINE = "datediff(date_last_seen, date_scraped) + 1"
RENT_PER_M2 = "IF(price_chf > 0 AND area_m2 > 0, price_chf / area_m2, NULL)"
ROOM_COUNT = r"IF(rooms RLIKE r'\A[0-9]+([,.][0-9]+)?\z', try_cast(replace(rooms, ',', '.') AS DOUBLE), NULL)"
FLOOR_LEVEL = r"""
    CASE WHEN floor IN ('EG', 'Erdgeschoss') THEN 0
         WHEN floor RLIKE r'\A[0-9]{1,3}(\. Stock)?\z' THEN int(substring_index(floor, '.', 1))
    END"""


def study_rows(listings: DataFrame, run_date: date = RUN_DATE) -> DataFrame:
    """Return one row per ad, with portal-specific room and floor text parsed into numbers."""
    ads = stored_ads(listings).withColumns(
        {
            "portal": get_portal_from_url(listings["url"]),
            "is_active": is_active_ad(run_date),
        }
    )
    return ads.selectExpr(
        "url",
        "portal",
        "zip",
        "canton",
        "price_chf",
        "area_m2",
        f"{ROOM_COUNT} AS room_count",
        f"{FLOOR_LEVEL} AS floor_level",
        f"{RENT_PER_M2} AS rent_per_m2",
        "date_scraped",
        f"IF({DAYS_ONLINE} >= 1, {DAYS_ONLINE}, NULL) AS days_online",
        "is_active",
    )


def summarize_rent_levels(listings: DataFrame) -> DataFrame:
    """Compute the mean and exact quartiles of positive rents over a rollup of canton, postcode and room count."""
    group_cols = ["level", "canton", "zip", "rooms"]
    measures_sql = f"stack(2, 'rent', double(price_chf), 'per_m2', {RENT_PER_M2}) AS (measure, value)"
    values = (
        stored_ads(listings)
        .filter("price_chf > 0")
        .selectExpr("canton", "zip", "rooms", measures_sql)
    )
    levels_sql = f"""
        stack(4, 'all', NULL, NULL, NULL, 'canton', canton, NULL, NULL,
                 'zip', canton, zip, NULL, 'rooms', canton, zip, rooms) AS ({", ".join(group_cols)})"""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    stats = compute_exact_quantiles(
        values.selectExpr(levels_sql, "measure", "value"),
        [*group_cols, "measure"],
        "value",
        quartiles,
        {"total": "value"},
    )
    build_rent_stat_sql = "max(IF(measure = 'rent', {}, NULL)) AS {}".format
    return stats.groupBy(*group_cols).agg(
        expr(build_rent_stat_sql("n", "n_ads")),
        expr(build_rent_stat_sql("total / n", "mean_chf")),
        *(expr(build_rent_stat_sql(name, f"{name}_chf")) for name in quartiles),
        expr("max(IF(measure = 'per_m2', median, NULL)) AS median_per_m2"),
    )


def compute_rent_deciles(listings: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate p10, p50 and p90 of rent per square metre over a cube of canton and month.

    The relative rank error is at most 1 / ``accuracy``.
    """
    return (
        stored_ads(listings)
        .selectExpr(
            "canton",
            "trunc(date_scraped, 'month') AS month_start",
            f"{RENT_PER_M2} AS rate",
        )
        .filter("rate IS NOT NULL")
        .cube("canton", "month_start")
        .agg(
            expr("count(*) AS n_ads"),
            expr(f"percentile_approx(rate, array(0.1, 0.5, 0.9), {accuracy}) AS p"),
        )
        .selectExpr(
            "canton",
            "month_start",
            "n_ads",
            "p[0] AS p10",
            "p[1] AS p50",
            "p[2] AS p90",
        )
    )


def build_study_dataset(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the stored ads to the research table ``study_ads``, partitioned by the month they were first scraped."""
    study_ads = study_rows(read_table(spark, data_dir, "listings"), run_date)
    # Rebalance to limit the number of files per partition while still splitting months too large for one task.
    rebalanced = study_ads.selectExpr(
        "*", "trunc(date_scraped, 'month') AS month_start"
    ).hint("rebalance", "month_start")
    store = Store(spark, target).commit(
        {"study_ads": Replace(rebalanced, partition_by=["month_start"])}
    )
    return store.read("study_ads").drop("month_start")


def rent_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report asking rent statistics nationally, per canton, per postcode and per room count within each postcode."""
    return summarize_rent_levels(read_table(spark, data_dir, "listings"))


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of rent per square metre by canton and month, including subtotals and the grand total."""
    return compute_rent_deciles(read_table(spark, data_dir, "listings"))
