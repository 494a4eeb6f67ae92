"""Market dynamics: ad inventory, time on market and rent changes.

All windows run over data pre-aggregated to one row per canton and day, so the date range bounds the partition size.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, product

from gleanery.operators.keyed import skew_join, top_n_per_key
from gleanery.operators.quantiles import compute_exact_quantiles
from gleanery.operators.sequences import with_previous_row
from gleanery.plans.ads.stored import RUN_DATE, is_active_ad, stored_ads
from gleanery.plans.market.study import DAYS_ONLINE
from gleanery.plans.prices.history import build_price_sequence_spec, with_current_rent
from gleanery.sources.folders import checkpoint
from gleanery.sources.tables import read_table


def compute_month_end_rents(listings: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the number of ads online, their median rent and the number with a reduced rent, per canton and month end."""
    closing_prices = prices.groupBy("url", expr("last_day(date) AS month_end")).agg(
        expr("max(struct(date, seq, price_chf)).price_chf AS rent")
    )
    # Each history is bounded to one price per month, regardless of how often the price changed.
    histories = closing_prices.groupBy("url").agg(
        expr("collect_list(struct(month_end, rent)) AS months")
    )
    last_month_offset_sql = "int(months_between(trunc(date_last_seen, 'month'), trunc(date_scraped, 'month')))"
    as_of_rent_sql = (
        "array_max(filter(months, month -> month.month_end <= month_end)).rent"
    )
    rents = (
        stored_ads(listings)
        .filter("last_day(date_scraped) <= date_last_seen")
        .join(histories, "url", "left")
        .selectExpr("*", f"explode(sequence(0, {last_month_offset_sql})) AS month_no")
        .selectExpr("*", "last_day(add_months(date_scraped, month_no)) AS month_end")
        .filter("month_end <= date_last_seen")
        .selectExpr(
            "month_end",
            "canton",
            "price_chf",
            f"coalesce({as_of_rent_sql}, price_chf) AS rent",
        )
    )
    group_keys = ["month_end", "canton"]
    medians = compute_exact_quantiles(
        rents,
        group_keys,
        "rent",
        {"median_chf": 0.5},
        {"n_reduced": "int(rent < price_chf)"},
    )
    return medians.selectExpr(*group_keys, "n AS n_ads", "median_chf", "n_reduced")


def compute_daily_inventory(listings: DataFrame) -> DataFrame:
    """Count new, last-seen and online ads per canton for every day in the listings' date range."""
    ads = stored_ads(listings).filter("date_scraped <= date_last_seen")
    events_sql = "stack(2, date_scraped, 1L, 0L, date_last_seen, 0L, 1L) AS (date, n_new, n_last_seen)"
    sum_exprs = [
        expr(f"sum({column}) AS {column}") for column in ("n_new", "n_last_seen")
    ]
    daily_counts = checkpoint(
        ads.selectExpr("canton", events_sql).groupBy("canton", "date").agg(*sum_exprs)
    )
    day_range = daily_counts.selectExpr(
        "sequence(unix_date(min(date)), unix_date(max(date)))"
    ).scalar()
    date_spine = (
        daily_counts.select("canton")
        .distinct()
        .withColumn("span", day_range)
        .selectExpr("canton", "explode(span) AS day")
    )
    zero_counts = date_spine.selectExpr(
        "canton", "date_from_unix_date(day) AS date", "0L AS n_new", "0L AS n_last_seen"
    )
    window_sql = "PARTITION BY canton ORDER BY date"
    return (
        daily_counts.unionByName(zero_counts)
        .repartition("canton")
        .groupBy("canton", "date")
        .agg(*sum_exprs)
        .selectExpr(
            "*",
            f"sum(n_new - n_last_seen) OVER ({window_sql}) + n_last_seen AS n_online",
            f"avg(n_new) OVER ({window_sql} ROWS 6 PRECEDING) AS avg_new_7d",
        )
    )


def estimate_survival_curves(
    listings: DataFrame, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of ads that stay online longer than each duration, per canton."""
    ads = stored_ads(listings).withColumns(
        {"days_online": expr(DAYS_ONLINE), "runs": is_active_ad(run_date)}
    )
    counts = (
        ads.filter("days_online >= 1")
        .groupBy("canton", "days_online")
        .agg(
            expr("count_if(NOT runs) AS n_ended"), expr("count_if(runs) AS n_censored")
        )
    )
    at_risk_sql = "sum(n_ended + n_censored) OVER (PARTITION BY canton ORDER BY days_online DESC) AS n_at_risk"
    survival = product(expr("1 - n_ended / n_at_risk")).over(
        Window.partitionBy("canton").orderBy("days_online")
    )
    return counts.selectExpr(
        "canton", "days_online", at_risk_sql, "n_ended", "n_censored"
    ).withColumn("survival", survival)


def summarize_weekly_price_changes(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate changes between positive rents by canton and week. Prices with no matching ad have a null canton."""
    is_change_sql = (
        "price_chf > 0 AND previous.price_chf > 0 AND price_chf != previous.price_chf"
    )
    price_pairs = with_previous_row(
        prices,
        build_price_sequence_spec(prices),
        ("date", "price_chf"),
        keep=is_change_sql,
    )
    price_changes = checkpoint(
        skew_join(
            price_pairs, stored_ads(listings).select("url", "canton"), ["url"]
        ).selectExpr(
            "struct(canton, trunc(date, 'week') AS week_start) AS cell",
            "url",
            "price_chf < previous.price_chf AS is_cut",
            "price_chf / previous.price_chf AS ratio",
            "datediff(date, previous.date) AS days_since",
        )
    )
    sum_exprs = {"n_cuts": "int(is_cut)", "days": "days_since"}
    ad_counts = price_changes.groupBy("cell").agg(expr("count(DISTINCT url) AS n_ads"))
    return (
        compute_exact_quantiles(
            price_changes, ["cell"], "ratio", {"median_ratio": 0.5}, sum_exprs
        )
        .join(ad_counts, "cell")
        .selectExpr(
            "cell.*",
            "n_cuts",
            "n - n_cuts AS n_rises",
            "n_ads",
            "median_ratio",
            "days / n AS mean_days_since",
        )
    )


def find_top_rent_cuts(
    listings: DataFrame, prices: DataFrame, run_date: date = RUN_DATE, n: int = 10
) -> DataFrame:
    """Return the top ``n`` active ads per canton by drop from first to current rent. The current rent must be positive."""
    active_ads = with_current_rent(listings, prices).filter(is_active_ad(run_date))
    reduced_ads = active_ads.filter(
        "current_price_chf > 0 AND current_price_chf < first_price_chf"
    )
    rent_cuts = reduced_ads.selectExpr(
        "*", "first_price_chf - current_price_chf AS cut_chf"
    )
    ranked = top_n_per_key(
        rent_cuts, ["canton"], [desc("cut_chf"), "url"], n, "cut_rank"
    )
    return ranked.select(
        "canton", "cut_rank", "url", "first_price_chf", "current_price_chf", "cut_chf"
    )


def month_end_asking_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of the ads online and their asking rents as of that day."""
    return compute_month_end_rents(
        read_table(spark, data_dir, "listings"), read_table(spark, data_dir, "prices")
    )


def daily_market_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count online, new and last-seen ads per canton and day, including days with zero counts."""
    return compute_daily_inventory(read_table(spark, data_dir, "listings"))


def time_on_market_survival(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate time on market per canton, treating active ads as right-censored."""
    return estimate_survival_curves(read_table(spark, data_dir, "listings"), run_date)


def weekly_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rent cuts and increases per canton and week, with the median ratio and mean days since the previous price."""
    return summarize_weekly_price_changes(
        read_table(spark, data_dir, "prices"), read_table(spark, data_dir, "listings")
    )


def largest_rent_cuts(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank each canton's ten active ads whose rent has fallen most since they first appeared."""
    return find_top_rent_cuts(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "prices"),
        run_date,
    )
