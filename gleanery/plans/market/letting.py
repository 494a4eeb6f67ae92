"""Estimate the effect of the asking rent on a flat's time on market."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, expr, inline, lit

from gleanery.operators.survival import fit_cox
from gleanery.plans.ads.stored import RUN_DATE, is_active_ad, stored_ads
from gleanery.plans.market.study import DAYS_ONLINE, IS_PLAUSIBLE_RENT
from gleanery.sources.folders import scratch_table
from gleanery.sources.tables import read_table

COVARIATES = ("log_rent", "log_area")


def build_rent_spells(
    listings: DataFrame, prices: DataFrame, run_date: date = RUN_DATE
) -> DataFrame:
    """Split each ad's days online (1-based) into spells of constant rent. Only the last spell can have ``has_ended`` set.

    Ads must have a positive area and a plausible rent. Implausible price history rows are ignored, and the listing's
    stored rent applies until the first valid history row.
    """
    ads = (
        stored_ads(listings)
        .withColumns({"days_online": expr(DAYS_ONLINE), "runs": is_active_ad(run_date)})
        .filter(f"days_online >= 1 AND area_m2 > 0 AND {IS_PLAUSIBLE_RENT}")
    )
    # Deduplicate to one row per URL and day so that even the longest history fits in an array.
    daily_rents = (
        prices.filter(IS_PLAUSIBLE_RENT)
        .groupBy("url", "date")
        .agg(expr("max_by(price_chf, seq) AS rent"))
    )
    histories = daily_rents.groupBy("url").agg(
        expr("sort_array(collect_list(struct(date, rent))) AS history")
    )
    changes_sql = "transform(nvl(history, array()), row -> struct(datediff(row.date, date_scraped) + 1 AS day, row.rent))"
    timelines = ads.join(histories, "url", "left").selectExpr(
        "*",
        f"array_prepend({changes_sql}, struct(1 AS day, price_chf AS rent)) AS changes",
    )
    spells = timelines.selectExpr(
        "*", "posexplode(changes) AS (number, change)"
    ).selectExpr(
        "*",
        "greatest(change.day, 1) AS first_day",
        "least(get(changes, number + 1).day - 1, days_online) AS last_day",
    )
    return spells.filter("first_day <= last_day").selectExpr(
        *(
            "url",
            "zip AS stratum",
            "first_day",
            "last_day",
            "last_day = days_online AND NOT runs AS has_ended",
        ),
        *("ln(change.rent) AS log_rent", "ln(area_m2) AS log_area"),
    )


def estimate_letting_effects(
    listings: DataFrame, prices: DataFrame, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a Cox model to the output of `build_rent_spells`. Returns one row per term, with total and ended ad counts."""
    spells = scratch_table(build_rent_spells(listings, prices, run_date).drop("url"))
    fit = fit_cox(spells, COVARIATES)
    null_estimates = [None] * len(COVARIATES)
    estimates = arrays_zip(
        lit(list(COVARIATES)).alias("term"),
        lit(fit.coefficients if fit else null_estimates)
        .cast("array<double>")
        .alias("coefficient"),
        lit(fit.std_errors if fit else null_estimates)
        .cast("array<double>")
        .alias("std_error"),
    )
    counts = spells.selectExpr(
        "count_if(first_day = 1) AS n_ads", "count_if(has_ended) AS n_ended"
    )
    return counts.select(inline(estimates), "n_ads", "n_ended")


def rent_effect_on_letting(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the effect of rent on the hazard of leaving the market, stratified by postcode and controlling for area.

    A ``log_rent`` coefficient of -2 means that a 1% higher rent lowers the daily hazard by about 2%. Estimates
    are null if the model is not identifiable, for example when no ad has ended or all rents are equal.
    """
    return estimate_letting_effects(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "prices"),
        run_date,
    )
