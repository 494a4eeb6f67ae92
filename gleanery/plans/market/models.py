"""Models for rent, living area and rent cut risk. Each is trained on earlier ads and evaluated on later ones.

Postcodes, cantons and room labels are mean-encoded from the training set. This keeps the models small
regardless of cardinality and provides a sensible fallback for unseen categories.
"""

from datetime import date, timedelta
from math import log

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.keyed import skew_join, with_membership_flag
from gleanery.operators.learning import (
    evaluate_classifier,
    evaluate_regression,
    with_smoothed_group_means,
    with_ridge_prediction,
    with_logistic_probability,
)
from gleanery.plans.ads.stored import RUN_DATE, get_portal_from_url, stored_ads
from gleanery.plans.market.study import FLOOR_LEVEL, IS_PLAUSIBLE_RENT
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Replace, Store
from gleanery.sources.tables import read_table

CUT_WINDOW_DAYS = 30

# Clip or null out extreme values so that outliers do not distort the fit.
_BASE_FEATURES = (
    f"IF({IS_PLAUSIBLE_RENT}, ln(price_chf), NULL) AS log_rent",
    "IF(area_m2 > 0, ln(least(greatest(area_m2, 8), 600)), NULL) AS log_area",
    "IF(utilities_chf BETWEEN 10 AND 3000, ln(utilities_chf), NULL) AS log_utilities",
    f"least(coalesce({FLOOR_LEVEL}, 2), 12) AS storey",
)
_GROUP_MEANS = {
    "rooms_area": ("rooms", "log_area"),
    "rooms_rent": ("rooms", "log_rent"),
    "rooms_utilities": ("rooms", "log_utilities"),
    "zip_rate": ("zip", "log_rent - log_area"),
    "canton_rate": ("canton", "log_rent - log_area"),
}
_RENT_FEATURES = (
    "rooms_area",
    "rooms_rent",
    "coalesce(log_area - rooms_area, 0)",
    "zip_rate",
    "canton_rate",
    "storey",
    "years",
)
_AREA_FEATURES = (
    "rooms_area",
    "coalesce(log_rent - zip_rate - rooms_area, 0)",
    "coalesce(log_rent - canton_rate - rooms_area, 0)",
    "coalesce(log_utilities - rooms_utilities, 0)",
    "storey",
)
_OVERPRICING = "least(greatest(coalesce(log_rent - fit, 0), -0.5), 0.5)"
_CUT_FEATURES = (
    _OVERPRICING,
    f"IF(log_area IS NULL, {_OVERPRICING}, 0)",
    "coalesce(log_area, rooms_area)",
    "log_rent IS NULL",
)


def build_ad_features(
    listings: DataFrame, test_from: date, training_filter: str = "true"
) -> DataFrame:
    """Build model features per ad. Ads before ``test_from`` that match the SQL ``training_filter`` form the training set."""
    ads = stored_ads(listings).selectExpr(
        *("url", "zip", "canton", "rooms", "price_chf", "area_m2", "date_scraped"),
        *_BASE_FEATURES,
        f"least(greatest(datediff(date_scraped, DATE '{test_from}') / 365, -20), 2) AS years",
        f"date_scraped < DATE '{test_from}' AND ({training_filter}) IS TRUE AS is_training",
    )
    return checkpoint(with_smoothed_group_means(checkpoint(ads), _GROUP_MEANS))


def predict_rents(listings: DataFrame, test_from: date) -> DataFrame:
    """Return the ad features plus ``predicted_chf``, the market rent predicted from location, size, floor and date."""
    ads = build_ad_features(listings, test_from, IS_PLAUSIBLE_RENT)
    predictions = with_ridge_prediction(
        ads, _RENT_FEATURES, "log_rent", "fit", limits=(log(200), log(20_000))
    )
    return predictions.selectExpr("*", "exp(fit) AS predicted_chf")


def predict_areas(listings: DataFrame, test_from: date) -> DataFrame:
    """Return the ad features plus ``estimated_m2``, predicted from rooms, location-adjusted rent, utilities and floor."""
    ads = build_ad_features(listings, test_from, "area_m2 > 0")
    predictions = with_ridge_prediction(
        ads, _AREA_FEATURES, "log_area", "fit", limits=(log(8), log(600))
    )
    return predictions.selectExpr("*", "exp(fit) AS estimated_m2")


def predict_rent_cut_probabilities(
    listings: DataFrame, prices: DataFrame, test_from: date, run_date: date = RUN_DATE
) -> DataFrame:
    """Return portal a's ads older than 30 days, with the ``was_cut`` label and ``cut_probability`` for their first 30 days.

    The main predictor is how far the asking rent exceeds the estimated market rent. Portal b is excluded because the
    price check cannot parse its pages.
    """
    cutoff_date = run_date - timedelta(days=CUT_WINDOW_DAYS + 1)
    predictions = predict_rents(listings, test_from)
    ads = predictions.filter(get_portal_from_url(predictions["url"]) == "a").filter(
        f"date_scraped <= DATE '{cutoff_date}'"
    )
    first_prices = ads.selectExpr("url", "date_scraped", "price_chf AS first_price_chf")
    rent_cuts = skew_join(prices, first_prices, ["url"], "inner").filter(
        f"price_chf < first_price_chf AND datediff(date, date_scraped) BETWEEN 0 AND {CUT_WINDOW_DAYS}"
    )
    labelled = with_membership_flag(ads, rent_cuts, ["url"], "was_cut").withColumn(
        "is_training", ads["date_scraped"] < test_from
    )
    return with_logistic_probability(
        checkpoint(labelled), _CUT_FEATURES, "was_cut", "cut_probability"
    )


def hedonic_rent_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: date = date(2023, 12, 1),
) -> DataFrame:
    """Predict market rents for test-period ads and write model and baseline errors to ``rent_model_report``."""
    ads = predict_rents(read_table(spark, data_dir, "listings"), test_from)
    report = evaluate_regression(
        ads, f"IF({IS_PLAUSIBLE_RENT}, price_chf, NULL)", "predicted_chf"
    )
    Store(spark, target).commit({"rent_model_report": Replace(report)})
    test_ads = ads.filter(
        f"date_scraped >= DATE '{test_from}' AND predicted_chf IS NOT NULL"
    )
    return test_ads.select("url", "price_chf", "predicted_chf")


def impute_missing_area(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: date = date(2023, 12, 1),
) -> DataFrame:
    """Estimate the area of ads that lack one and of test-period ads, and write the test error to ``area_model_report``."""
    ads = predict_areas(read_table(spark, data_dir, "listings"), test_from)
    report = evaluate_regression(ads, "IF(area_m2 > 0, area_m2, NULL)", "estimated_m2")
    Store(spark, target).commit({"area_model_report": Replace(report)})
    return ads.filter("NOT is_training AND estimated_m2 IS NOT NULL").select(
        "url", "area_m2", "estimated_m2"
    )


def rent_cut_risk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: date = date(2023, 9, 1),
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Score test-period ads by the risk of a rent cut within 30 days and write the metrics to ``cut_model_report``."""
    listings, prices = (
        read_table(spark, data_dir, table) for table in ("listings", "prices")
    )
    scored = predict_rent_cut_probabilities(listings, prices, test_from, run_date)
    test_ads = scored.filter("NOT is_training AND cut_probability IS NOT NULL").select(
        "url", "was_cut", "cut_probability"
    )
    Store(spark, target).commit(
        {
            "cut_model_report": Replace(
                evaluate_classifier(test_ads, "was_cut", "cut_probability")
            )
        }
    )
    return test_ads
