"""Campaign conversion reports by client segment, month and number of calls.

The functions take the output of `gleanery.plans.campaign.cleaning.read_clean_records`. A report includes every
record whose required columns could be parsed, even if the record fails validation on another column.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.operators.learning import (
    evaluate_classifier,
    with_smoothed_group_means,
    with_logistic_probability,
)
from gleanery.plans.campaign.cleaning import CAMPAIGN_YEAR, read_clean_records
from gleanery.plans.campaign.files import RECORD_KEY
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Replace, Store

_COUNT_AGGREGATES = (
    "count(*) AS n_records",
    "count_if(campaign_outcome) AS n_subscribed",
)

# Month and price index are excluded because their values in the test period fall outside the training range.
_RESPONSE_INPUTS = {
    "age_group": "IF(age BETWEEN 0 AND 120, least(age DIV 5, 14), NULL)",
    "calls": "ln(least(greatest(number_contacts, 1), 100))",
    "interest_rate": "IF(abs(euribor_three_months) < 100, euribor_three_months, NULL)",
}
_RESPONSE_RATES = {
    f"{group}_rate": (group, "int(subscribed)")
    for group in ("job", "education", "age_group")
}
_RESPONSE_FEATURES = (
    *(f"ln(({rate} + 0.001) / (1.001 - {rate}))" for rate in _RESPONSE_RATES),
    "previous_outcome <=> true",
    "mortgage <=> true",
    "credit_default <=> true",
    "calls",
    "coalesce(interest_rate, 0)",
    "interest_rate IS NULL",
)


def build_conversion_cube(records: DataFrame) -> DataFrame:
    """Cube subscription rates by job, education and marital status; ``rolled_up`` is the grouping id."""
    dimensions = ("job", "education", "marital")
    profiles = (
        records.filter("campaign_outcome IS NOT NULL")
        .groupBy(*dimensions, "client_id")
        .agg(*map(expr, _COUNT_AGGREGATES))
    )
    # Clients with a single profile count once per grouping set, so only the others need a distinct count in the cube.
    single_profile_sql = "client_id IS NOT NULL AND count(*) OVER (PARTITION BY client_id) = 1 AS is_settled"
    sums = [
        expr(f"sum({column}) AS {column}") for column in ("n_records", "n_subscribed")
    ]
    cube = (
        profiles.selectExpr("*", single_profile_sql)
        .groupBy(*dimensions, expr("IF(is_settled, NULL, client_id) AS client_id"))
        .agg(expr("count_if(is_settled) AS n_settled"), *sums)
        .cube(*dimensions)
        .agg(
            expr("int(grouping_id()) AS rolled_up"),
            expr("sum(n_settled) + count(DISTINCT client_id) AS n_clients"),
            *sums,
        )
    )
    rate_sql = "n_subscribed / n_records AS subscription_rate"
    return cube.selectExpr(
        "rolled_up", *dimensions, "n_records", "n_clients", "n_subscribed", rate_sql
    )


def summarize_monthly_economics(records: DataFrame) -> DataFrame:
    """Compute monthly, previous-month and year-to-date subscription rates, with average economic indicators."""
    finite_mean_template = "avg(IF(abs({0}) < double('Infinity'), {0}, NULL)) AS {1}"
    monthly_stats = (
        _filter_dated_outcomes(records)
        .groupBy(expr("trunc(last_contact_date, 'month') AS month_start"))
        .agg(
            *map(expr, _COUNT_AGGREGATES),
            expr(finite_mean_template.format("cons_price_idx", "avg_price_idx")),
            expr(finite_mean_template.format("euribor_three_months", "avg_euribor")),
        )
    )
    year_window = "PARTITION BY year(month_start) ORDER BY month(month_start)"
    return monthly_stats.selectExpr(
        "month_start",
        "n_records",
        "n_subscribed",
        "n_subscribed / n_records AS subscription_rate",
        f"max(n_subscribed / n_records) OVER ({year_window} RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS previous_rate",
        f"sum(n_subscribed) OVER ({year_window}) / sum(n_records) OVER ({year_window}) AS year_to_date_rate",
        "avg_price_idx",
        "avg_euribor",
    )


def compute_conversion_by_call_count(records: DataFrame) -> DataFrame:
    """Compute the share of contacts called at least N times who subscribed on call N, by previous outcome."""
    valid_records = records.filter(
        "number_contacts >= 1 AND campaign_outcome IS NOT NULL AND previous_outcome IS NOT NULL"
    )
    counts = valid_records.groupBy("previous_outcome", "number_contacts").agg(
        *map(expr, _COUNT_AGGREGATES)
    )
    window = "PARTITION BY previous_outcome"
    running_total = f"sum(n_subscribed) OVER ({window} ORDER BY number_contacts)"
    total = f"sum(n_subscribed) OVER ({window})"
    reach_counts = counts.selectExpr(
        "*",
        f"sum(n_records) OVER ({window} ORDER BY number_contacts DESC) AS n_reached",
    )
    return reach_counts.selectExpr(
        "*",
        "n_subscribed / n_reached AS call_yield",
        f"try_divide({running_total}, {total}) AS cumulative_share",
    )


def predict_response_probabilities(records: DataFrame, test_from: date) -> DataFrame:
    """Score contacts on or after ``test_from`` with a logistic regression trained on earlier contacts.

    Call duration is excluded to avoid leakage: it is not known when deciding whom to call.
    """
    contacts = _filter_dated_outcomes(records).selectExpr(
        *RECORD_KEY,
        *(
            "client_id",
            "job",
            "education",
            "previous_outcome",
            "mortgage",
            "credit_default",
        ),
        *(f"{expression} AS {name}" for name, expression in _RESPONSE_INPUTS.items()),
        "campaign_outcome AS subscribed",
        f"last_contact_date < DATE '{test_from}' AS is_training",
    )
    encoded = checkpoint(
        with_smoothed_group_means(checkpoint(contacts), _RESPONSE_RATES, prior_rows=30)
    )
    scored = with_logistic_probability(
        encoded, _RESPONSE_FEATURES, "subscribed", "probability"
    )
    test_predictions = scored.filter("NOT is_training AND probability IS NOT NULL")
    return test_predictions.select(
        *RECORD_KEY, "client_id", "subscribed", "probability"
    )


def _filter_dated_outcomes(records: DataFrame) -> DataFrame:
    return records.filter(
        "campaign_outcome IS NOT NULL AND last_contact_date IS NOT NULL"
    )


def campaign_conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subscription rates for every combination of job, education and marital status."""
    return build_conversion_cube(read_clean_records(spark, data_dir))


def campaign_monthly_economics(
    spark: SparkSession, data_dir: str, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Report the monthly subscription rate alongside the price index and the interest rate."""
    return summarize_monthly_economics(read_clean_records(spark, data_dir, year))


def campaign_contact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion rate of each additional call, by previous campaign outcome."""
    return compute_conversion_by_call_count(read_clean_records(spark, data_dir))


def campaign_response_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: date = date(CAMPAIGN_YEAR, 10, 1),
) -> DataFrame:
    """Predict subscription probabilities for the test period and write metrics to ``response_model_report``."""
    scored = predict_response_probabilities(
        read_clean_records(spark, data_dir, test_from.year), test_from
    )
    Store(spark, target).commit(
        {
            "response_model_report": Replace(
                evaluate_classifier(scored, "subscribed", "probability")
            )
        }
    )
    return scored
