"""Validate the Cox model against a brute-force partial likelihood computed per ad and per day."""

from collections import defaultdict
from datetime import date, timedelta
from math import log, sqrt

import numpy as np
import pytest

from gleanery.operators.survival import fit_cox
from gleanery.plans.market.letting import rent_effect_on_letting
from tests.support import connect_duckdb, create_df

SPELLS_SCHEMA = (
    "stratum STRING, first_day INT, last_day INT, has_ended BOOLEAN, x DOUBLE, y DOUBLE"
)
ADS_SQL = """
    SELECT zip, url, date_scraped, date_last_seen, price_chf, area_m2
    FROM (FROM listings QUALIFY seq = min(seq) OVER (PARTITION BY url))
    WHERE date_scraped <= date_last_seen AND area_m2 > 0 AND price_chf BETWEEN 200 AND 20000"""
RENTS_SQL = "SELECT url, date, price_chf FROM prices WHERE price_chf BETWEEN 200 AND 20000 ORDER BY date, seq"


def compute_risk_sets(folder: str) -> tuple[int, list[tuple]]:
    """Return the number of ads and, for each event, the covariates of the ended ad and of its risk set."""
    price_histories = defaultdict(list)
    strata = defaultdict(list)
    for url, *row in connect_duckdb(folder).sql(RENTS_SQL).fetchall():
        price_histories[url].append(row)
    for postcode, *ad in connect_duckdb(folder).sql(ADS_SQL).fetchall():
        strata[postcode].append(ad)

    def get_covariates(ad: list, age: timedelta) -> np.ndarray:
        url, date_scraped, _, rent, area = ad
        return np.log(
            [
                [
                    rent,
                    *(
                        price
                        for day, price in price_histories[url]
                        if day <= date_scraped + age
                    ),
                ][-1],
                area,
            ]
        )

    return sum(map(len, strata.values())), [
        (
            get_covariates(ad, age),
            np.array(
                [
                    get_covariates(other_ad, age)
                    for other_ad in ads
                    if other_ad[2] - other_ad[1] >= age
                ]
            ),
        )
        for ads in strata.values()
        for ad in ads
        if ad[2] <= date(2024, 1, 23)
        for age in [ad[2] - ad[1]]
    ]


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
def test_estimates_maximize_reference_partial_likelihood(spark, folders, tables):
    rows = rent_effect_on_letting(spark, folders[tables]).collect()
    n_ads, events = compute_risk_sets(folders[tables])
    assert [(row.term, row.n_ads, row.n_ended) for row in rows] == [
        (term, n_ads, len(events)) for term in ("log_rent", "log_area")
    ]
    gradient = np.zeros(2)
    information = np.zeros((2, 2))
    for event_covariates, risk_set in events:
        risk_scores = np.exp(risk_set @ [row.coefficient for row in rows])
        gradient += event_covariates - np.average(risk_set, axis=0, weights=risk_scores)
        information += np.cov(risk_set.T, aweights=risk_scores, ddof=0)
    assert np.linalg.solve(information, gradient) == pytest.approx([0, 0], abs=1e-9)
    assert [row.std_error for row in rows] == pytest.approx(
        np.sqrt(np.diag(np.linalg.inv(information))), rel=1e-6
    )


def test_large_coefficient_does_not_overflow():
    # Two of three events occur at the higher of two close values, and an extreme outlier is at risk throughout.
    close_value_rows = [("a", 1, 1, True, 1e-3, 0), ("a", 1, 1, False, 0, 0)] * 2
    close_value_rows += [("b", 1, 1, False, 1e-3, 0), ("b", 1, 1, True, 0, 0)]
    rows = [*close_value_rows, ("c", 2, 5, True, 9, 0), ("c", 1, 9, False, 0, 0)]
    fit = fit_cox(create_df(rows, SPELLS_SCHEMA), ["x"])
    assert (*fit.coefficients, *fit.std_errors) == pytest.approx(
        (1000 * log(2), 1000 * sqrt(1.5)), rel=1e-5
    )


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param(
            [("a", 1, 3, False, 1, 2), ("a", 1, 4, False, 2, 1)], id="nothing ends"
        ),
        pytest.param(
            [("a", 1, n, True, 0.1, n % 3) for n in range(1, 8)], id="a constant term"
        ),
        pytest.param(
            [("a", 1, n, True, 0.3 * (n % 3), n % 3) for n in range(1, 8)],
            id="collinear terms",
        ),
        pytest.param(
            [("a", 1, n, True, -n, n % 3) for n in range(1, 8)],
            id="the highest always ends first",
        ),
    ],
)
def test_fit_returns_none_without_unique_finite_maximum(rows):
    assert fit_cox(create_df(rows, SPELLS_SCHEMA), ["x", "y"]) is None


def test_empty_input_returns_both_terms_with_null_estimates(spark, folders):
    rows = rent_effect_on_letting(spark, folders["empty"]).collect()
    assert rows == [("log_rent", None, None, 0, 0), ("log_area", None, None, 0, 0)]
