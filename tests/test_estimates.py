"""Test sketch error bounds, fitted results against reference solutions, and models on time-based holdout sets."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, min_by

from gleanery.plans.campaign.cleaning import clean_records
from gleanery.plans.campaign.reports import (
    campaign_response_model,
    predict_response_probabilities,
)
from gleanery.plans.crawl.requests import approx_known_url_screen
from gleanery.plans.market import models
from gleanery.plans.market.rent_index import (
    quality_adjusted_rent_index,
    compute_rent_index,
)
from gleanery.plans.market.segments import (
    postcode_market_segments,
    build_postcode_profiles,
    with_segment,
)
from gleanery.plans.market.study import approx_rent_quantiles
from gleanery.plans.prices.monitoring import (
    approx_distinct_ads_checked,
    approx_hot_urls,
)
from gleanery.sources.store import Store
from gleanery.sql import load_query
from tests.samples import generate_edge_case_tables, make_date, make_listing
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    create_df,
    collect_sorted_rows,
    write_tables,
)

DATA_DIR = get_data_dir("sf0.01")
LARGE_DATA_DIR = get_data_dir("sf0.1")
ADS_SQL = f"({load_query('stored_ads')})"
ADS_WITH_RATE_SQL = f"""(
    SELECT *, price_chf / area_m2 AS rate, CAST(date_trunc('month', date_scraped) AS DATE) AS month
    FROM {ADS_SQL} WHERE price_chf > 0 AND area_m2 > 0)"""


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_distinct_url_estimates_are_within_five_percent(spark):
    exact_sql = """
        WITH checks AS (SELECT DISTINCT date, split_part(url, '?', 1) AS url FROM raw_prices)
        SELECT d.date, count(DISTINCT url) FILTER (c.date = d.date), count(DISTINCT url) FILTER (c.date > d.date - 7),
               count(DISTINCT url)
        FROM (SELECT DISTINCT date FROM checks) d JOIN checks c ON c.date <= d.date GROUP BY d.date"""
    estimated_rows = collect_sorted_rows(
        approx_distinct_ads_checked(spark, LARGE_DATA_DIR)
    )
    exact_result = connect_duckdb(LARGE_DATA_DIR).sql(exact_sql)
    for estimates, counts in zip(
        estimated_rows, collect_sorted_rows(exact_result.fetchall()), strict=True
    ):
        assert estimates[0] == counts[0]
        assert estimates[1:] == pytest.approx(counts[1:], rel=0.05, abs=2)


def test_daily_sketches_accumulate_over_runs(spark, tmp_path, target):
    for run, checks in enumerate(
        [[("x", 1), ("y", 1)], [("y", 1), ("z", 1), ("x?s=1", 8)]]
    ):
        data_dir = write_tables(
            tmp_path / str(run),
            raw_prices=[(run, url, make_date(day), None) for url, day in checks],
        )
        estimates_df = approx_distinct_ads_checked(spark, data_dir, target)
    assert collect_sorted_rows(estimates_df) == [
        (make_date(1), 3, 3, 3),
        (make_date(8), 1, 1, 3),
    ]


def test_hot_urls_are_detected_with_counts_within_error_bound(spark):
    exact_counts = dict(
        connect_duckdb(LARGE_DATA_DIR)
        .sql("SELECT split_part(url, '?', 1), count(*) FROM raw_prices GROUP BY 1")
        .fetchall()
    )
    total = sum(exact_counts.values())
    hot_urls = collect_sorted_rows(approx_hot_urls(spark, LARGE_DATA_DIR))
    assert (
        {url for url, _, _ in hot_urls}
        >= {url for url, count in exact_counts.items() if count >= 0.002 * total}
        != set()
    )
    for url, n_rows, n_total in hot_urls:
        assert n_total == total
        assert abs(n_rows - exact_counts[url]) <= 0.001 * total <= exact_counts[url]


def test_url_bloom_filter_is_compact_and_has_no_false_negatives(spark, target):
    conn = connect_duckdb(LARGE_DATA_DIR)
    keys_sql = """
        SELECT DISTINCT IF(portal = 'a', split_part(request_url, '?', 1), request_url)
        FROM crawl_requests WHERE kind = 'ad'"""
    stored_urls = {url for (url,) in conn.sql("SELECT url FROM listings").fetchall()}
    membership_rows = collect_sorted_rows(
        approx_known_url_screen(spark, LARGE_DATA_DIR, target)
    )
    assert_same_rows(
        [row[:1] for row in membership_rows], conn.sql(keys_sql).fetchall()
    )
    assert {
        maybe_known for key, maybe_known in membership_rows if key in stored_urls
    } == {True}
    assert (
        np.mean(
            [
                maybe_known
                for key, maybe_known in membership_rows
                if key not in stored_urls
            ]
        )
        < 0.02
    )
    assert sum(
        file.stat().st_size for file in Path(target).rglob("*") if file.is_file()
    ) < 4 * len(stored_urls)


def test_approximate_deciles_are_within_two_percent_rank_error(spark):
    groups = connect_duckdb(DATA_DIR).sql(
        f"SELECT canton, month, list(rate ORDER BY rate) FROM {ADS_WITH_RATE_SQL} GROUP BY CUBE (1, 2)"
    )
    rates_by_group = {
        (canton, month): values for canton, month, values in groups.fetchall()
    }
    for canton, month, n, *deciles in collect_sorted_rows(
        approx_rent_quantiles(spark, DATA_DIR)
    ):
        values = rates_by_group.pop((canton, month))
        assert n == len(values)
        for p, estimate in zip((0.1, 0.5, 0.9), deciles):
            assert (
                values[max(int((p - 0.02) * n) - 1, 0)]
                <= estimate
                <= values[min(int((p + 0.02) * n) + 1, n - 1)]
            )
    assert not rates_by_group


def test_rent_index_matches_dummy_variable_least_squares(spark):
    ads_pdf = (
        connect_duckdb(DATA_DIR)
        .sql(
            f"SELECT *, zip || ' ' || rooms AS cell FROM {ADS_WITH_RATE_SQL} WHERE price_chf BETWEEN 200 AND 20000"
        )
        .df()
    )
    month_dummies = pd.get_dummies(ads_pdf["month"])
    design_matrix = np.hstack(
        [month_dummies.iloc[:, 1:], pd.get_dummies(ads_pdf["cell"])]
    ).astype(float)
    effects = [
        0,
        *np.linalg.solve(
            design_matrix.T @ design_matrix, design_matrix.T @ np.log(ads_pdf["rate"])
        ),
    ]
    expected = [
        (month.date(), int(month_dummies[month].sum()), float(100 * np.exp(effect)))
        for month, effect in zip(month_dummies, effects)
    ]
    assert_same_rows(quality_adjusted_rent_index(spark, DATA_DIR), expected)


def test_rent_index_links_months_via_shared_cells_and_is_null_for_disconnected_months():
    ads = [
        ("x", 1, 1000),
        ("x", 32, 1100),
        ("y", 32, 2000),
        ("y", 92, 3000),
        ("z", 61, 900),
        ("z", 122, 950),
        ("x", 61, 5),
    ]
    rows = [
        make_listing(seq, str(seq), day, zip=postcode, price_chf=price, area_m2=50)
        for seq, (postcode, day, price) in enumerate(ads)
    ]
    expected = [
        (make_date(1), 1, 100.0),
        (make_date(32), 2, 110.0),
        (make_date(61), 1, None),
        (make_date(92), 1, 165.0),
        (make_date(122), 1, None),
    ]
    assert_same_rows(compute_rent_index(create_df(rows, "listings")), expected)


def test_segments_are_compact_and_assign_postcodes_to_nearest_centroid(spark):
    result_df = postcode_market_segments(spark, DATA_DIR)
    medians_sql = f"""
        SELECT zip, count(*) AS n_ads, median(rate) AS median_per_m2, median(area_m2) AS median_area_m2,
               median(date_last_seen - date_scraped + 1) AS median_days_online
        FROM {ADS_WITH_RATE_SQL} GROUP BY zip HAVING n_ads >= 5"""
    assert_matches_sql(result_df.drop("segment"), DATA_DIR, medians_sql)
    postcodes_pdf = result_df.toPandas()
    scaled_features = postcodes_pdf.filter(like="median").apply(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    centroids = scaled_features.groupby(postcodes_pdf["segment"]).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == postcodes_pdf["segment"]).mean() >= 0.95
    assert (
        squared_distances[postcodes_pdf.index, postcodes_pdf["segment"]].sum()
        <= 0.6 * scaled_features.size
    )


def test_postcodes_with_identical_profiles_share_a_segment():
    rows = [
        make_listing(seq, str(seq), zip=str(seq % 3), area_m2=70) for seq in range(15)
    ]
    assert (
        collect_sorted_rows(
            with_segment(build_postcode_profiles(create_df(rows, "listings"))).select(
                "segment"
            )
        )
        == [(0,)] * 3
    )


@pytest.mark.parametrize("n_zips", [1, 2])
def test_each_postcode_gets_own_segment_when_fewer_postcodes_than_segments(n_zips):
    rows = [
        make_listing(seq, str(seq), zip=str(seq // 5), area_m2=70 + seq)
        for seq in range(5 * n_zips)
    ]
    segments_df = with_segment(
        build_postcode_profiles(create_df(rows, "listings"))
    ).select("segment")
    assert collect_sorted_rows(segments_df) == [(segment,) for segment in range(n_zips)]


def test_rent_model_beats_median_baseline_on_holdout(spark, target):
    predictions_df = models.hedonic_rent_model(spark, DATA_DIR, target)
    assert_matches_sql(
        predictions_df.drop("predicted_chf"),
        DATA_DIR,
        f"SELECT url, price_chf FROM {ADS_SQL} WHERE date_scraped >= '2023-12-01'",
    )
    training_median_sql = f"""
        SELECT median(price_chf) FROM {ADS_SQL} WHERE date_scraped < '2023-12-01' AND price_chf BETWEEN 200 AND 20000"""
    ((median,),) = connect_duckdb(DATA_DIR).sql(training_median_sql).fetchall()
    holdout_pdf = predictions_df.where("price_chf BETWEEN 200 AND 20000").toPandas()
    model_error, baseline_error = (
        (prediction / holdout_pdf["price_chf"] - 1).abs().median()
        for prediction in (holdout_pdf["predicted_chf"], median)
    )
    assert model_error <= 0.6 * baseline_error
    report = Store(spark, target).read("rent_model_report").first()
    assert (
        report.model_median_relative_error,
        report.baseline_median_relative_error,
    ) == pytest.approx((model_error, baseline_error), rel=0.02)


def test_area_model_beats_median_baseline_on_holdout(spark, target):
    is_training = "date_scraped < '2023-12-01' AND area_m2 > 0"
    predictions_df = models.impute_missing_area(spark, DATA_DIR, target)
    assert_matches_sql(
        predictions_df.drop("estimated_m2"),
        DATA_DIR,
        f"SELECT url, area_m2 FROM {ADS_SQL} WHERE ({is_training}) IS NOT TRUE",
    )
    ((median,),) = (
        connect_duckdb(DATA_DIR)
        .sql(f"SELECT median(area_m2) FROM {ADS_SQL} WHERE {is_training}")
        .fetchall()
    )
    holdout_pdf = predictions_df.where("area_m2 > 0").toPandas()
    model_error, baseline_error = (
        (prediction - holdout_pdf["area_m2"]).abs().mean()
        for prediction in (holdout_pdf["estimated_m2"], median)
    )
    assert model_error <= 0.6 * baseline_error
    report = Store(spark, target).read("area_model_report").first()
    assert (report.model_mean_error, report.baseline_mean_error) == pytest.approx(
        (model_error, baseline_error), rel=0.02
    )


def test_rent_cut_model_meets_auc_threshold_on_holdout(spark, target):
    labels_sql = f"""
        SELECT url, EXISTS (FROM prices p WHERE p.url = a.url AND p.price_chf < a.price_chf
                            AND p.date BETWEEN date_scraped AND date_scraped + 30) AS was_cut
        FROM {ADS_SQL} a WHERE portal = 'a' AND date_scraped BETWEEN '2023-09-01' AND '2023-12-30'"""
    predictions_df = models.rent_cut_risk(spark, LARGE_DATA_DIR, target)
    assert_matches_sql(
        predictions_df.drop("cut_probability"), LARGE_DATA_DIR, labels_sql
    )
    holdout_pdf = predictions_df.toPandas()
    auc = roc_area(holdout_pdf["was_cut"], holdout_pdf["cut_probability"])
    assert auc >= 0.62
    assert Store(spark, target).read(
        "cut_model_report"
    ).first().roc_area == pytest.approx(auc, abs=0.001)


def test_response_model_meets_auc_threshold_and_is_calibrated_on_holdout(spark, target):
    labels_sql = f"""
        SELECT delivery_id, line_no, client_id, campaign_outcome AS subscribed FROM ({load_query("clean_campaign_rows")})
        WHERE campaign_outcome IS NOT NULL AND last_contact_date >= '2022-10-01'"""
    predictions_df = campaign_response_model(spark, DATA_DIR, target)
    assert_matches_sql(predictions_df.drop("probability"), DATA_DIR, labels_sql)
    holdout_pdf = predictions_df.toPandas()
    auc = roc_area(holdout_pdf["subscribed"], holdout_pdf["probability"])
    assert auc >= 0.68
    assert holdout_pdf["probability"].mean() == pytest.approx(
        holdout_pdf["subscribed"].mean(), abs=0.06
    )
    assert Store(spark, target).read(
        "response_model_report"
    ).first().roc_area == pytest.approx(auc, abs=0.001)


def rent_scores(tables, is_changed):
    listings_df = tables["listings"].withColumn(
        "price_chf",
        expr(f"IF({is_changed} AND year(date_scraped) = 2024, 777, price_chf)"),
    )
    return models.predict_rents(listings_df, make_date(1)).select(
        "url", "predicted_chf"
    )


def area_scores(tables, is_changed):
    listings_df = tables["listings"].withColumn(
        "area_m2", expr(f"IF({is_changed} AND year(date_scraped) = 2024, 333, area_m2)")
    )
    return models.predict_areas(listings_df, make_date(1)).select("url", "estimated_m2")


def cut_scores(tables, is_changed):
    holdout_df = (
        tables["listings"]
        .groupBy("url")
        .agg(min_by("date_scraped", "seq").alias("date"))
        .where("year(date) = 2024")
    )
    prices_df = tables["prices"].unionByName(
        holdout_df.where(str(is_changed)).selectExpr(
            "0L AS seq", "*", "-9L AS price_chf"
        )
    )
    return models.predict_rent_cut_probabilities(
        tables["listings"], prices_df, make_date(1), make_date(99)
    ).select("url", "cut_probability")


def response_scores(tables, is_changed):
    outcome_col = expr(
        f"campaign_outcome != ({is_changed} AND month(last_contact_date) >= 10)"
    )
    records_df = clean_records(tables["campaign_raw"]).withColumn(
        "campaign_outcome", outcome_col
    )
    return predict_response_probabilities(records_df, date(2022, 10, 1)).select(
        "delivery_id", "line_no", "probability"
    )


@pytest.mark.parametrize(
    "scores", [rent_scores, area_scores, cut_scores, response_scores]
)
def test_scores_are_finite_on_edge_cases_and_have_no_label_leakage(scores):
    tables = {
        name: create_df(generate_edge_case_tables()[name], name)
        for name in ("listings", "prices", "campaign_raw")
    }
    original_scores, relabelled_scores = (
        np.array([row[-1] for row in collect_sorted_rows(scores(tables, is_changed))])
        for is_changed in (False, True)
    )
    assert (
        len(original_scores)
        and np.isfinite(original_scores).all()
        and (original_scores > 0).all()
    )
    assert relabelled_scores == pytest.approx(original_scores, rel=1e-6)
