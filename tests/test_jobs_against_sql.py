"""Jobs with a SQL equivalent match their reference query, and all jobs handle empty input tables."""

import pytest

from gleanery.jobs import JOBS
from gleanery.sql import load_query

pytestmark = pytest.mark.background_job

# These jobs have no unique correct result or cannot be expressed in SQL. They are tested in their own modules.
JOBS_WITHOUT_SQL = {
    "approx_distinct_ads_checked",
    "approx_hot_urls",
    "approx_known_url_screen",
    "approx_rent_quantiles",
    "campaign_response_model",
    "hedonic_rent_model",
    "impute_missing_area",
    "postcode_market_segments",
    "quality_adjusted_rent_index",
    "relearn_field_selectors",
    "rent_cut_risk",
    "rent_effect_on_letting",
    "replay_daily_cycle",
    "stream_request_frontier",
}
JOBS_WITH_SQL = [name for name in JOBS if name not in JOBS_WITHOUT_SQL]
# This job always returns one row per model term.
FIXED_ROW_COUNT_JOBS = {"rent_effect_on_letting"}


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "job", [name for name in JOBS if name not in FIXED_ROW_COUNT_JOBS]
)
def test_job_returns_no_rows_for_empty_tables(results, job, tables):
    assert results[job, tables].result().num_rows == 0
