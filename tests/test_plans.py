"""Test the query plan properties that performance at scale depends on."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from gleanery.jobs import JOBS
from gleanery.operators.keyed import first_per_key, find_hot_keys, skew_join
from gleanery.operators.sequences import with_previous_row, with_run_number
from gleanery.plans.ads.selector_learning import build_labelled_pages
from gleanery.plans.ads.validation import find_rejected_pages
from gleanery.plans.campaign.cleaning import validate_and_filter_deliveries
from gleanery.plans.campaign.files import profile_columns, parse_lines
from gleanery.plans.crawl.archive import archive_pages
from gleanery.plans.crawl.result_pages import read_result_pages, extract_sightings
from gleanery.plans.market.comparables import with_comparables
from gleanery.plans.market.matching import previous_ads
from gleanery.plans.prices.history import build_price_sequence_spec
from gleanery.sources.store import Store
from gleanery.sources.tables import read_table, spread
from tests.support import assert_same_rows, get_data_dir, get_final_plan, settings

DATA_DIR = get_data_dir("sf0.001")
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1_000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1_000,
}


@pytest.fixture
def checks(spark):
    """Yield one day of skewed price checks, with half of the rows sharing a single URL."""
    url_expr = "IF(id % 2 = 0, 'hot', string(id % 5000)) AS url"
    with settings(LARGE_SCALE_CONF):
        yield spark.range(0, 80_000, 1, 16).selectExpr(
            "id * 1000003 AS seq",
            url_expr,
            "DATE '2024-01-30' AS date",
            "xxhash64(id) AS price_chf",
        )


def get_largest_task_share(df) -> float:
    partition_sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toPandas()["task"]
        .value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def test_skew_join_with_aggregate_splits_hot_key(checks):
    counts_df = checks.groupBy("url").count()
    assert get_largest_task_share(checks.join(counts_df, "url", "left")) > 0.5
    assert get_largest_task_share(skew_join(checks, counts_df, ["url"])) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salting_splits_hot_key_without_adaptive_execution(checks, how):
    counts_df = checks.where("url NOT LIKE '%1'").groupBy("url").count()
    with settings({"spark.sql.adaptive.enabled": False}):
        salted_df = skew_join(
            checks, counts_df, ["url"], how, find_hot_keys(checks, ["url"])
        )
        assert get_largest_task_share(salted_df) < 0.15
        assert_same_rows(salted_df, checks.join(counts_df, "url", how))


def test_window_operators_split_hot_key_even_after_repartitioning_by_key(checks):
    repartitioned_df = checks.repartition("url")
    sequence_spec = build_price_sequence_spec(checks)
    assert (
        get_largest_task_share(
            with_previous_row(repartitioned_df, sequence_spec, ["price_chf"])
        )
        < 0.12
    )
    assert (
        get_largest_task_share(
            with_run_number(repartitioned_df, sequence_spec, "price_chf", "run")
        )
        < 0.12
    )


def test_first_per_key_applies_partial_group_limit_before_shuffle(checks):
    assert re.search(
        r"(?s)Exchange hashpartitioning.*WindowGroupLimit .* Partial",
        get_final_plan(first_per_key(checks, ["url"], ["seq"])),
    )


def test_spread_repartitions_only_scans_within_default_parallelism(spark):
    assert "Exchange" in get_final_plan(spread(spark.range(0, 10, 1, 1)))
    assert "Exchange" not in get_final_plan(
        spread(spark.range(0, 10, 1, spark.sparkContext.defaultParallelism + 1))
    )


@pytest.mark.parametrize("job", ["extract_check_prices"])
def test_page_filter_is_pushed_down_and_html_is_parsed_once(spark, job):
    plan = get_final_plan(JOBS[job](spark, DATA_DIR))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(kind,", plan)
    assert "start_url" not in plan
    assert (plan.count("ArrowEvalPython"), plan.count("//article[1]/div/h2")) == (1, 1)


def test_downstream_filters_do_not_reparse_html(spark):
    pages_df = read_table(spark, DATA_DIR, "fetched_pages")
    rejects_plan = get_final_plan(find_rejected_pages(pages_df))
    links_plan = get_final_plan(
        extract_sightings(read_result_pages(pages_df)).where("url != ''")
    )
    assert (
        rejects_plan.count("ArrowEvalPython"),
        rejects_plan.count("Stockwerk"),
        rejects_plan.count("Exchange"),
    ) == (1, 1, 1)
    assert (
        links_plan.count("ArrowEvalPython"),
        links_plan.count("result-list"),
        links_plan.count("Exchange"),
    ) == (1, 1, 0)
    assert "Vorwärts" not in links_plan


@pytest.mark.parametrize(
    ("study", "n_rows"), [(previous_ads, 199_000), (with_comparables, 200_000)]
)
def test_hot_address_key_avoids_pairwise_comparison(spark, study, n_rows):
    # A pairwise comparison would generate 40 billion pairs and would not finish.
    listings_df = spark.range(200_000).selectExpr(
        *(
            "id AS seq",
            "string(id) AS url",
            "'Weg 1' AS address",
            "'9000' AS zip",
            "'3' AS rooms",
        ),
        *("1000 + id % 7 AS price_chf", "20 + id % 97 AS area_m2"),
        *(
            f"date_add(DATE '2024-02-01', int(id % 200)) AS {name}"
            for name in ("date_scraped", "date_last_seen")
        ),
    )
    assert study(listings_df).toArrow().num_rows == n_rows


def count_shuffles_with_column(column_pattern: str, df) -> int:
    """Count the shuffles in the query plan with an input column matching `column_pattern`."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return len(
        re.findall(rf"\) Exchange\nInput .*\b(?:{column_pattern})#", plan.getvalue())
    )


def test_lines_are_not_shuffled_to_join_headers_or_validation_results(spark):
    lines_df = read_table(spark, get_data_dir("sf0.1"), "campaign_lines")
    with settings({"spark.sql.autoBroadcastJoinThreshold": 50_000}):
        assert (
            count_shuffles_with_column("line_no", parse_lines(lines_df))
            == count_shuffles_with_column("fields", profile_columns(lines_df))
            == 0
        )
        assert (
            count_shuffles_with_column(
                "client_id", validate_and_filter_deliveries(lines_df)[0]
            )
            == 0
        )


def test_archiving_and_selector_learning_each_shuffle_html_once(spark, target):
    pages_df, listings_df = (
        read_table(spark, DATA_DIR, table) for table in ("fetched_pages", "listings")
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            count_shuffles_with_column(
                "html", build_labelled_pages(pages_df, listings_df)
            )
            == 1
        )
        with patch.object(Store, "commit") as mock_commit:
            archive_pages(pages_df, target)
        # During deduplication, the HTML is shuffled as the aggregation buffer of `first`.
        assert (
            count_shuffles_with_column(
                "html|first", mock_commit.call_args.args[0]["page_versions"].rows
            )
            == 1
        )


def test_replayed_history_is_labelled_without_a_shuffle(spark):
    assert "Exchange" not in get_final_plan(JOBS["replay_daily_cycle"](spark, DATA_DIR))
