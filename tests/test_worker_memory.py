"""Python worker memory stays bounded regardless of the number of pages per task. Pages and scripts are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get

from gleanery.functions import markup
from gleanery.functions.xpath import extract_nodes
from gleanery.jobs import JOBS
from tests.samples import ad_html_a, make_ad_url, make_page, make_results_html_a
from tests.support import assert_same_rows, evaluate_column_function, write_tables

MAX_MEMORY_BYTES = 2_000_000
LARGE_SCRIPT_TAG = f"<script>{'x' * 100_000}</script>"
NUMBERS = range(1, 121)


@pytest.fixture(autouse=True)
def small_workers(monkeypatch):
    """Fail any task that holds more than ``MAX_MEMORY_BYTES`` characters of converted pages in memory at once."""
    original_to_xml = markup._to_xml
    chars_in_memory = [0]

    class TrackedStr(str):
        def __del__(self):
            chars_in_memory[0] -= len(self)

    def to_xml_with_memory_limit(marked_html, read_markup):
        xml = TrackedStr(original_to_xml(marked_html, read_markup))
        chars_in_memory[0] += len(xml)
        if chars_in_memory[0] > MAX_MEMORY_BYTES:
            raise MemoryError(f"the worker holds {chars_in_memory[0]} characters")
        return xml

    monkeypatch.setattr(markup, "_to_xml", to_xml_with_memory_limit)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, pages: JOBS[job_name](
        spark, write_tables(tmp_path, fetched_pages=pages)
    )


def test_conversion_preserves_text_length_and_row_alignment():
    lengths = [
        None,
        1_200_000,
        *(50_000 + i if i % 7 else None for i in NUMBERS),
        600_000,
        None,
    ]
    pages = [length and "<p>" + "’" * length for length in lengths]

    def get_text_length(html):
        return F.length(get(extract_nodes(markup.well_formed(html), "//p/text()"), 0))

    assert evaluate_column_function(get_text_length, pages) == lengths


def test_releases_quarantined_ads_within_memory_limit(run):
    pages = [
        make_page(i, "ad", make_ad_url(i), ad_html_a("CHF 1’850.—") + LARGE_SCRIPT_TAG)
        for i in NUMBERS
    ]
    outcomes_df = run("release_quarantined_ads", pages).select(
        "seq", "outcome", "price_chf"
    )
    assert_same_rows(outcomes_df, [(i, "released", 1850) for i in NUMBERS])


def test_tracks_streamed_ad_prices_within_memory_limit(run):
    ad_pages = [
        make_page(-i, "ad", make_ad_url(i), ad_html_a() + LARGE_SCRIPT_TAG)
        for i in NUMBERS
    ]
    price_pages = [
        make_page(i, "price", make_ad_url(i), ad_html_a(i) + LARGE_SCRIPT_TAG, on=31)
        for i in NUMBERS
    ]
    outcomes_df = run("track_streamed_ads", ad_pages + price_pages).select(
        "seq", "price_chf", "previous_price_chf", "outcome"
    )
    assert_same_rows(outcomes_df, [(i, i, 1850, "changed") for i in NUMBERS])


def test_detects_unreadable_pages_within_memory_limit(run):
    invalid_html_by_seq = {30: None, 60: "", 90: "<div>" * 6_000}
    pages = [
        make_page(
            i,
            "ad",
            make_ad_url(i),
            invalid_html_by_seq.get(i, ad_html_a() + LARGE_SCRIPT_TAG),
        )
        for i in NUMBERS
    ]
    reasons_df = run("unreadable_pages", pages).select("seq", "reason")
    assert_same_rows(
        reasons_df,
        [(30, "fetch_failed"), (60, "empty_page"), (90, "nested_too_deeply")],
    )


def test_extracts_result_links_within_memory_limit(run):
    url = "https://a.example/list"
    pages = [
        make_page(i, "results", url, make_results_html_a(f"/ad/{i}") + LARGE_SCRIPT_TAG)
        for i in NUMBERS
    ]
    links_df = run("extract_result_links", pages).select("seq", "link_url")
    assert_same_rows(links_df, [(i, make_ad_url(i)) for i in NUMBERS])
