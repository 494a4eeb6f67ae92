"""Streaming jobs that build the crawl frontier and track unanswered crawl requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.keyed import skew_join
from gleanery.operators.tables import union_sources
from gleanery.plans.crawl.requests import with_domain_check, with_request_key
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Append, Change, Store, Upsert
from gleanery.sources.tables import read_table
from gleanery.streaming.backfill import BATCH_BYTES, backfill
from gleanery.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    commit_batches,
    deduplicate_stream,
)

_FRONTIER_SCHEMA = (
    "run_id BIGINT, request_key STRING, request_id BIGINT, request_url STRING"
)
_REQUESTS_SCHEMA = "request_id BIGINT, run_id BIGINT, request_url STRING, kind STRING, issued_at TIMESTAMP_NTZ"
_RESPONSES_SCHEMA = "run_id BIGINT, request_url STRING, fetched_at TIMESTAMP_NTZ"
_EPOCH_HOUR_TEMPLATE = "unix_date(date({0})) * 24 + hour({0})"


def start_frontier(
    requests: DataFrame,
    target: str,
    portals: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append the first allowed request per run and URL to ``frontier``, the fetcher's work queue."""
    allowed = with_request_key(with_domain_check(requests, portals).filter("allowed"))
    keys = ["run_id", "request_key"]
    deduplicated = deduplicate_stream(
        allowed.select(*keys, "request_id", "request_url"), keys
    )
    return commit_batches(
        deduplicated,
        target,
        "frontier",
        lambda batch, _: {"frontier": Append(batch)},
        trigger,
    )


def start_unanswered(
    requests: DataFrame, pages: DataFrame, target: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``unanswered_requests``, deleting a request when its response arrives, however late.

    A stream-stream join would require a watermark and drop pages older than it. Instead, deduplicated
    responses are persisted in the ``answers`` table.
    """
    request_events = requests.select(
        "request_id", "run_id", "request_url", "kind", "issued_at"
    )
    responses = pages.filter("html IS NOT NULL").select(
        "run_id", "request_url", "fetched_at"
    )

    def build_changes(batch: DataFrame, store: Store) -> dict[str, Change]:
        batch = checkpoint(batch)
        new_requests = batch.filter("request_id IS NOT NULL").select(
            request_events.columns
        )
        new_responses = batch.filter("request_id IS NULL").select(responses.columns)
        # Responses older than the batch's earliest event cannot match or duplicate its rows, so skip those files.
        min_event_time = batch.selectExpr(
            "string(min(coalesce(issued_at, fetched_at)))"
        ).first()[0]
        history = store.read("answers", or_empty=_RESPONSES_SCHEMA)
        history = history.filter(
            history["fetched_at"] >= lit(min_event_time).cast("timestamp_ntz")
        )
        incoming = with_answered(new_requests, history.unionByName(new_responses))
        pending = with_answered(
            store.read("unanswered_requests", or_empty=_REQUESTS_SCHEMA), new_responses
        )
        unanswered = incoming.filter("NOT answered").drop("answered").distinct()
        return {
            "unanswered_requests": Upsert(
                unanswered, ["request_id"], withdrawn=pending.filter("answered")
            ),
            "answers": Append(
                new_responses.distinct().join(history, responses.columns, "left_anti")
            ),
        }

    return commit_batches(
        union_sources(request_events, responses),
        target,
        "unanswered_requests",
        build_changes,
        trigger,
    )


def with_answered(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``answered``: whether the request's run fetched its URL within an hour of ``issued_at``.

    Only two fetches matter: the last in the request's clock hour and the first in the next. Pre-aggregating
    the responses to those keeps the join linear when one URL is requested and fetched very often.
    """
    join_keys = ["run_id", "request_url", "hour"]
    hour = _EPOCH_HOUR_TEMPLATE.format("fetched_at")
    stack_expr = f"stack(2, {hour}, fetched_at, NULL, {hour} - 1, NULL, fetched_at) AS (hour, same_hour, next_hour)"
    hourly_bounds = (
        responses.selectExpr("run_id", "request_url", stack_expr)
        .groupBy(*join_keys)
        .agg(expr("max(same_hour) AS same_hour"), expr("min(next_hour) AS next_hour"))
    )
    joined = skew_join(
        requests.selectExpr("*", f"{_EPOCH_HOUR_TEMPLATE.format('issued_at')} AS hour"),
        hourly_bounds,
        join_keys,
    )
    within_hour = "same_hour >= issued_at OR next_hour <= issued_at + INTERVAL 1 HOUR"
    return joined.selectExpr(*requests.columns, f"({within_hour}) IS TRUE AS answered")


def stream_request_frontier(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream requests into the frontier, dropping off-domain hosts and deduplicating URLs within each run."""
    start_query = partial(
        start_frontier, portals=read_table(spark, data_dir, "portals")
    )
    store = backfill(
        spark,
        data_dir,
        ["crawl_requests"],
        "frontier",
        start_query,
        target,
        feed,
        batch_bytes,
    )
    return store.read("frontier", or_empty=_FRONTIER_SCHEMA)


def stream_unanswered_requests(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream requests and fetched pages, and return the requests with no response within an hour."""
    tables = ("crawl_requests", "fetched_pages")
    job = "unanswered_requests"
    store = backfill(
        spark,
        data_dir,
        tables,
        job,
        start_unanswered,
        target,
        feed,
        batch_bytes,
        parsed_pages="false",
    )
    return store.read("unanswered_requests", or_empty=_REQUESTS_SCHEMA)
