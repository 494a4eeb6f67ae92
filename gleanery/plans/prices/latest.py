"""Maintain ``latest_prices``, the latest history row per URL, so batches of checks can avoid a full history scan.

Files are sorted by ``bucket``, a hash of the URL. Each batch filters on its buckets so that Parquet can skip
unrelated row groups and pages, and a runtime filter drops other URLs before the shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from gleanery.operators.keyed import first_per_key, skew_join
from gleanery.operators.sequences import build_slice_bounds_sql
from gleanery.operators.sketches import apply_runtime_filter
from gleanery.operators.stages import Stage, filter_accepted
from gleanery.operators.tables import union_sources
from gleanery.plans.ads.ingest import ROW_KEY
from gleanery.plans.prices.checks import (
    CHECK_STAGES,
    parse_logged_checks,
    select_valid_prices,
)
from gleanery.plans.prices.history import latest_prices, build_price_sequence_spec
from gleanery.plans.prices.tracking import compare_checks, with_outcome, with_stored_row
from gleanery.sources.folders import checkpoint, scratch_table
from gleanery.sources.store import Append, Change, Replace, Store, Upsert, version_of
from gleanery.sources.tables import SCHEMAS, column_names

_N_BUCKETS = 1024
_BUCKET_SQL = f"int(pmod(xxhash64(url), {_N_BUCKETS}))"
_COLUMNS = (*column_names("prices"), f"{_BUCKET_SQL} AS bucket")
_HOT_KEY_SHARE = 0.01
# Compact and re-sort the table at this folder count, before the store's own compaction would lose the sort order.
_MAX_FOLDERS = 16


@dataclass(frozen=True)
class BatchProfile:
    """Planning statistics for a batch of checks. Their size is bounded regardless of batch size."""

    n_urls: int
    buckets: list[int]
    busy_urls: list[int]
    seq_limits: list[int] | None

    @classmethod
    def of(cls, checks: DataFrame) -> "BatchProfile":
        """Profile the checks in a single pass."""
        top_urls_sql = f"approx_top_k(xxhash64(url), {round(1 / _HOT_KEY_SHARE)}, {round(10 / _HOT_KEY_SHARE)})"
        n_checks, n_urls, buckets, top_url_counts, seq_bounds = checks.selectExpr(
            "count(*)",
            "approx_count_distinct(url, 0.2)",
            f"collect_set({_BUCKET_SQL})",
            top_urls_sql,
            build_slice_bounds_sql("seq"),
        ).first()
        return cls(
            n_urls,
            buckets,
            [
                url_hash
                for url_hash, count in top_url_counts
                if count >= _HOT_KEY_SHARE * n_checks
            ],
            seq_bounds,
        )


def prune_to_checked_urls(
    latest_prices: DataFrame, checks: DataFrame, profile: BatchProfile
) -> DataFrame:
    """Filter ``latest_prices`` to the checked URLs. The result may include false positives."""
    # A filter that matches most buckets would skip almost no Parquet pages.
    if len(profile.buckets) < _N_BUCKETS / 2:
        latest_prices = latest_prices.filter(
            f"bucket IN ({', '.join(map(str, profile.buckets or [-1]))})"
        )
    return apply_runtime_filter(latest_prices, checks, "url", profile.n_urls)


def batch_changes(
    raw_prices: DataFrame, store: Store, stages: Mapping[int, Stage] = CHECK_STAGES
) -> dict[str, Change]:
    """Compute the changes to ``prices``, ``price_changes`` and ``latest_prices`` for a batch of logged checks.

    The history is read incrementally: only rows added by other jobs, such as the crawl, since the previous batch.
    ``latest_prices`` is rebuilt from the full history if it is missing or another job has replaced or deleted rows.
    """
    unapplied = _read_unapplied_prices(store)
    merged_updates = []
    known_prices = store.read("prices" if unapplied is None else "latest_prices")
    if unapplied:
        merged_updates = [
            _merge_unapplied_prices(known_prices, union_sources(*unapplied))
        ]
        known_prices = union_sources(
            skew_join(known_prices, *merged_updates, ["url"], "left_anti"),
            *merged_updates,
        )
    checks = parse_logged_checks(raw_prices, stages)
    profile = BatchProfile.of(checks)
    stored_prices = prune_to_checked_urls(
        (
            _get_bucketed_latest_prices(known_prices)
            if unapplied is None
            else known_prices
        ),
        checks,
        profile,
    )
    valid_checks = (
        select_valid_prices(filter_accepted(checks))
        .distinct()
        .selectExpr("*", "string(NULL) AS reject_reason")
    )
    classified_checks = with_outcome(
        with_stored_row(valid_checks, stored_prices, profile.busy_urls)
    )
    price_changes = checkpoint(
        compare_checks(
            classified_checks,
            timeline=build_price_sequence_spec(checks, profile.seq_limits),
        )
    )
    new_prices = price_changes.select(column_names("prices"))
    if unapplied is None or len(store.folders("latest_prices")) >= _MAX_FOLDERS:
        update = Replace(
            _get_bucketed_latest_prices(
                known_prices[new_prices.columns].union(new_prices)
            ).orderBy("bucket")
        )
    else:
        upsert_rows = _get_bucketed_latest_prices(
            union_sources(new_prices, *merged_updates)
        )
        update = Upsert(upsert_rows.sortWithinPartitions("bucket"), ["bucket", "url"])
    return {
        "price_changes": Append(price_changes),
        "prices": Append(new_prices),
        "latest_prices": update,
    }


def _get_bucketed_latest_prices(prices: DataFrame) -> DataFrame:
    return latest_prices(prices).selectExpr(*_COLUMNS)


def _read_unapplied_prices(store: Store) -> list[DataFrame] | None:
    """Read the history folders newer than ``latest_prices``, tagging each with its ``version``.

    Return None if a full rebuild is needed, for example because rows may have been deleted.
    """
    folders = store.folders("prices")
    applied_version = max(map(version_of, store.folders("latest_prices")), default=0)
    new_folders = [folder for folder in folders if version_of(folder) > applied_version]
    keys = store.keys("prices")
    if new_folders == folders or (new_folders and keys not in ((), ROW_KEY)):
        return None
    reader = store.spark.read.schema(f"{SCHEMAS['prices']}, _withdrawn BOOLEAN")
    unapplied = [
        reader.parquet(folder).withColumn("version", lit(version_of(folder)))
        for folder in new_folders
    ]
    return (
        None
        if unapplied
        and keys
        and not union_sources(*unapplied).filter("_withdrawn").isEmpty()
        else unapplied
    )


def _merge_unapplied_prices(
    latest_prices: DataFrame, unapplied: DataFrame
) -> DataFrame:
    """Recompute the latest price for each URL in ``unapplied``, whose rows may be older than the stored ones."""
    affected_rows = skew_join(
        apply_runtime_filter(latest_prices, unapplied, "url"),
        unapplied.select("url").distinct(),
        ["url"],
        "left_semi",
    )
    merged = first_per_key(
        union_sources(affected_rows, unapplied),
        ["url"],
        [desc("date"), desc("seq"), desc("version")],
    )
    return scratch_table(merged.selectExpr(*_COLUMNS))
