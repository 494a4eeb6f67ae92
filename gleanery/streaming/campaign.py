"""Ingest campaign files as they arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.keyed import skew_join
from gleanery.operators.tables import split_tables
from gleanery.plans.campaign.cleaning import (
    CAMPAIGN_YEAR,
    TABLE_COLUMNS,
    validate_and_filter_deliveries,
)
from gleanery.plans.campaign.files import to_delivery_lines
from gleanery.sources.store import Append, Change, Store
from gleanery.sources.text_files import read_text
from gleanery.streaming.backfill import BATCH_BYTES, backfill
from gleanery.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    commit_batches,
    create_file_stream_reader,
)

_LEDGER_SCHEMA = "delivery_id BIGINT, status STRING, n_records BIGINT, n_faulty BIGINT, n_written BIGINT, reason STRING"


def start_deliveries(
    lines: DataFrame,
    target: str,
    year: int = CAMPAIGN_YEAR,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append valid deliveries to ``client``, ``campaign`` and ``economics``, and log all in ``delivery_ledger``.

    Each delivery must arrive within a single micro-batch. Deliveries already in the ledger are skipped.
    """
    return commit_batches(
        lines, target, "deliveries", partial(_load, year=year), trigger
    )


def start_delivery_folder(
    spark: SparkSession,
    input_dir: str,
    target: str,
    year: int = CAMPAIGN_YEAR,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Like `start_deliveries`, but for CSV files moved into ``input_dir``. The ledger identifies them by path."""

    def build_changes(batch: DataFrame, store: Store) -> dict[str, Change]:
        return _load(to_delivery_lines(batch), store, year)

    text = read_text(create_file_stream_reader(spark), input_dir)
    return commit_batches(text, target, "delivery_folder", build_changes, trigger)


def _load(lines: DataFrame, store: Store, year: int) -> dict[str, Change]:
    if "delivery_ledger" in store:
        lines = skew_join(
            lines, store.read("delivery_ledger"), ["delivery_id"], "left_anti"
        )
    records, ledger = validate_and_filter_deliveries(lines, year)
    tables = {
        **split_tables(records, TABLE_COLUMNS),
        "delivery_ledger": ledger.drop("stopped_by", "first_line_no"),
    }
    return {name: Append(df) for name, df in tables.items()}


def stream_campaign_deliveries(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed: str = "slices",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream the delivered files, load each valid one exactly once, and return the full delivery ledger.

    Use the ``in_place`` feed only if no delivery spans multiple files of the source table.
    """
    store = backfill(
        spark,
        data_dir,
        ["campaign_lines"],
        "deliveries",
        start_deliveries,
        target,
        feed,
        batch_bytes,
    )
    return store.read("delivery_ledger", or_empty=_LEDGER_SCHEMA).drop("reason")
