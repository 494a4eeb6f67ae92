"""Maintain a master table of each client's latest attributes, merged from deliveries that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gleanery.operators.keyed import skew_join
from gleanery.plans.campaign.cleaning import CAMPAIGN_YEAR, TABLE_COLUMNS, clean_records
from gleanery.sources.folders import checkpoint
from gleanery.sources.store import Append, Store, Upsert
from gleanery.sources.tables import read_table

_CLIENT_ATTRIBUTES = [name for name in TABLE_COLUMNS["client"] if name != "client_id"]


def merge_deliveries(
    raw: DataFrame, target: str | None = None, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Upsert the valid records of complete deliveries into ``client_master`` and return that table.

    The same commit records the deliveries in ``merged_deliveries``. Deliveries already listed there are skipped.
    """
    store = Store(raw.sparkSession, target)
    unprocessed = skew_join(
        raw,
        store.read("merged_deliveries", or_empty="delivery_id BIGINT"),
        ["delivery_id"],
        "left_anti",
    )
    valid_records = clean_records(unprocessed, year).filter(
        "failed_check IS NULL AND client_id IS NOT NULL"
    )
    clients = _aggregate_by_client(
        valid_records.selectExpr(
            "client_id",
            *_CLIENT_ATTRIBUTES,
            "delivery_id AS first_delivery_id",
            "delivery_id AS last_delivery_id",
            "1L AS n_records",
            "line_no",
        )
    )
    if "client_master" in store:
        clients = checkpoint(clients)
        existing_clients = store.read("client_master").join(
            clients, "client_id", "left_semi"
        )
        clients = _aggregate_by_client(
            clients.unionByName(existing_clients).selectExpr("*", "0 AS line_no")
        )
    delivery_ids = unprocessed.select("delivery_id").distinct()
    store.commit(
        {
            "client_master": Upsert(clients, ["client_id"]),
            "merged_deliveries": Append(delivery_ids),
        }
    )
    return store.read("client_master")


def _aggregate_by_client(records: DataFrame) -> DataFrame:
    aggregated = records.groupBy("client_id").agg(
        expr(
            f"max_by(struct({', '.join(_CLIENT_ATTRIBUTES)}), struct(last_delivery_id, line_no)) AS details"
        ),
        expr("min(first_delivery_id) AS first_delivery_id"),
        expr("max(last_delivery_id) AS last_delivery_id"),
        expr("sum(n_records) AS n_records"),
    )
    return aggregated.select(
        "client_id", "details.*", "first_delivery_id", "last_delivery_id", "n_records"
    )


def upsert_client_master(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Upsert clients from the deliveries that have not yet been merged into ``target``."""
    return merge_deliveries(read_table(spark, data_dir, "campaign_raw"), target, year)
