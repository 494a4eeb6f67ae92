"""Schemas and readers for the input tables, each stored as ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.store import Store

SCHEMAS = {
    "portals": "portal STRING, allowed_domain STRING, url_template STRING",
    "search_regions": "portal STRING, slug STRING, canton STRING",
    "crawl_requests": """
        request_id BIGINT, run_id BIGINT, request_url STRING, portal STRING, kind STRING, start_url STRING,
        page_template STRING, canton STRING, issued_at TIMESTAMP_NTZ""",
    "fetched_pages": """
        seq BIGINT, run_id BIGINT, request_url STRING, url STRING, portal STRING, kind STRING, start_url STRING,
        page_template STRING, canton STRING, fetched_at TIMESTAMP_NTZ, html STRING""",
    "raw_listings": """
        seq BIGINT, address STRING, zip_code STRING, city STRING, canton STRING, rooms STRING, area_m2 STRING,
        price_chf STRING, date_scraped DATE, date_available STRING, date_last_seen DATE, floor STRING,
        utilities_chf STRING, url STRING""",
    "raw_prices": "seq BIGINT, url STRING, date DATE, price_chf STRING",
    "listings": """
        seq BIGINT, address STRING, zip STRING, city STRING, canton STRING, price_chf BIGINT, rooms STRING,
        area_m2 BIGINT, floor STRING, utilities_chf BIGINT, date_available DATE, date_scraped DATE,
        date_last_seen DATE, url STRING""",
    "prices": "seq BIGINT, url STRING, date DATE, price_chf BIGINT",
    "campaign_lines": "delivery_id BIGINT, line_no BIGINT, csv_line STRING",
    "campaign_raw": """
        delivery_id BIGINT, line_no BIGINT, client_id BIGINT, age BIGINT, job STRING, marital STRING,
        education STRING, credit_default STRING, mortgage STRING, month STRING, day BIGINT,
        contact_duration BIGINT, number_contacts BIGINT, previous_campaign_contacts BIGINT,
        previous_outcome STRING, cons_price_idx DOUBLE, euribor_three_months DOUBLE, campaign_outcome STRING""",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def get_column_types(table: str) -> dict[str, str]:
    """Return a mapping of a table's column names to SQL types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return list(get_column_types(table))


def get_table_path(data_dir: str, table: str) -> str:
    """Return a table's path in the data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data directory. It may be a single file or a folder of files, partitioned or not.

    If jobs have committed to the table using the data directory as their target, read the latest committed version.
    """
    if table in (store := Store(spark, data_dir)):
        return store.read(table).select(column_names(table))
    return read_source_table(spark, data_dir, table)


def read_source_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table's source files from the data directory, ignoring any changes committed by jobs."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched pages for a job that parses their HTML."""
    return spread(read_table(spark, data_dir, "fetched_pages"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan evenly before expensive per-row work if it has no more partitions than there are cores.

    The largest partition would dominate such a scan's runtime. With more partitions, task scheduling balances
    the load, so no shuffle is needed.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )
