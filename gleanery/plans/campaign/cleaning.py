"""Clean and validate campaign records, and split them into the client, campaign and economics tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from gleanery.functions.parsing import assemble_date, map_boolean, month_number
from gleanery.functions.text import dots_to_underscores, sentinel_to_null
from gleanery.operators.checks import count_violations, first_violation
from gleanery.operators.keyed import skew_join
from gleanery.operators.tables import split_tables
from gleanery.plans.campaign.files import (
    FIRST_PARSE_ERROR_SQL,
    RECORD_KEY,
    parse_lines,
    read_delivery_files,
    read_lines,
)
from gleanery.sources.folders import checkpoint, scratch_table
from gleanery.sources.store import Replace, Store
from gleanery.sources.tables import read_table

# Records include the month and day of the last contact, but not the year.
CAMPAIGN_YEAR = 2022

# The three published tables and their columns.
TABLE_COLUMNS = {
    "client": (
        "client_id",
        "age",
        "job",
        "marital",
        "education",
        "credit_default",
        "mortgage",
    ),
    "campaign": (
        "client_id",
        "number_contacts",
        "contact_duration",
        "previous_campaign_contacts",
        "previous_outcome",
        "campaign_outcome",
        "last_contact_date",
    ),
    "economics": ("client_id", "cons_price_idx", "euribor_three_months"),
}
CLEAN_COLUMNS = (
    *RECORD_KEY,
    *dict.fromkeys(name for columns in TABLE_COLUMNS.values() for name in columns),
)

# Allowed values of each flag column, mapped to booleans.
FLAG_MAPPINGS = {
    "credit_default": {"yes": True, "no": False, "unknown": False},
    "mortgage": {"yes": True, "no": False, "unknown": False},
    "previous_outcome": {"success": True, "failure": False, "nonexistent": False},
    "campaign_outcome": {"yes": True, "no": False},
}

# Conditions that make a cleaned record invalid, in the order in which failures are reported.
FAILURE_CONDITIONS = {
    "education": "contains(education, 'unknown')",
    **{flag: f"{flag} IS NULL" for flag in FLAG_MAPPINGS},
    "last_contact_date": "last_contact_date IS NULL AND month IS NOT NULL AND day IS NOT NULL",
}


def parse_contact_date(month: Column, day: Column, year: int = CAMPAIGN_YEAR) -> Column:
    """Return the last contact date, or null if the month and day do not form a valid date."""
    return assemble_date(lit(year), month_number(month), day)


def clean_records(raw: DataFrame, year: int = CAMPAIGN_YEAR) -> DataFrame:
    """Normalize categories, convert flags to booleans, and add ``last_contact_date`` and the first ``failed_check``."""
    cleaned_columns = {
        "job": dots_to_underscores(raw["job"]),
        "education": sentinel_to_null(dots_to_underscores(raw["education"]), "unknown"),
        **{
            flag: map_boolean(raw[flag], mapping)
            for flag, mapping in FLAG_MAPPINGS.items()
        },
        "last_contact_date": parse_contact_date(raw["month"], raw["day"], year),
    }
    return raw.withColumns(cleaned_columns).withColumn(
        "failed_check", first_violation(FAILURE_CONDITIONS)
    )


def read_clean_records(
    spark: SparkSession, data_dir: str, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Read ``campaign_raw`` and apply `clean_records`. Invalid records are included."""
    return clean_records(read_table(spark, data_dir, "campaign_raw"), year)


def clean_campaign(raw: DataFrame, year: int = CAMPAIGN_YEAR) -> dict[str, DataFrame]:
    """Clean the records and split them into the three tables. Raises `ValueError` if any record is invalid."""
    records = checkpoint(clean_records(raw, year))
    counts = records.selectExpr(
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in FAILURE_CONDITIONS.items()
        )
    ).first()
    if failures := {name: count for name, count in counts.asDict().items() if count}:
        raise ValueError(f"campaign records fail their checks: {failures}")
    return split_tables(records, TABLE_COLUMNS)


def validate_deliveries(
    lines: DataFrame, year: int = CAMPAIGN_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Validate each delivery as a whole. Returns all cleaned records with their ``fault``, and a per-delivery report.

    The report's ``status`` is ``unreadable``, ``refused`` or ``loaded``, with a ``reason`` for the first two.
    ``stopped_by`` is ``unreadable`` or the first check in `FAILURE_CONDITIONS` that any record fails, and
    ``first_line_no`` is the first line that fails that check.
    All checks run eagerly, so they finish before any part of an invalid delivery can be published.
    """
    cleaned = clean_records(parse_lines(lines), year).selectExpr(
        "*", "IF(is_record, failed_check, NULL) AS fault"
    )
    passthrough_columns = lines.drop(*RECORD_KEY, "csv_line").columns
    validated = checkpoint(
        cleaned.select(
            *CLEAN_COLUMNS, *passthrough_columns, "is_record", "flaw", "fault"
        )
    )
    check_order_sql = f"array_position(array{tuple(FAILURE_CONDITIONS)}, fault)"
    delivery_stats = validated.groupBy("delivery_id").agg(
        expr(f"{FIRST_PARSE_ERROR_SQL} AS flaw"),
        expr("min(struct(line_no, fault)) FILTER (WHERE fault IS NOT NULL) AS failure"),
        expr(
            f"min(struct({check_order_sql}, line_no, fault)) FILTER (WHERE fault IS NOT NULL) AS stop"
        ),
        expr("count_if(is_record) AS n_records"),
        expr("count(fault) AS n_faulty"),
    )
    report = scratch_table(
        delivery_stats.selectExpr(
            "delivery_id",
            "CASE WHEN flaw IS NOT NULL THEN 'unreadable' WHEN n_faulty > 0 THEN 'refused' ELSE 'loaded' END AS status",
            "n_records",
            "IF(flaw IS NULL, n_faulty, NULL) AS n_faulty",
            "IF(flaw IS NULL AND n_faulty = 0, n_records, 0) AS n_written",
            "coalesce(flaw, concat('bad ', failure.fault, ' in line ', failure.line_no)) AS reason",
            "IF(flaw IS NULL, stop.fault, 'unreadable') AS stopped_by",
            "IF(flaw IS NULL, stop.line_no, NULL) AS first_line_no",
        )
    )
    return validated.filter("is_record"), report


def validate_and_filter_deliveries(
    lines: DataFrame, year: int = CAMPAIGN_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Run `validate_deliveries` and return only the records of valid deliveries, along with the full report."""
    records, report = validate_deliveries(lines, year)
    return _filter_valid_deliveries(records, report), report


def _filter_valid_deliveries(records: DataFrame, report: DataFrame) -> DataFrame:
    return skew_join(
        records, report.filter("status = 'loaded'"), ["delivery_id"], "left_semi"
    ).select(*CLEAN_COLUMNS)


def _publish(records: DataFrame, report: DataFrame, target: str | None) -> None:
    tables = split_tables(records, TABLE_COLUMNS)
    tables["refused_deliveries"] = report.filter("status != 'loaded'").select(
        "delivery_id", "status", "reason"
    )
    Store(records.sparkSession, target).commit(
        {name: Replace(df, "csv") for name, df in tables.items()}
    )


def require_valid_deliveries(report: DataFrame) -> None:
    """Raise `ValueError` for the first failed delivery in a validation report, or if the report is empty."""
    delivery = report.orderBy(isnull("stopped_by"), "delivery_id").first()
    if delivery is None:
        raise ValueError("there is no delivery")
    if delivery.stopped_by == "unreadable":
        raise ValueError(
            f"delivery {delivery.delivery_id} is unreadable: {delivery.reason}"
        )
    if delivery.stopped_by:
        raise ValueError(
            f"delivery {delivery.delivery_id} fails check {delivery.stopped_by} in line {delivery.first_line_no}"
        )


def clean_deliveries(
    lines: DataFrame,
    target: str | None = None,
    year: int = CAMPAIGN_YEAR,
    on_failure: str = "skip",
) -> DataFrame:
    """Overwrite the three CSV tables in ``target`` with the valid deliveries and return their records.

    Invalid deliveries are listed in ``refused_deliveries``. With ``on_failure="abort"``, any invalid delivery
    raises `ValueError` instead, and the target is left unchanged.
    """
    if on_failure not in ("skip", "abort"):
        raise ValueError(f"on_failure is skip or abort, not {on_failure!r}")
    records, report = validate_and_filter_deliveries(lines, year)
    if on_failure == "abort":
        require_valid_deliveries(report)
    _publish(records, report, target)
    return records


def clean_delivery_folder(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Clean and publish a folder's CSV files as `clean_deliveries` does. Quoted fields may contain line breaks.

    Returns every record of every readable file, including rejected files, with its file path as ``delivery_id``,
    its 1-based ``record_no``, its first ``failed_check``, and ``delivery_passes`` (whether the file was published).
    """
    records, report = validate_deliveries(read_delivery_files(spark, folder), year)
    _publish(_filter_valid_deliveries(records, report), report, target)
    readable_records = skew_join(
        records, report.filter("status != 'unreadable'"), ["delivery_id"], "inner"
    )
    value_columns = (name for name in CLEAN_COLUMNS if name not in RECORD_KEY)
    validation_columns = (
        "fault AS failed_check",
        "status = 'loaded' AS delivery_passes",
    )
    return readable_records.selectExpr(
        "delivery_id", "record_no", *value_columns, *validation_columns
    )


def clean_campaign_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = CAMPAIGN_YEAR,
    files: str | None = None,
    on_failure: str = "skip",
) -> DataFrame:
    """Load delivered files into validated CSV tables. A single invalid record rejects its whole file.

    ``files`` is a glob of CSV files in the data directory, such as ``*.csv``, to read instead of ``campaign_lines``;
    their quoted fields may contain line breaks.
    With ``on_failure`` set to ``abort``, an invalid file fails the job and the previous output is preserved.
    """
    lines = (
        read_delivery_files(spark, f"{data_dir}/{files}")
        if files
        else read_lines(spark, data_dir)
    )
    return clean_deliveries(lines, target, year, on_failure)


def clean_campaign_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Clean records individually, writing valid ones to the three tables and raw invalid ones to ``faulty_records``."""
    raw = read_table(spark, data_dir, "campaign_raw").selectExpr(
        "*", "struct(*) AS raw"
    )
    cleaned = clean_records(raw, year)
    validated = checkpoint(
        cleaned.selectExpr(
            *CLEAN_COLUMNS, "failed_check", "IF(failed_check IS NULL, NULL, raw) AS raw"
        )
    )
    tables = split_tables(validated.filter("failed_check IS NULL"), TABLE_COLUMNS)
    tables["faulty_records"] = validated.filter("failed_check IS NOT NULL").select(
        "raw.*", "failed_check"
    )
    Store(spark, target).commit({name: Replace(df) for name, df in tables.items()})
    return validated.drop("raw")


def campaign_check_report(
    spark: SparkSession, data_dir: str, year: int = CAMPAIGN_YEAR
) -> DataFrame:
    """Count the violations of each check per delivery, so that the sender knows what to fix."""
    counts = count_violations(
        read_clean_records(spark, data_dir, year),
        FAILURE_CONDITIONS,
        ["delivery_id"],
        "line_no",
    )
    return counts.selectExpr(
        "delivery_id",
        "check_name",
        "n_rows",
        "n_violations",
        "first_position AS first_line_no",
        "passes AS delivery_passes",
    )
