"""Test that reading CSV files across many input splits matches Python's csv module. All files are synthetic."""

import csv
import random
from io import StringIO
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from gleanery.functions.csv_text import csv_fields
from gleanery.plans.campaign.cleaning import clean_campaign_files, clean_delivery_folder
from gleanery.sources.store import Store
from gleanery.sources.text_files import assemble_csv_records, read_csv, read_text
from tests.samples import CSV_HEADER, make_csv_line
from tests.support import assert_same_rows, collect_sorted_rows, settings

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 2000,
    "spark.sql.files.openCostInBytes": 1,
}


def test_large_multiline_csv_is_read_across_many_partitions(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "Zürich 🏠",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\n\n",
        " ",
        '",\n"',
    ]
    rows = [
        (
            row_id,
            *("x" + "".join(rng.choices(fragments, k=rng.randrange(6))) for _ in "ab"),
        )
        for row_id in range(900)
    ]
    rows[400] = (400, "a field that spans several splits\n" * 200, "x")
    with open(tmp_path / "large.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("id", "note", "other.note"), *rows])
    with settings(SMALL_SPLITS_CONF):
        assert read_text(spark.read, str(tmp_path)).rdd.getNumPartitions() > 10
        df = read_csv(spark, str(tmp_path), multi_line=True)
    assert df.dtypes == [("id", "bigint"), ("note", "string"), ("other.note", "string")]
    assert_same_rows(df, rows)


def test_records_and_line_numbers_match_csv_reader_with_stray_quotes_and_mixed_line_endings(
    spark, tmp_path
):
    rng, expected = random.Random(2), []
    for name, length in {
        "long.csv": 12_000,
        "short.csv": 40,
        "medium.csv": 3000,
    }.items():
        # The final quote either closes an open field or is a literal, so the file never ends inside a quoted field.
        text = (
            "".join(
                rng.choices(["a", "a", ",", ",", '"', "\n", "\r\n", "\r"], k=length)
            )
            + '\nend"'
        )
        (tmp_path / name).write_bytes(text.encode())
        reader = csv.reader(StringIO(text, newline=""))
        line_no = 1
        record_no = 0
        for fields in reader:
            expected.append(
                (name, line_no, record_no if fields else None, fields or [""])
            )
            line_no = reader.line_num + 1
            record_no = record_no + bool(fields)
    with settings(SMALL_SPLITS_CONF):
        records = assemble_csv_records(read_text(spark.read, str(tmp_path)))
    actual = records.withColumn("record", csv_fields(records["record"])).collect()
    assert_same_rows([(Path(path).name, *rest) for path, *rest in actual], expected)


def test_unclosed_quote_is_reported_without_concatenating_following_lines(
    spark, tmp_path
):
    (tmp_path / "open.csv").write_text(
        'id,note\n1,"two\nlines"\n2,"open\n' + "3,more\n" * 1000
    )
    with settings(SMALL_SPLITS_CONF):
        records = assemble_csv_records(read_text(spark.read, str(tmp_path))).drop(
            "file_path"
        )
    assert collect_sorted_rows(records) == [
        (1, 0, "id,note"),
        (2, 1, '1,"two\nlines"'),
        (4, 2, '2,"open'),
    ]
    with pytest.raises(
        SparkRuntimeException, match="unclosed quote in line 4 of .*open.csv"
    ):
        read_csv(spark, str(tmp_path), {"id": "BIGINT"}, multi_line=True).collect()


def test_files_with_different_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path), multi_line=True)


def test_folder_cleaning_preserves_line_breaks_and_rerun_overwrites_output(
    spark, tmp_path, target
):
    files = {
        "good.csv": [
            make_csv_line(job='" head,\r\n""cook"".\n"'),
            "",
            make_csv_line(client_id=8),
        ],
        "faulty.csv": [make_csv_line(job='"a\nb"'), make_csv_line(mortgage="Yes")],
        "open.csv": [make_csv_line(job='"never closed')],
    }
    (input_dir := tmp_path / "inbox").mkdir()
    for name, lines in files.items():
        (input_dir / name).write_bytes("\r\n".join([CSV_HEADER, *lines]).encode())
    records = clean_delivery_folder(spark, str(input_dir), target)
    columns = (
        "substring_index(delivery_id, '/', -1)",
        "record_no",
        "job",
        "failed_check",
        "delivery_passes",
    )
    assert collect_sorted_rows(records.selectExpr(*columns)) == [
        ("faulty.csv", 1, "a\nb", None, False),
        ("faulty.csv", 2, "admin_", "mortgage", False),
        ("good.csv", 1, ' head,\r\n"cook"_\n', None, True),
        ("good.csv", 2, "admin_", None, True),
    ]
    store = Store(spark, target)
    assert collect_sorted_rows(store.read("client").select("client_id", "job")) == [
        (7, ' head,\r\n"cook"_\n'),
        (8, "admin_"),
    ]
    reasons = store.read("refused_deliveries").select("status", "reason")
    assert collect_sorted_rows(reasons) == [
        ("refused", "bad mortgage in line 4"),
        ("unreadable", "unclosed quote in line 2"),
    ]
    clean_campaign_files(spark, str(input_dir), target, files="faulty.csv")
    assert Store(spark, target).read("client").isEmpty()
