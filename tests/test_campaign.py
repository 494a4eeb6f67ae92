import csv
from datetime import date
from pathlib import Path

import pytest

from gleanery.plans.campaign.cleaning import (
    TABLE_COLUMNS,
    clean_campaign,
    clean_campaign_files,
    clean_campaign_rows,
    clean_deliveries,
)
from gleanery.plans.campaign.clients import merge_deliveries
from gleanery.plans.campaign.files import read_campaign_csv
from gleanery.plans.campaign.publishing import publish_deliveries, publish_delivery
from gleanery.sources.store import Store
from gleanery.sources.text_files import read_csv
from gleanery.sql import load_query
from tests.samples import (
    CSV_HEADER,
    generate_edge_case_tables,
    make_csv_line,
    make_delivery,
    make_record,
)
from tests.support import (
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    write_tables,
)


def read_output_csv(store: Store, table: str) -> list[dict]:
    (table_dir,) = store.folders(table)
    return [
        row
        for file in Path(table_dir).glob("*.csv")
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]


def test_cleaning_writes_three_csv_tables_and_rejects_invalid_files(
    spark, tmp_path, target
):
    files = {
        "good.csv": [
            CSV_HEADER,
            make_csv_line(
                job='" cook, ""head."" "', month="feb", day=29, education="unknown"
            ),
        ],
        "refused.csv": [CSV_HEADER, make_csv_line(), make_csv_line(mortgage="Yes")],
        "unreadable.csv": ["client_id", "1"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8-sig")
    clean_deliveries(
        create_df(
            make_delivery(9, CSV_HEADER, make_csv_line(client_id=99)), "campaign_lines"
        ),
        target,
    )
    clean_campaign_files(spark, str(tmp_path), target, year=2024, files="*.csv")
    store = Store(spark, target)
    expected = {
        "client": ["7", "40", ' cook, "head_" ', "single", "", "false", "true"],
        "campaign": ["7", "2", "200", "0", "false", "false", "2024-02-29"],
        "economics": ["7", "93.9", "4.8"],
    }
    for table, values in expected.items():
        assert [list(row.items()) for row in read_output_csv(store, table)] == [
            list(zip(TABLE_COLUMNS[table], values))
        ]
    rejected, unreadable = (
        (Path(path).name, *rest)
        for path, *rest in collect_sorted_rows(store.read("refused_deliveries"))
    )
    assert rejected == ("refused.csv", "refused", "bad mortgage in line 3")
    assert unreadable[:2] == ("unreadable.csv", "unreadable") and unreadable[
        2
    ].startswith("no column age, job")


def test_cleaning_file_with_inferred_schema_is_all_or_nothing(spark, tmp_path):
    (tmp_path / "good.csv").write_text(
        "\n".join([CSV_HEADER, make_csv_line(), make_csv_line()])
    )
    (tmp_path / "bad.csv").write_text(
        "\n".join(
            [
                CSV_HEADER,
                make_csv_line(),
                make_csv_line(mortgage="", month="feb", day=29),
            ]
        )
    )
    tables = clean_campaign(read_csv(spark, str(tmp_path / "good.csv")))
    assert (
        collect_sorted_rows(tables["client"])
        == [(7, 40, "admin_", "single", "basic_4y", False, True)] * 2
    )
    with pytest.raises(ValueError, match="'mortgage': 1, 'last_contact_date': 1"):
        clean_campaign(read_csv(spark, str(tmp_path / "bad.csv")))


def test_each_unreadable_delivery_is_reported_with_its_reason(spark, tmp_path, target):
    read_campaign_csv(
        spark,
        write_tables(
            tmp_path, campaign_lines=generate_edge_case_tables()["campaign_lines"]
        ),
        target,
    )
    assert dict(Store(spark, target).read("unreadable_deliveries").collect()) == {
        11: "unclosed quote in line 3",
        12: "too many fields in line 3",
        13: "no column mortgage",
        15: "no header",
        17: "no header",
    }


def test_invalid_records_are_quarantined_unchanged(spark, tmp_path, target):
    records = [make_record(1, 2), make_record(1, 3, education="unknown.x", month="May")]
    clean_campaign_rows(spark, write_tables(tmp_path, campaign_raw=records), target)
    store = Store(spark, target)
    assert collect_sorted_rows(store.read("faulty_records")) == [
        (*records[1].values(), "education")
    ]
    assert collect_sorted_rows(store.read("campaign")) == [
        (7, 2, 200, 0, False, False, date(2022, 5, 13))
    ]
    assert store.read("client").count() == store.read("economics").count() == 1


def test_delivery_merge_is_order_independent_and_idempotent(tmp_path, target):
    records = generate_edge_case_tables()["campaign_raw"]
    for delivery_ids in ((3, 5), (0, 6, 3), (4, 1, 2, 0)):
        merged = merge_deliveries(
            create_df(
                [row for row in records if row["delivery_id"] in delivery_ids],
                "campaign_raw",
            ),
            target,
        )
    assert_matches_sql(
        merged,
        write_tables(tmp_path, campaign_raw=records),
        load_query("upsert_client_master"),
    )


def test_only_latest_valid_delivery_is_published_and_failed_runs_preserve_it(
    spark, tmp_path, target
):
    invalid_delivery = make_delivery(
        4,
        CSV_HEADER,
        make_csv_line(mortgage="Yes"),
        make_csv_line(education="unknown.x"),
    )
    lines = [
        *make_delivery(1, "client_id", "1"),
        *make_delivery(2, CSV_HEADER, make_csv_line(client_id=2)),
        *make_delivery(
            3, CSV_HEADER, make_csv_line(client_id=3), make_csv_line(client_id=3)
        ),
        *invalid_delivery,
    ]
    assert collect_sorted_rows(
        publish_deliveries(create_df(lines, "campaign_lines"), target)
    ) == [
        (1, "unreadable", None, None, None),
        (2, None, None, 2, 1),
        (3, None, None, 3, 2),
        (4, "education", 3, 3, 2),
    ]
    publish_deliveries(create_df(invalid_delivery, "campaign_lines"), target)
    with pytest.raises(ValueError, match="delivery 4 fails check education in line 3"):
        publish_delivery(create_df(invalid_delivery, "campaign_lines"), target)
    with pytest.raises(ValueError, match="delivery 1 is unreadable: no column age"):
        clean_campaign_files(
            spark,
            write_tables(tmp_path, campaign_lines=lines),
            target,
            on_failure="abort",
        )
    assert [
        row["client_id"] for row in read_output_csv(Store(spark, target), "economics")
    ] == ["3", "3"]
    store = publish_delivery(
        create_df(
            make_delivery(5, CSV_HEADER, make_csv_line(client_id=5)), "campaign_lines"
        ),
        target,
    )
    assert (
        store.version,
        [row["client_id"] for row in read_output_csv(store, "client")],
    ) == (2, ["5"])
