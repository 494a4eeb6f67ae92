from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gleanery.__main__ import main
from gleanery.sources.folders import generate_temp_path, get_shared_folder
from gleanery.sources.store import Append, Replace, Store, Upsert
from gleanery.sources.text_files import assemble_csv_records, read_csv, read_text
from tests.samples import make_ad_url, make_date, make_listing
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    settings,
    write_tables,
)


def create_key_value_df(*rows):
    return create_df(rows, "key STRING, value INT")


@pytest.mark.parametrize("max_folders", [2, 32])
def test_appends_and_upserts_include_initial_rows_once(spark, target, max_folders):
    initial_tables = dict.fromkeys(
        ["log", "state"], create_key_value_df(("a", 0), ("a", 1), ("z", 0), ("z", 0))
    )
    for rows in ([("a", 2), ("b", 2)], [], [("b", 3), ("b", 4)]):
        store = Store(spark, target, initial_tables, max_folders)
        store.commit(
            {
                "log": Append(create_key_value_df(*rows)),
                "state": Upsert(create_key_value_df(*rows), ["key"]),
            },
            {"last": len(rows)},
        )
    store = Store(spark, target)
    assert (store.version, store.progress) == (3, {"last": 2})
    assert store.read("log").count() == 8
    assert collect_sorted_rows(store.read("state")) == [
        ("a", 2),
        ("b", 3),
        ("b", 4),
        ("z", 0),
        ("z", 0),
    ]
    assert len(store.folders("log")) <= max_folders


def test_compacting_appends_does_not_rewrite_base_folder(spark, target):
    store = Store(spark, target, max_folders=4).commit(
        {"log": Replace(create_key_value_df(("old", -1)))}
    )
    base_folder = store.folders("log")[0]
    folder_history = []
    for i in range(9):
        folder_history.append(
            store.commit({"log": Append(create_key_value_df(("new", i)))}).folders(
                "log"
            )
        )
    assert all(
        folders[0] == base_folder and len(folders) <= 4 for folders in folder_history
    )
    assert len({folders[1] for folders in folder_history}) == 2
    assert_same_rows(store.read("log"), [("old", -1), *(("new", i) for i in range(9))])


def test_initial_rows_are_added_to_table_created_without_them(spark, target):
    Store(spark, target).commit({"log": Append(create_key_value_df(("new", 1)))})
    Store(spark, target, {"log": create_key_value_df(("old", 0))}).commit(
        {"log": Append(create_key_value_df(("newer", 2)))}
    )
    assert collect_sorted_rows(Store(spark, target).read("log")) == [
        ("new", 1),
        ("newer", 2),
        ("old", 0),
    ]


def test_alternating_appends_and_upserts_do_not_rewrite_data(spark, target):
    store = Store(spark, target)
    for i in range(2):
        store.commit({"table": Upsert(create_key_value_df(("a", i)), ["key"])})
        store.commit({"table": Append(create_key_value_df((f"new {i}", 0)))})
    assert collect_sorted_rows(store.read("table")) == [
        ("a", 1),
        ("new 0", 0),
        ("new 1", 0),
    ]
    assert not store.unused_folders()


def test_failed_commit_leaves_all_tables_unchanged(spark, target):
    store = Store(spark, target).commit(
        {
            "one": Replace(create_key_value_df(("a", 1))),
            "two": Replace(create_key_value_df(("a", 1))),
        }
    )
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('lost')) AS key", "1 AS value"
    )
    with pytest.raises(PySparkException):
        store.commit(
            {"one": Replace(create_key_value_df(("b", 2))), "two": Append(failing_df)}
        )
    store = Store(spark, target)
    assert (
        collect_sorted_rows(store.read("one"))
        == collect_sorted_rows(store.read("two"))
        == [("a", 1)]
    )
    assert store.unused_folders() and not set(store.unused_folders()) & set(
        store.folders("one")
    )


def test_stale_writer_cannot_commit(spark, target):
    writer = Store(spark, target)
    stale_writer = Store(spark, target)
    snapshot_df = writer.commit({"table": Replace(create_key_value_df(("a", 1)))}).read(
        "table"
    )
    with pytest.raises(FileExistsError):
        stale_writer.commit({"table": Replace(create_key_value_df(("b", 2)))})
    writer.commit({"table": Replace(create_key_value_df(("c", 3)))})
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_reading_missing_table_raises_unless_schema_is_given(spark, target):
    with pytest.raises(KeyError):
        Store(spark, target).read("absent")
    assert Store(spark, target).read("absent", or_empty="a INT, b DATE").dtypes == [
        ("a", "int"),
        ("b", "date"),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip(spark, target, file_format):
    texts = [
        ' a, "b" ',
        "\\",
        '\\"',
        "two\nlines",
        "cr\r",
        "crlf\r\n.",
        "",
        None,
        "#x",
        "Zürich 🏠",
        "NA",
        "\t",
    ]
    rows = [
        (text, i / 7, date(1 + i, 2, 3), i % 2 == 0) for i, text in enumerate(texts)
    ] + [(None,) * 4]
    df = create_df(rows, "text STRING, number DOUBLE, day DATE, flag BOOLEAN")
    assert_same_rows(
        Store(spark, target).commit({"table": Replace(df, file_format)}).read("table"),
        rows,
    )


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in generate_temp_path(spark, "test")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('note,age,id\n"x, ""y""",NA,1\nz,40,2\n')
    typed_df = read_csv(
        spark, str(tmp_path), {"id": "BIGINT", "age": "BIGINT", "note": "STRING"}
    )
    assert collect_sorted_rows(typed_df) == [(1, None, 'x, "y"'), (2, 40, "z")]


def test_schema_inference_reads_all_missing_value_markers_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,age,price.idx,job,note\n1,NA,n/a,NULL,NA\n2,40,93.5,cook,\n3,null,4,7,nan\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert collect_sorted_rows(df) == [
        (1, None, None, None, None),
        (2, 40, 93.5, "cook", None),
        (3, None, 4.0, "7", None),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.txt": [f"line {i}" if i % 9 else "" for i in range(800)],
        "short.txt": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 1,
        }
    ):
        numbered_df = assemble_csv_records(read_text(spark.read, str(tmp_path))).drop(
            "record_no"
        )
    actual = [(Path(path).name, *line) for path, *line in numbered_df.collect()]
    assert_same_rows(
        actual,
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )


def test_cli_passes_options_to_job(spark, tmp_path, target):
    folder = write_tables(
        tmp_path / "data",
        listings=[
            make_listing(1, make_ad_url(1), seen=7),
            make_listing(2, make_ad_url(2), seen=8),
        ],
    )
    output_path = str(tmp_path / "result")
    options = [
        "--run-date",
        "2024-01-10",
        "--horizon-days",
        "3",
        "--target",
        target,
        "--output",
        output_path,
    ]
    main(["price_check_worklist", folder, *options])
    expected = [(make_ad_url(2), "price", make_date(8))]
    assert (
        collect_sorted_rows(spark.read.parquet(output_path))
        == collect_sorted_rows(Store(spark, target).read("price_requests"))
        == expected
    )


def test_deleted_keys_stay_deleted_until_reinserted(spark, target):
    store = Store(
        spark,
        target,
        {"state": create_key_value_df(("a", 0), ("b", 0), ("c", 0))},
        max_folders=3,
    )
    store.commit(
        {
            "state": Upsert(
                create_key_value_df(("b", 1)),
                ["key"],
                withdrawn=create_key_value_df(("a", 0), ("b", 0)),
            )
        }
    )
    for rows in ([], [], [("a", 2)]):
        assert collect_sorted_rows(store.read("state")) == [("b", 1), ("c", 0)]
        store.commit({"state": Upsert(create_key_value_df(*rows), ["key"])})
    assert collect_sorted_rows(store.read("state")) == [("a", 2), ("b", 1), ("c", 0)]
