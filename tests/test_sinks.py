"""Sink tests for round-trip fidelity, atomic writes, idempotency and failure recovery."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from ringfence.errors import ExportError, MissingInputError
from ringfence.plans.leads.queries import csv_dialect_round_trip
from ringfence.sinks import csv_files
from ringfence.sinks.datasets import publish, publish_partitions
from ringfence.sinks.named_files import write_named_files
from ringfence.sinks.stored_tables import AppendOnlyTable, KeyedTable
from ringfence.sources.tables import Tables
from ringfence.storage import Folder
from tests.support.compare import assert_same_rows, database
from tests.support.folders import to_csv_values, read_files, parse_csv_records
from tests.support.settings import session_settings
from tests.support.tables import frame

# Synthetic cell values that exercise CSV quoting, escaping and encoding.
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "\t007 ",
    "a;b,c",
    '"',
    '""',
    'say "hi"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "\n",
    "ends\r",
    "#note",
    "null",
    "ação",
    "Łę🌻",
    "\N{ZERO WIDTH NO-BREAK SPACE}x",
    "x" * 20_000,
]


def with_failing_column(df, column: str):
    """Replace `column` with an expression of the same type that raises when evaluated."""
    return df.withColumn(
        column, raise_error(lit("stopped")).cast(df.schema[column].dataType)
    )


def write(df, folder, dialect=csv_files.SEMICOLON_UTF8, export="test"):
    manifest_df = write_named_files(
        df,
        str(folder),
        columns=["id", "value"],
        order="id",
        dialect=dialect,
        export=export,
    )
    return dict(manifest_df.collect())


def make_export_df(spark, *rows):
    return frame(spark, "file_name string, id long, value string", rows)


@pytest.mark.parametrize(
    "dialect", csv_files.DIALECTS, ids=lambda dialect: dialect.name
)
def test_edge_case_values_round_trip_through_both_writers(spark, tmp_path, dialect):
    rows = list(enumerate(EDGE_CASE_VALUES))
    expected = [to_csv_values(row, dialect.encoding) for row in rows]
    export_df = make_export_df(spark, *(("a.csv", *row) for row in rows))
    write(export_df, tmp_path / "named", dialect)
    csv_files.write_csv(
        export_df.drop("file_name").coalesce(1), f"{tmp_path}/plain", dialect
    )

    for folder in ("named", "plain"):
        (content,) = (
            path.read_bytes() for path in (tmp_path / folder).glob("[!.]*.csv")
        )
        header, *records = parse_csv_records(
            content, dialect.encoding, dialect.delimiter
        )
        assert header == [dialect.prefix + "id", "value"] and records == expected
        df = csv_files.read_csv(spark, f"{tmp_path}/{folder}", dialect)
        assert df.columns == ["id", "value"]
        assert_same_rows(
            df.collect(), [(row_id, value or None) for row_id, value in expected]
        )


@pytest.mark.parametrize(
    "dialect", csv_files.DIALECTS, ids=lambda dialect: dialect.name
)
def test_read_csv_handles_crlf_line_endings(spark, tmp_path, dialect):
    text = 'name;phone\r\n"two\nlines";11900000001\r\nJoão;\r\n'.replace(
        ";", dialect.delimiter
    )
    (tmp_path / "list.csv").write_bytes(dialect.encode(dialect.prefix + text))
    df = csv_files.read_csv(spark, str(tmp_path), dialect)
    assert df.columns == ["name", "phone"]
    assert df.collect() == [("two\nlines", "11900000001"), ("João", None)]


@pytest.mark.parametrize("path", ["", "_1605_a.csv"])
def test_read_csv_raises_on_file_spark_would_skip(spark, tmp_path, path):
    (tmp_path / "_1605_a.csv").write_text("phone\n1\n")
    with pytest.raises(MissingInputError, match="_1605_a.csv"):
        csv_files.read_csv(
            spark, str(tmp_path / path), csv_files.COMMA_UTF8, "phone string"
        )


def test_leads_round_trip_through_every_dialect(spark, data_dir):
    leads = database(data_dir).sql(
        "SELECT row_id, name, cpf, email, phone_1, address FROM leads"
    )
    expected = [
        (
            dialect.name,
            row_id,
            *(text or None for text in to_csv_values(values, dialect.encoding)),
        )
        for row_id, *values in leads.fetchall()
        for dialect in csv_files.DIALECTS
    ]
    assert_same_rows(csv_dialect_round_trip(spark, data_dir).collect(), expected)


def test_large_export_preserves_row_order_across_partitions(spark, tmp_path):
    export_df = spark.range(50_000).selectExpr(
        "if(id % 1000 = 0, 'b.csv', 'a.csv') AS file_name", "id", "'' AS value"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert write(export_df, tmp_path) == {"a.csv": 49_950, "b.csv": 50}
    _, *records = parse_csv_records(read_files(tmp_path)["a.csv"], "utf-8")
    assert [int(row_id) for row_id, _ in records] == [
        n for n in range(50_000) if n % 1000
    ]


def test_rerun_replaces_only_its_own_files_and_archives_old_versions(spark, tmp_path):
    (tmp_path / "theirs.csv").write_bytes(b"not ours")
    write(make_export_df(spark, ("other.csv", 1, "x")), tmp_path, export="another")
    initial_df = make_export_df(
        spark, ("_same.csv", 1, "x"), ("changed.csv", 1, "old"), ("ação 1.csv", 1, "x")
    )
    write(initial_df, tmp_path)
    before = read_files(tmp_path)
    write(initial_df, tmp_path)
    assert read_files(tmp_path) == before and not (tmp_path / ".superseded").exists()

    write(
        make_export_df(spark, ("_same.csv", 1, "x"), ("changed.csv", 1, "new")),
        tmp_path,
    )
    assert set(read_files(tmp_path)) == {
        "theirs.csv",
        "other.csv",
        "_same.csv",
        "changed.csv",
    }
    assert read_files(tmp_path)["changed.csv"] == b"id;value\n1;new\n"
    archived = read_files(tmp_path / ".superseded").values()
    assert sorted(archived) == sorted([before["changed.csv"], before["ação 1.csv"]])

    assert write(make_export_df(spark), tmp_path) == {}
    assert set(read_files(tmp_path)) == {"theirs.csv", "other.csv"}
    assert not any((tmp_path / ".staging").iterdir())


def test_failed_export_preserves_existing_files(spark, tmp_path):
    export_df = make_export_df(spark, ("a.csv", 1, "x"))
    write(export_df, tmp_path)
    with pytest.raises(PySparkException):
        write(with_failing_column(export_df, "value"), tmp_path)
    assert read_files(tmp_path) == {"a.csv": b"id;value\n1;x\n"}
    assert write(export_df, tmp_path) == {"a.csv": 1}


def test_export_reports_unwritable_files_and_writes_the_rest(spark, tmp_path):
    (tmp_path / "out/blocked.csv/inside").mkdir(parents=True)
    export_df = make_export_df(
        spark, ("blocked.csv", 1, "x"), ("../outside.csv", 1, "x"), ("fine.csv", 1, "x")
    )
    with pytest.raises(ExportError, match=r"2 files.*outside\.csv.*blocked\.csv"):
        write(export_df, tmp_path / "out")
    assert set(read_files(tmp_path / "out")) == {"fine.csv"} and not read_files(
        tmp_path
    )


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder = Folder(spark, f"{tmp_path}/a, b%20c")
    names = [".hidden", "a,b", "ação }"]
    assert folder.names() == []
    folder.create()
    assert folder.names() == []
    for name in names:
        (folder / name).create()
    assert folder.names() == names


def test_publish_replaces_dataset_atomically(spark, tmp_path):
    path = f"{tmp_path}/new/numbers"
    publish(spark.range(5), path)
    publish(spark.range(2), path)
    with pytest.raises(PySparkException):
        publish(with_failing_column(spark.range(9), "id"), path)
    assert spark.read.parquet(path).count() == 2
    assert not any((tmp_path / "new/.staging").iterdir())


def test_table_is_readable_after_crash_between_renames(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/blacklist.parquet"
    original_rename = Folder.rename_to
    versions = [
        spark.range(n).selectExpr("id AS row_id", "'' AS telefone") for n in (1, 2)
    ]
    publish(versions[0], path)

    def crash_after_archiving(folder: Folder, target: Folder) -> None:
        if target.parent.name != ".superseded":
            raise SystemExit
        original_rename(folder, target)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "rename_to", crash_after_archiving)
        publish(versions[1], path)
    assert Tables(spark, str(tmp_path)).blacklist.count() == 1
    publish(versions[1], path)
    assert Tables(spark, str(tmp_path)).blacklist.count() == 2


def test_overwrites_only_listed_partitions_including_empty_ones(spark, tmp_path):
    initial_df = frame(spark, "value string, part int", [("a", 1), ("b", 2), ("c", 3)])
    publish_partitions(initial_df, str(tmp_path), "part", [1, 2, 3])
    publish_partitions(
        frame(spark, "value string, part int", [("d", 2)]),
        str(tmp_path),
        "part",
        [2, 3],
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)).collect(), [("a", 1), ("d", 2)])


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/numbers", "id long")
    assert table.read().collect() == []
    for batch_id, batch_df in [
        (0, spark.range(2)),
        (1, spark.range(0)),
        (2, spark.range(5, 6)),
        (0, spark.range(9)),
    ]:
        table.append(batch_df, batch_id)
    assert_same_rows(table.read().collect(), [(0,), (1,), (5,)])
    assert table.read(before=2).count() == 2


def test_keyed_table_retains_version_history_across_snapshots(spark, tmp_path):
    def make_changes_df(*rows):
        return frame(spark, "key int, value string, change string", rows)

    table = KeyedTable(
        spark, str(tmp_path), "key int, value string", ["key"], snapshot_every=2
    )
    assert table.read().collect() == []
    table.apply(make_changes_df((1, "a", "insert"), (2, "b", "insert")))
    table.apply(make_changes_df((1, None, "update")))
    table.apply(make_changes_df((2, "b", "delete"), (3, "c", "insert")))
    table.apply(make_changes_df((3, "c", "delete"), (2, "again", "insert")))
    table.apply(make_changes_df((9, "replayed", "insert")), batch=2)
    with pytest.raises(PySparkException):
        table.apply(with_failing_column(make_changes_df((1, "x", "update")), "value"))

    assert (tmp_path / "snapshot-3").is_dir()
    assert dict(table.read().collect()) == {1: None, 2: "again"}
    assert dict(table.read(up_to=3).collect()) == {1: None, 3: "c"}
    assert dict(table.read(up_to=1).collect()) == {1: "a", 2: "b"}
