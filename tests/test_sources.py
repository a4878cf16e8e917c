"""Tests for reading from the shared drive, the data folder and the warehouse.

The corrupt files and database credentials below are synthetic test data.
"""

import csv
import io
import zipfile
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ringfence.catalog import named_queries
from ringfence.errors import MissingInputError, SchemaError
from ringfence.plans.definitions import definition
from ringfence.plans.leads.queries import dialer_recall_list
from ringfence.plans.uploads import in_flight, queries, workbooks
from ringfence.rules.scopes import DIALER_REPORT, OUTCOME_REPORT
from ringfence.rules.sheets import LAPSED
from ringfence.sources import drive
from ringfence.sources.delimited import split_records
from ringfence.sources.tables import Tables
from ringfence.sources.warehouse import SETTINGS_PREFIX, Warehouse, extract_table
from ringfence.sources.workbooks import read_sheets
from tests.support import plain_files
from tests.support.compare import assert_same_rows, database
from tests.support.settings import session_settings
from tests.support.tables import time_from_noon, make_call, table, make_upload


def make_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build a workbook from each sheet's row XML, storing the sheets in reverse tab order."""
    tabs = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="r{n}" Target="/xl/s{n}.xml"/>' for n in range(len(sheets))
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr(
            "xl/workbook.xml", f'<w xmlns="m" xmlns:r="r"><sheets>{tabs}</sheets></w>'
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="p">{rels}</Relationships>',
        )
        archive.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="m">{shared_strings}</sst>'
        )
        for n, rows_xml in reversed(list(enumerate(sheets.values()))):
            archive.writestr(
                f"xl/s{n}.xml", f'<s xmlns="m"><sheetData>{rows_xml}</sheetData></s>'
            )
    return buffer.getvalue()


def make_rows_xml(*rows: list[str]) -> str:
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(map(cell_template.format, row))}</row>" for row in rows
    )


@pytest.mark.parametrize(
    "text, records",
    [
        ("", []),
        ("\r\n\na;b,c\r\n\r\n1;2", [["a", "b,c"], ["1", "2"]]),
        ("a|b|c,d\n", [["a", "b", "c,d"]]),
        ("a\n1,2\n \n", [["a"], ["1,2"], [" "]]),
        ('a\tb\n"x\t""y""\r\n\nz"\t\n', [["a", "b"], ['x\t"y"\r\n\nz', ""]]),
        ('a;b\n5" disk; "x\n""\n', [["a", "b"], ['5" disk', ' "x'], [""]]),
        ('a;b\n1\r2;\x85\n"3";4\r5', [["a", "b"], ["1\r2", "\x85"], ["3", "4\r5"]]),
    ],
)
def test_text_is_split_into_records(text, records):
    assert list(split_records(text)) == records


@pytest.mark.parametrize("text", ['a\n"open', 'a;b\n1;"x""\n2;3\n'])
def test_unclosed_quote_raises(text):
    with pytest.raises(ValueError):
        list(split_records(text))


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.text('aé ;,|\t"\r\n'), min_size=2, max_size=4)),
    st.sampled_from(";,\t|"),
)
def test_split_records_round_trips_csv_writer_output(rows, delimiter):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows([["a", "b"], *rows])
    assert list(split_records(buffer.getvalue()))[1:] == rows


def test_read_sheets_preserves_cell_text_and_position():
    rows_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c r="D3"><v>11900000001</v></c>'
        '<c><v>1.1900000002E10</v></c><c t="str"><f>A1</f><v>007</v></c><c r="G3" s="1"/></row>'
    )
    shared_strings = (
        "<si><r><t> Ana </t></r><r><t>Lu</t></r><rPh><t>hint</t></rPh></si>"
    )
    content = make_workbook({"first": rows_xml, "second": ""}, shared_strings)
    cells = [None, " Ana Lu", None, "11900000001", "11900000002", "007", None]
    assert read_sheets(content, None) == {"first": [(3, cells)]}
    assert read_sheets(content, ["second", "absent"]) == {"second": []}


def test_text_cells_match_reference_parser(spark, samples):
    data_dir = str(samples / "sf0.1")
    cells = [
        (path, *rest)
        for t in plain_files.read_text_tables(data_dir)
        for path, _, *rest in t.cells()
    ]
    assert_same_rows(queries.read_mailing_folder(spark, data_dir).collect(), cells)


def test_workbook_cells_and_leads_match_reference_parser(spark, samples):
    data_dir = str(samples / "sf0.1")
    upload_sheets, builder_sheets = (
        plain_files.read_workbook_tables(data_dir, f) for f in ("upload", "builder")
    )
    cells = [cell for sheet in upload_sheets + builder_sheets for cell in sheet.cells()]
    assert_same_rows(queries.read_workbooks(spark, data_dir).collect(), cells)

    leads_df = queries.workbook_leads(spark, data_dir)
    records = [
        (sheet.sheet, *(sheet.cell(row_no, name) for name in leads_df.columns[2:]))
        for sheet in sorted(builder_sheets, key=lambda sheet: (sheet.path, sheet.sheet))
        for row_no in sorted(sheet.rows)
    ]
    assert_same_rows(
        leads_df.collect(), [(n, *record) for n, record in enumerate(records, 1)]
    )


def test_in_flight_list_and_audit_match_reference_parser(spark, samples):
    data_dir = str(samples / "sf0.1")
    in_flight_rows = queries.in_flight_list(spark, data_dir).collect()
    assert_same_rows(in_flight_rows, plain_files.expected_in_flight_rows(data_dir))

    expected = [
        (
            file.path,
            "ok" if "fone_1" in file.header.values() else "no_phone_column",
            len(file.rows),
            len(file.rejected),
            sum(
                bool(plain_files.normalize_phone(file.cell(row_no, "fone_1")))
                for row_no in file.rows
            ),
        )
        for file in plain_files.read_uploaded_tables(data_dir)
    ]
    audit_df = queries.mailing_folder_audit(spark, data_dir)
    assert_same_rows(
        audit_df.filter("status IN ('ok', 'no_phone_column')").collect(), expected
    )


def test_recall_list_matches_reference_implementation(spark, data_dir):
    suppressions = set(
        database(data_dir).sql(definition("suppression_entries")).fetchall()
    )
    recall_df = dialer_recall_list(spark, data_dir)
    expected = []
    for file in plain_files.read_uploaded_tables(data_dir):
        for row_no in file.rows:
            phone = plain_files.normalize_phone(file.cell(row_no, "fone_1"))
            email = file.cell(row_no, "e_mail")
            email = email and email.strip().lower()
            flags = [
                (
                    email is not None and (reason, phone, email) in suppressions
                    if reason in ("recent_buyer", "call_optout")
                    else (reason, phone, None) in suppressions
                )
                for reason in recall_df.columns[4:]
            ]
            if any(flags):
                expected.append(
                    (file.path.removeprefix("upload/"), row_no, phone, email, *flags)
                )
    assert expected
    assert_same_rows(recall_df.collect(), expected)


def test_upload_audit_covers_every_file_and_reports_errors(spark, tmp_path):
    large_csv = "Fone_1\n" + "".join(f"{n}\n" for n in range(2500))
    files = {
        "_a.csv": (b" FONE_1 ;fone_1\n1;x\n;2\n;\n3;4;5\n6\n", "ok", 3, 1, 2),
        "long.TXT": (large_csv.encode(), "ok", 2500, 0, 2500),
        "header.csv": (b"Fone_1\n", "ok", 0, 0, 0),
        "b.XLSX": (
            make_workbook({"s": make_rows_xml(["Fone_1"], ["7", "extra"])}),
            "ok",
            1,
            0,
            1,
        ),
        "other.csv": (b"celular\n1\n", "no_phone_column", 1, 0, 0),
        "empty.csv": (b"\n", "unreadable", 0, 0, 0),
        "cut.csv": (b'Fone_1\n1\n"2', "unreadable", 0, 0, 0),
        "cut.xlsx": (make_workbook({"s": "<row>"}), "unreadable", 0, 0, 0),
        "bare.xlsx": (
            make_workbook({"s": '<row r="2"><c><v>1</v></c></row>'}),
            "unreadable",
            0,
            0,
            0,
        ),
        "~lock.csv": (b"Fone_1\n1", "hidden", 0, 0, 0),
        "c.csv.tmp": (b"Fone_1\n1", "other_type", 0, 0, 0),
        "old/.d.csv": (b"Fone_1\n1", "subfolder", 0, 0, 0),
    }
    rows = [make_upload(name, content) for name, (content, *_) in files.items()]
    rows.append(make_upload("e.csv", b"Fone_1\n1", folder="uploads"))
    audit_df = in_flight.audit_uploads(
        table(spark, "mailing_files", rows), str(tmp_path)
    )
    assert_same_rows(
        audit_df.collect(),
        [(f"upload/{name}", *row[1:]) for name, row in files.items()],
    )

    report_df = spark.read.parquet(f"{tmp_path}/unread_uploads").select(
        "path", "row_no", "cells"
    )
    error_statuses = ("unreadable", "no_phone_column")
    file_errors = [
        (f"upload/{name}", None, None)
        for name, row in files.items()
        if row[1] in error_statuses
    ]
    assert_same_rows(
        report_df.collect(), [*file_errors, ("upload/_a.csv", 4, ["3", "4", "5"])]
    )


def test_missing_sheet_is_reported_and_other_sheets_are_read(spark):
    content = make_workbook({"base_ATIVA": make_rows_xml(["Name"], ["Ana"])})
    parsed = drive.parse_files(
        table(spark, "mailing_files", [make_upload("a.xlsm", content)]),
        ["x", "base_ATIVA"],
    )
    assert parsed.columns(["name"]).select("sheet", "name").collect() == [
        ("base_ATIVA", "Ana")
    ]
    assert parsed.problems().select("sheet", "problem").collect() == [
        ("x", "missing sheet")
    ]


def test_lead_workbooks_report_missing_column_and_convert_serial_dates(
    spark, tmp_path, caplog
):
    header = [
        "cancellation_date",
        *sorted({*LAPSED.columns} - {"cancellation_date", "phone_1"}),
    ]
    dates_xml = "<row><c><v>46174.5</v></c></row>" + make_rows_xml(
        ["01/06/2026"], ["2025"]
    )
    content = make_workbook({"base_inativa": make_rows_xml(header) + dates_xml})
    files_df = table(
        spark, "mailing_files", [make_upload("a.xlsm", content, folder="builder")]
    )
    parsed = workbooks.read_lead_workbooks(files_df).reported(f"{tmp_path}/report")

    problem = ("builder/a.xlsm", "base_inativa", "no column phone_1", None, None)
    assert problem in spark.read.parquet(f"{tmp_path}/report").collect()
    assert "builder/a.xlsm" in caplog.text
    leads = workbooks.build_leads_table(parsed).orderBy("row_id").collect()
    assert [row.cancellation_date for row in leads] == [
        "2026-06-01 12:00:00",
        "01/06/2026",
        "2025",
    ]


@pytest.mark.parametrize(
    "name", ["dialer_recall_list", "lead_suppression_flags", "mailing_penetration"]
)
def test_upload_queries_log_incomplete_reads(spark, samples, caplog, name):
    named_queries()[name](spark, str(samples / "sf0.01"))
    assert "not read in full" in caplog.text


def test_drive_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    (tmp_path / "upload/old").mkdir(parents=True)
    for name in ("a", "b", "c", "old/d", "old/e"):
        (tmp_path / "upload" / name).touch()
    monkeypatch.setattr(drive, "_RECORDS_PER_BATCH", 2)
    assert [*map(len, drive._list_files([], f"file:{tmp_path}", "upload"))] == [2, 2, 1]


def test_drive_tables_are_read_from_filesystem(spark, tmp_path):
    contents = {
        "upload/_lista ação.csv": b"Fone_1\n+55 11 90000-0001\n",
        "builder/bases.xlsm": make_workbook(
            {"base_inativa": make_rows_xml(["Phone_1"], ["11900000002"])}
        ),
        "blacklist/list.xlsx": make_workbook(
            {"s": make_rows_xml(["Telefone"], ["11900000003"])}
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)

    def read_tables(root, *names):
        return Tables(
            spark, **workbooks.read_drive_tables(spark, str(root), names, f"{root}/out")
        )

    tables = read_tables(tmp_path, *workbooks.DRIVE_FOLDERS)
    in_flight_df = in_flight.in_flight_list(
        in_flight.read_uploads(tables.mailing_files)
    )
    assert in_flight_df.select("fone_1", "file_name").collect() == [
        ("11900000001", "_lista ação.csv")
    ]
    assert tables.leads.select("sheet", "phone_1").collect() == [
        ("base_inativa", "11900000002")
    ]
    assert tables.blacklist.collect() == [(1, "11900000003")]

    (tmp_path / "blacklist/cut.xlsx").write_bytes(b"PK")
    with pytest.raises(MissingInputError, match="cut.xlsx"):
        read_tables(tmp_path, "blacklist")
    with pytest.raises(MissingInputError, match="upload"):
        read_tables(tmp_path / "elsewhere", "mailing_files")


def test_missing_table_or_column_raises(spark, tmp_path):
    spark.range(1).toDF(" Row_ID ").write.parquet(f"{tmp_path}/blacklist.parquet")
    with pytest.raises(MissingInputError, match="calls"):
        Tables(spark, str(tmp_path)).require("calls")
    with pytest.raises(SchemaError, match="blacklist has no column telefone;"):
        Tables(spark, str(tmp_path)).require("blacklist")


def test_table_is_cast_to_declared_schema(spark):
    numeric_df = spark.sql("SELECT 1 AS Row_Id, 11900000001 AS telefone, 2 AS extra")
    blacklist_df = Tables(spark, blacklist=numeric_df).blacklist
    assert blacklist_df.dtypes == [
        ("row_id", "bigint"),
        ("telefone", "string"),
        ("extra", "int"),
    ]
    assert blacklist_df.first().telefone == "11900000001"


@pytest.fixture
def set_machine_zone(spark):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    yield lambda name: time_zone_cls.setDefault(time_zone_cls.getTimeZone(name))
    time_zone_cls.setDefault(original_zone)


@pytest.fixture
def warehouse(spark, tmp_path, set_machine_zone):
    """Yield a warehouse backed by embedded, in-memory Derby, so no server is needed."""
    set_machine_zone("UTC")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    options = {
        "url": f"jdbc:derby:memory:{tmp_path.name};create=true",
        "user": "app",
        "password": "made-up",
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in options.items()}
    ):
        yield Warehouse.from_settings(spark)


def test_extract_preserves_in_scope_rows_and_types(
    spark, warehouse, set_machine_zone, tmp_path
):
    in_scope = [
        make_call(
            "0119", datetime(2025, 9, 28, 2, 30, 0, 123456), "ação 🌻 ", call_id=-5
        ),
        make_call("", outcome="x" * 40_000, wrap=None, call_id=10**12),
        make_call(None, datetime(2025, 4, 1), call_id=None),
        *[make_call(call_id=7)] * 2,
    ]
    calls_df = table(
        spark,
        "calls",
        [
            *in_scope,
            make_call(campaign_id=1410),
            make_call(start=datetime(2025, 3, 31, 23)),
        ],
    )
    calls_df.write.format("jdbc").options(**warehouse.options, dbtable="calls").save()
    set_machine_zone("America/Sao_Paulo")
    extracted_df = extract_table(
        warehouse, "calls", str(tmp_path), split_column="call_id", scope=OUTCOME_REPORT
    )
    assert extracted_df.dtypes == calls_df.dtypes
    assert_same_rows(
        Tables(spark, str(tmp_path)).calls.collect(),
        table(spark, "calls", in_scope).collect(),
    )
    assert "made-up" not in repr(warehouse)


def test_short_date_range_is_balanced_across_jdbc_partitions(spark, warehouse):
    calls_df = table(
        spark,
        "calls",
        [make_call(start=time_from_noon(days=n - 399)) for n in range(400)],
    )
    calls_df.write.format("jdbc").options(**warehouse.options, dbtable="calls").save()
    may_calls_df = warehouse.read("calls", "call_id", DIALER_REPORT, connections=4)
    sizes = [
        row["count"]
        for row in may_calls_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 4 and sum(sizes) == 20 and max(sizes) <= 7


def test_extract_handles_empty_table(spark, warehouse, tmp_path):
    spark.range(0).write.format("jdbc").options(
        **warehouse.options, dbtable="ids"
    ).save()
    assert (
        extract_table(warehouse, "ids", str(tmp_path), split_column="id").count() == 0
    )


def test_warehouse_requires_jdbc_url(spark):
    with pytest.raises(MissingInputError, match="url"):
        Warehouse.from_settings(spark)
