"""Tests for lead selection and the output files of the mailing jobs."""

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from ringfence.errors import ExportError, MissingInputError, SchemaError
from ringfence.operators.filters import Segment
from ringfence.plans.leads import cleaning, mailing, screening, splitting, suppression
from ringfence.rules.layouts import DIALER_FIELDS
from ringfence.rules.scopes import RUN_DATE
from ringfence.rules.sheets import LAPSED, SHEETS_BY_NAME
from ringfence.sources.schemas import SCHEMAS
from ringfence.sources.tables import Tables
from tests.support.compare import assert_same_rows
from tests.support.folders import to_csv_values, read_files, parse_csv_records
from tests.support.tables import (
    time_from_noon,
    make_call,
    make_lead,
    mobile,
    table,
    make_tables,
    make_ticket,
    make_upload,
)


def assert_files_hold(folder, rows, columns, encoding="latin-1", delimiter=";"):
    """Assert that exactly the expected files exist, each with a header and rows in position order."""
    expected = defaultdict(lambda: [list(columns)])
    for row in sorted(rows, key=lambda row: row.position):
        expected[row.file_name].append(
            to_csv_values((row[name] for name in columns), encoding)
        )
    actual = {
        name: parse_csv_records(content, encoding, delimiter)
        for name, content in folder.items()
    }
    assert actual == expected


def test_suppression_reasons_apply_at_boundaries(spark):
    def make_call_history(number, outcomes, **overrides):
        """Build calls that predate the call cap window, newest first."""
        return [
            make_call(mobile(number), time_from_noon(days=-90 - n), o, **overrides)
            for n, o in enumerate(outcomes)
        ]

    reasons = {
        1: "blacklisted",
        2: "in_flight",
        3: "call_score",
        4: None,
        5: "call_score",
        6: None,
        7: "chat_score",
        8: "over_called",
        9: None,
        10: "recent_buyer",
        11: None,
        12: "call_optout",
        13: None,
        14: None,
        15: "chat_optout",
        16: None,
    }
    inputs = make_tables(
        spark,
        leads=[make_lead(number) for number in reasons],
        blacklist=[{"telefone": "+55 (11) 90000-0001"}] * 2 + [{"telefone": ""}, {}],
        mailing_files=[
            make_upload("_a.csv", f"Fone_1;Fone_2\n55{mobile(2)};{mobile(16)}".encode())
        ],
        calls=[
            *make_call_history(3, ["NoAnswer"] * 7 + [None] * 3),
            *make_call_history(4, [None] * 4 + ["NoAnswer"] * 7),
            *make_call_history(5, [None] * 9 + ["Recusa"]),
            *make_call_history(6, [None] * 10 + ["Recusa"]),
            *[make_call(mobile(8))] * 6,
            *[make_call(f"55{mobile(8)}", outcome="Machine")] * 5,
            *[make_call(mobile(9))] * 10,
            *make_call_history(
                12, ["Sem interesse"], wrap=5, customer_id=" LEAD12@example.com"
            ),
            *make_call_history(
                13, ["Sem interesse"], wrap=5, customer_id="other@example.com"
            ),
            *make_call_history(
                14,
                ["Agendado", "Sem interesse"],
                wrap=5,
                customer_id="lead14@example.com",
            ),
        ],
        chat_tickets=[
            make_ticket(mobile(7), tag="Recusa"),
            make_ticket(mobile(15), tag="Foi engano"),
        ],
        buyers=[
            {
                "nome": "Ana",
                "celular": "(11) 90000-0010",
                "email": "Lead10@example.com ",
            },
            {"nome": "Bia", "celular": mobile(11), "email": "other@example.com"},
        ],
        purchases=[
            {"clienteid": n, "ambiente": "P", "datahora": time_from_noon()}
            for n in (1, 2)
        ],
        purchase_items=[
            {"compraid": n, "produtoid": 1, "valor": Decimal(9)} for n in (1, 2)
        ],
        products=[{"tipoproduto": "C"}],
    )
    flagged = suppression.lead_suppression_flags(inputs, RUN_DATE).collect()
    actual = {
        row.row_id: [
            reason for reason in suppression.SUPPRESSION_REASONS if row[reason]
        ]
        for row in flagged
    }
    assert actual == {
        number: [reason] if reason else [] for number, reason in reasons.items()
    }
    # Screening also drops buyers and opt-outs that match on phone number only.
    screened = screening.screen_leads(inputs, RUN_DATE).collect()
    assert sorted(row.row_id for row in screened) == [4, 6, 9, 14, 16]


def test_mailing_writes_part_files_and_reports(spark, tmp_path):
    leads = [
        make_lead(n, name=f'Łu; "{n}"\nSilva', copy=f"{9999 - n}")
        for n in range(1, 1202)
    ]
    leads += [
        make_lead(0, copy="9998"),
        make_lead(0, copy=" ", email=None),
        make_lead(1, copy=None),
    ]
    inputs = make_tables(
        spark, leads=leads, mailing_files=[make_upload("cut.xlsx", b"PK")]
    )
    rows = mailing.build_mailing(
        inputs, mailing.LAPSED_MAILING, RUN_DATE, str(tmp_path)
    ).collect()

    output_files = read_files(tmp_path)
    stem = "_1605_Enfermagem_Inativo_01062026"
    assert set(output_files) == {
        f"{stem}_V500_pt1.csv",
        f"{stem}_V500_pt2.csv",
        f"{stem}_V201_pt3.csv",
    }
    assert {row.position: row.Fone_1 for row in rows} == {
        1202 - n: mobile(n) for n in range(1, 1202)
    }
    assert_files_hold(output_files, rows, DIALER_FIELDS)

    reports_dir = f"{tmp_path}/reports/{RUN_DATE}/{mailing.LAPSED_MAILING.name}"
    assert spark.read.parquet(f"{reports_dir}/lead_keys").collect() == [
        ("base_inativa", 1204, 1, 1, 1)
    ]
    assert (
        spark.read.parquet(f"{reports_dir}/unread_uploads").first().path
        == "upload/cut.xlsx"
    )

    mailing.build_mailing(inputs, mailing.LAPSED_MAILING, RUN_DATE, str(tmp_path))
    assert read_files(tmp_path) == output_files


def test_duplicate_phone_uses_segment_of_first_lead(spark, tmp_path):
    inputs = make_tables(
        spark,
        leads=[
            make_lead(1, area="Medicina", product="PROMEF"),
            make_lead(1),
            make_lead(2, product="X"),
        ],
    )
    nursing_mailing = mailing.Mailing(LAPSED, Segment(areas="enfermagem"))
    program_mailing = mailing.Mailing(
        LAPSED, Segment(types=["Inativo", "Cancelado"], programs="promef")
    )
    actual = [
        mailing.build_mailing(inputs, mailing_config, RUN_DATE, str(tmp_path))
        .select("file_name", "Fone_1")
        .collect()
        for mailing_config in (nursing_mailing, program_mailing)
    ]
    assert actual == [
        [("_1605_enfermagem_Inativa_01062026_V1_pt1.csv", mobile(2))],
        [("_1605_Geral_Inativo-Cancelado_01062026_V1_pt1.csv", mobile(1))],
    ]
    assert len(read_files(tmp_path)) == 2


@pytest.mark.parametrize("missing", suppression.INPUT_TABLES)
def test_missing_suppression_input_fails_before_writing(spark, tmp_path, missing):
    inputs = Tables(
        spark, **{name: table(spark, name, []) for name in SCHEMAS if name != missing}
    )
    with pytest.raises(MissingInputError, match=missing):
        mailing.build_mailing(
            inputs, mailing.LAPSED_MAILING, RUN_DATE, f"{tmp_path}/out"
        )
    with pytest.raises(MissingInputError, match=missing):
        mailing.run_daily_mailings(inputs, RUN_DATE, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_failed_daily_run_resumes_after_partial_output_is_uploaded(spark, tmp_path):
    leads = [
        make_lead(1, "base_carrinho", programa="pronutri"),
        make_lead(1),
        make_lead(2),
        make_lead(3, area="Medicina"),
        *(make_lead(number, "base_ATIVA") for number in (1, 2, 3)),
    ]
    file_names = [
        f"_1605_{series}_01062026_V1_pt1.csv"
        for series in ("Nutrição_Carrinho", "Enfermagem_Inativo", "Enfermagem_Ativa")
    ]
    conflicting_dir = tmp_path / file_names[1]
    conflicting_dir.mkdir()
    with pytest.raises(ExportError):
        mailing.run_daily_mailings(
            make_tables(spark, leads=leads), RUN_DATE, str(tmp_path)
        )
    conflicting_dir.rmdir()

    completed_files = read_files(tmp_path)
    retry_inputs = make_tables(
        spark,
        leads=leads,
        mailing_files=[make_upload(*file) for file in completed_files.items()],
    )
    resumed_df = mailing.run_daily_mailings(
        retry_inputs, RUN_DATE, str(tmp_path)
    ).select("phone", "file_name")
    assert_same_rows(resumed_df.collect(), zip(map(mobile, (1, 2, 3)), file_names))
    assert set(read_files(tmp_path)) == set(file_names) and len(completed_files) == 2
    report_df = spark.read.parquet(f"{tmp_path}/reports/{RUN_DATE}/files")
    assert_same_rows(
        report_df.select("file_name", "row_count").collect(),
        [(name, 1) for name in file_names],
    )

    replanned_df = mailing.run_daily_mailings(
        retry_inputs, RUN_DATE, str(tmp_path), replan=True
    )
    assert [row.phone for row in replanned_df.collect()] == [mobile(2)]
    assert set(read_files(tmp_path)) == {file_names[1]}


def test_rerun_overwrites_screened_lists(spark, tmp_path):
    output_dir = f"{tmp_path}/lists"
    screening.export_screened_lists(
        make_tables(spark, leads=[make_lead(1), make_lead(2)]), RUN_DATE, output_dir
    )
    counts_df = screening.export_screened_lists(
        make_tables(spark, leads=[make_lead(3)]), RUN_DATE, output_dir
    )
    assert {row.list_name: row.row_count for row in counts_df.collect()} == {
        name: int(name == "clinica_perdida") for name in screening.STANDARD_LISTS
    }
    output_df = spark.read.parquet(f"{output_dir}/clinica_perdida")
    assert [row.phone for row in output_df.collect()] == [mobile(3)]
    assert spark.read.parquet(f"{output_dir}/carrinho").columns == list(
        screening.COLUMNS
    )


def test_standardize_ignores_header_case_and_whitespace(spark):
    leads = table(spark, "leads", [make_lead(1)])
    uppercase_df = leads.toDF(*(f" {name.upper()} " for name in leads.columns))
    assert cleaning.standardize(uppercase_df).first().phone == mobile(1)
    with pytest.raises(SchemaError, match="sheet base_carrinho has no column celular"):
        cleaning.standardize(leads.drop("celular"))


def test_split_files_contain_all_rows_in_order(spark, samples, tmp_path):
    inputs = Tables(spark, str(samples / "sf0.01"))
    assignments_df = splitting.split_dialer_lists(inputs.leads, f"{tmp_path}/dialer")
    output_files = read_files(tmp_path / "dialer")
    for name, sheet in SHEETS_BY_NAME.items():
        rows = (
            assignments_df.filter(col("sheet") == name)
            .join(inputs.leads, "row_id")
            .collect()
        )
        assert_files_hold(
            {n: c for n, c in output_files.items() if n.startswith(name)},
            rows,
            sheet.columns,
        )

    messages = splitting.split_message_list(
        inputs.applicants, f"{tmp_path}/messages"
    ).collect()
    assert_files_hold(
        read_files(tmp_path / "messages"), messages, ["phone", "name"], "utf-8", ","
    )
