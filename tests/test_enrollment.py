"""Tests for the enrollment campaign exports and the application store."""

from itertools import permutations

import pytest

from ringfence.errors import ExportError, SchemaError
from ringfence.plans.enrollment import campaign, funnel
from ringfence.plans.enrollment.applications import ApplicationStore
from ringfence.plans.enrollment.base import enrollment_base
from ringfence.rules.layouts import ENROLLMENT_FIELDS
from ringfence.rules.scopes import RUN_DATE
from tests.support.compare import assert_same_rows
from tests.support.folders import read_files, parse_csv_records
from tests.support.tables import NOON, PHONE, time_from_noon, make_call, table

DIALER_FILE = "CAP_OPS_1679_IES14_202661_PRÉ-MATRICULADO_VOL11.CSV"
MESSAGE_FILES = [
    f"CAP_OPS_GERAL_HSM_1_6_2026_IES43_Vol{rows}_Pt{part}.csv"
    for part, rows in enumerate([3, 3, 3, 1], 1)
]


def make_applicant(product_code="14", **overrides) -> dict:
    return {
        "sk_product": product_code,
        "name": "ana-maria da silva",
        "phone": PHONE,
        "registration_at": NOON,
        "subscription_status": "Pré-Matriculado",
        "person_stage": "lead",
        **overrides,
    }


@pytest.fixture
def base(spark):
    """Build a base with 11 applicants at the cap (dialer only) and 10 below it (too few to dial)."""
    applicants = (
        [make_applicant(hsm_count=10)] * 11
        + [make_applicant(hsm_count=11)]
        + [make_applicant("43")] * 10
    )
    return enrollment_base(
        table(spark, "applicants", applicants), table(spark, "calls", []), RUN_DATE
    )


def test_manifest_matches_written_files(base, tmp_path):
    manifest = campaign.refresh_enrollment(
        base, RUN_DATE, str(tmp_path), stages="PRÉ-matriculado"
    )
    assert_same_rows(
        manifest.collect(),
        [
            (DIALER_FILE, "dialer", "IES14", "Pré-Matriculado", None, 11),
            *(
                (name, "message", "IES43", None, n, 3 if n < 4 else 1)
                for n, name in enumerate(MESSAGE_FILES, 1)
            ),
        ],
    )
    dialer_files = read_files(tmp_path / "dialer")
    message_files = read_files(tmp_path / "messages")
    assert set(dialer_files) == {DIALER_FILE} and set(message_files) == set(
        MESSAGE_FILES
    )
    assert dialer_files[DIALER_FILE].startswith(b"\xef\xbb\xbfIES;")
    header, *records = parse_csv_records(dialer_files[DIALER_FILE], "utf-8-sig")
    assert header == list(ENROLLMENT_FIELDS) and len(records) == 11
    assert (
        message_files[MESSAGE_FILES[3]] == f"celular;nome\n{PHONE};Ana-Maria\n".encode()
    )

    rerun_manifest = campaign.refresh_enrollment(
        base, RUN_DATE, str(tmp_path), parts=1, dialer=False
    )
    assert set(read_files(tmp_path / "messages")) == {
        row.file_name for row in rerun_manifest.collect()
    }
    assert read_files(tmp_path / "dialer") == dialer_files


def test_export_error_lists_all_failed_files(base, tmp_path):
    (tmp_path / "dialer" / DIALER_FILE).mkdir(parents=True)
    (tmp_path / "messages" / MESSAGE_FILES[0]).mkdir(parents=True)
    with pytest.raises(ExportError) as exc_info:
        campaign.refresh_enrollment(base, RUN_DATE, str(tmp_path))
    assert DIALER_FILE in str(exc_info.value) and MESSAGE_FILES[0] in str(
        exc_info.value
    )
    assert set(read_files(tmp_path / "messages")) == set(MESSAGE_FILES[1:])


def test_stages_ignore_case_but_statuses_do_not(base, tmp_path):
    assert campaign.filter_funnel(base, stages=["pre-matriculado"]).isEmpty()
    assert campaign.filter_funnel(base, statuses=["pré-matriculado"]).isEmpty()
    with pytest.raises(SchemaError, match="no column status"):
        campaign.refresh_enrollment(base.drop("status"), RUN_DATE, str(tmp_path))


def test_first_contact_uses_half_open_30_day_window_from_registration(spark):
    calls = [
        make_call(start=time_from_noon(microseconds=-1), wrap=5),
        *[make_call(start=time_from_noon(seconds=119.9), call_id=50)] * 2,
        make_call(f"+55 {PHONE}", time_from_noon(days=30, microseconds=-1), wrap=5),
        make_call(start=time_from_noon(days=30)),
        make_call("anonimo"),
    ]
    applicants_df = table(
        spark, "applicants", [make_applicant(), make_applicant(phone="não tem")]
    )
    assert_same_rows(
        funnel.get_first_contact(applicants_df, table(spark, "calls", calls)).collect(),
        [
            (
                1,
                2,
                time_from_noon(seconds=119.9),
                time_from_noon(days=30, microseconds=-1),
                1,
            ),
            (2, 0, None, None, None),
        ],
    )


@pytest.mark.parametrize("order", list(permutations(range(3)))[::5])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, order):
    def make_application(row_id, subscription_id, last_activity_at, **overrides):
        return make_applicant(
            row_id=row_id,
            subscription_id=subscription_id,
            last_activity_at=last_activity_at,
            **overrides,
        )

    extracts = [
        [
            make_application(1, "A", time_from_noon(days=2), phone=None),
            make_application(2, "B", None),
            make_application(3, None, NOON),
        ],
        [
            make_application(4, "A", time_from_noon(days=1)),
            make_application(5, "B", NOON),
        ],
        [
            make_application(6, "B", NOON),
            make_application(7, "a", None),
            make_application(8, "A", None),
        ],
    ]
    store = ApplicationStore(spark, str(tmp_path))
    for index in [*order, 0]:
        store.merge(table(spark, "applicants", extracts[index]))
    current = store.read().select("subscription_id", "row_id", "phone").collect()
    assert_same_rows(current, [("A", 1, None), ("B", 6, PHONE), ("a", 7, PHONE)])
    assert [row.row_id for row in store.quarantined().collect()] == [3]
