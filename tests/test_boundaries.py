"""Boundary tests for the subscriber, dialer and lead reports, with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

from ringfence.plans.compliance.blacklist import blacklisted_contacts_audit
from ringfence.plans.contacts.profiles import contact_profile
from ringfence.plans.enrollment.base import contact_cap_report
from ringfence.plans.enrollment.funnel import enrollment_funnel
from ringfence.plans.leads import suppression
from ringfence.plans.reports import dialer, outcomes
from ringfence.plans.sales import subscribers
from ringfence.rules.scopes import RUN_DATE
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    NOON,
    PHONE,
    time_from_noon,
    make_call,
    frame,
    make_lead,
    mobile,
    table,
    make_tables,
    make_ticket,
    make_upload,
)

MAY, AUGUST = date(2026, 5, 1), date(2026, 8, 1)


def make_payment(user_id, amount, **overrides) -> dict:
    """Build a payment row that defaults to settled and due on the earliest eligible date."""
    dates = {"data_emissao": MAY, "data_vencto": date(2026, 4, 2), "data_baixa": MAY}
    value = amount and Decimal(amount)
    return {
        "cliente": user_id,
        "valor_total": value,
        "tipo_produto": "programa",
        **dates,
        **overrides,
    }


def test_last_settled_payment(spark):
    payments = [
        make_payment(1, 10, data_emissao=None, cod_produto="42"),
        make_payment(1, 11, data_emissao=AUGUST),
        make_payment(2, 20),
        make_payment(2, 21, cod_produto="1234567890"),
        make_payment(None, 30),
        make_payment(None, 31, tipo_produto="Curso", cod_produto="7"),
        make_payment(3, 40, data_vencto=date(2026, 4, 1)),
        make_payment(3, 41, data_baixa=None),
        make_payment(3, 42, tipo_produto="curso"),
        make_payment(3, 43, tipo_produto=None),
    ]
    codes = {
        "first": " 000000042 ",
        "second": "000000042",
        "cut": "123456789",
        "unpadded": "7",
    }
    products = [
        {"codigo_produto": code, "programa_produto": name}
        for name, code in codes.items()
    ]
    tables = make_tables(spark, payments=payments, products=products)
    assert_same_rows(
        subscribers.last_settled_payment(tables, RUN_DATE).collect(),
        [
            (1, 1, "first", Decimal("10.00"), None),
            (2, 4, "cut", Decimal("21.00"), MAY),
            (None, 6, None, Decimal("31.00"), MAY),
        ],
    )


def test_active_subscribers_and_subscriber_leads(spark):
    cycles = [
        *[(1, AUGUST)] * 2,
        (1, date(2026, 7, 31)),
        (None, date(2027, 1, 1)),
        (2, AUGUST),
    ]
    tables = make_tables(
        spark,
        subscriptions=[
            {"user_id": user, "end_date": end, "order_id": 1} for user, end in cycles
        ],
        buyers=[{"ddd": "11", "phone": "900000001", "email": "a@x.example"}],
        payments=[make_payment(1, 10), make_payment(None, 99), make_payment(2, 20)],
    )
    active_df = subscribers.active_subscribers(tables, RUN_DATE)
    assert_same_rows(
        active_df.select("user_id", "value", "phone", "phone_alt").collect(),
        [*[(1, 10, PHONE, "11")] * 2, (None, None, "", ""), (2, 20, "", "")],
    )
    leads_df = subscribers.active_subscriber_leads(tables, RUN_DATE)
    assert_same_rows(
        leads_df.select("row_id", "end_date", "copy").collect(),
        [
            (1, "2027-01-01", None),
            (2, str(AUGUST), None),
            (3, str(AUGUST), f"a@x.example;{PHONE}"),
        ],
    )


def test_renewal_call_list(spark):
    july_31 = date(2026, 7, 31)
    may_31 = date(2026, 5, 31)
    cycles = [(1, "A", RUN_DATE), (1, "B", july_31), (1, "B", AUGUST), (1, "C", may_31)]
    cycles += [(user, "A", july_31) for user in (2, 3, 4, 5, None)]
    numbers = ["900000001", "90000-0002", "900000003", "30000004"]
    unpaid = [*[(1, 10, may_31)] * 2, (2, None, may_31), (3, 99, RUN_DATE)]
    tables = make_tables(
        spark,
        subscriptions=[
            {"user_id": u, "program": p, "end_date": end} for u, p, end in cycles
        ],
        buyers=[{"ddd": "11", "phone": number} for number in numbers],
        blacklist=[{"telefone": f"+55 {mobile(3)}"}],
        payments=[
            make_payment(1, v, payment_id=n, data_vencto=d, data_baixa=None)
            for n, v, d in unpaid
        ],
    )
    assert_same_rows(
        subscribers.renewal_call_list(tables, RUN_DATE).collect(),
        [(1, "A", PHONE, RUN_DATE, 0, 10), (2, "A", mobile(2), july_31, 60, 0)],
    )


def test_peak_concurrent_calls(spark):
    def between(call_id, start, end, **overrides):
        times = {
            "start": time_from_noon(hours=start),
            "end_agent_date": time_from_noon(hours=end),
        }
        return make_call(call_id=call_id, **times, **overrides)

    calls = [
        between(1, -13, 1),
        *[between(2, 0, 2)] * 2,
        between(3, 1, 2),
        between(4, 1, 1),
    ]
    calls.append(between(5, 0, 1, campaign_id=None))
    assert_same_rows(
        dialer.peak_concurrent_calls(table(spark, "calls", calls)).collect(),
        [
            (1605, date(2026, 5, 19), 1, 1, time_from_noon(hours=-13)),
            (1605, NOON.date(), 2, 2, NOON),
            (None, NOON.date(), 1, 1, NOON),
        ],
    )


def test_best_calling_hours(spark):
    counts_by_hour = {0: (101, 1), 1: (100, 100), 2: (1, 1), 3: (1, 0)}
    calls = [
        make_call(
            start=time_from_noon(hours=hour), wrap=int(n < answers), tablename="ENF"
        )
        for hour, (attempts, answers) in counts_by_hour.items()
        for n in range(attempts)
    ]
    result_df = dialer.best_calling_hours(table(spark, "calls", calls))
    assert_same_rows(
        result_df.select("weekday", "hour", "enough_attempts", "position").collect(),
        [(3, 12, True, 1), (3, 13, False, 2), (3, 14, False, 2), (3, 15, False, 4)],
    )


def test_answer_rate_by_attempt(spark):
    calls = [make_call(wrap=int(n >= 22), call_id=n) for n in (*range(1, 24), 23)]
    calls += [
        make_call(f"55{mobile(2)}", wrap=5, call_id=50),
        make_call("none"),
        make_call(start=None),
    ]
    assert_same_rows(
        dialer.answer_rate_by_attempt(table(spark, "calls", calls)).collect(),
        [
            (1, 2, 1, 1, 0.5),
            *((n, 1, 0, 0, 0.0) for n in range(2, 21)),
            (21, 3, 2, 1, 2 / 3),
        ],
    )


def test_disposition_share_and_monthly_counts(spark):
    calls = [
        make_call(outcome=outcome, wrap=5) for outcome in ["a"] * 30 + ["b", "", None]
    ]
    calls += [
        make_call(start=day, outcome="a")
        for day in (time_from_noon(days=1), datetime(2025, 4, 1))
    ]
    calls = table(
        spark, "calls", [*calls, make_call(start=datetime(2025, 3, 31, 23, 59))]
    )
    assert_same_rows(
        outcomes.disposition_share(calls).collect(),
        [
            (NOON.date(), "a", 30, 32, 93.75, 1),
            (NOON.date(), "b", 1, 32, 3.12, 2),
            (NOON.date(), "", 1, 32, 3.12, 2),
            (date(2026, 5, 21), "a", 0, 0, None, 1),
        ],
    )
    may_rows = [
        (outcome, "05/2026", n, 34) for outcome, n in (("a", 31), ("b", 1), ("", 1))
    ]
    monthly_df = outcomes.disposition_monthly(calls)
    assert_same_rows(monthly_df.collect(), [*may_rows, ("a", "04/2025", 1, 1)])


def test_contact_cap_report(spark):
    rows = [("A", 9, None), ("A", 10, None), ("A", 11, 0), ("B", None, 0)]
    base_df = frame(spark, "ies string, qtd_hsm int, qtd_call long", rows)
    assert_same_rows(
        contact_cap_report(base_df).collect(),
        [
            ("A", "qtd_hsm", 3, 2, 1, 11, 2),
            ("B", "qtd_hsm", 1, 1, 1, 11, 1),
            ("A", "qtd_call", 3, 3, 3, 0, 0),
            ("B", "qtd_call", 1, 1, 1, 0, 0),
        ],
    )


def test_enrollment_funnel(spark):
    def applicant(number, stage=None, **overrides):
        defaults = {"sk_product": "11", "registration_at": NOON, "person_stage": stage}
        return {
            "subscription_id": str(number),
            "phone": mobile(number),
            **defaults,
            **overrides,
        }

    applicants = [
        applicant(1),
        applicant(1, "enrolled"),
        applicant(2, "Enrolled"),
        applicant(3),
    ]
    applicants += [
        applicant(4, "enrolled", sk_product="?"),
        applicant(5, registration_at=None),
    ]
    calls = [
        make_call(mobile(1), time_from_noon(hours=1), wrap=5),
        make_call(mobile(2), time_from_noon(hours=1)),
    ]
    calls.append(make_call(mobile(3), time_from_noon(seconds=-1), wrap=5))
    result_df = enrollment_funnel(
        table(spark, "applicants", applicants), table(spark, "calls", calls)
    )
    assert_same_rows(
        result_df.collect(),
        [("IES11", MAY, 3, 2, 1, 1, 1, 1 / 3), (None, MAY, 1, 0, 0, 1, 0, 1.0)],
    )


def test_contact_profile_and_blacklisted_contacts_audit(spark):
    june = time_from_noon(days=12)
    orders = [(1, "P", Decimal(10)), (2, "P", None), (2, "T", Decimal(99))]
    tables = make_tables(
        spark,
        leads=[make_lead(1), make_lead(1, "base_carrinho"), make_lead(2)],
        applicants=[{"phone": f"+55 {PHONE}"}, {"phone": "none"}],
        calls=[
            *[make_call(wrap=5, call_id=1)] * 2,
            make_call(start=time_from_noon(days=1)),
            make_call(start=None),
        ],
        chat_tickets=[make_ticket(start=june, ticket_id=1)] * 2,
        buyers=[{"celular": PHONE}] * 2,
        purchases=[
            {"clienteid": n, "ambiente": env, "valortotal": v} for n, env, v in orders
        ],
        blacklist=[
            {"telefone": number} for number in (PHONE, f"55{PHONE}", mobile(2), "")
        ],
    )
    assert_same_rows(
        contact_profile(tables).collect(),
        [(PHONE, 2, 1, 3, 1, 1, june, 2, 10), (mobile(2), 1, 0, 0, 0, 0, None, 0, 0)],
    )
    assert_same_rows(
        blacklisted_contacts_audit(tables).collect(),
        [
            (PHONE, "call", MAY, 2, NOON, time_from_noon(days=1)),
            (PHONE, "chat", RUN_DATE, 1, june, june),
        ],
    )


def test_suppression_waterfall_counts_first_reason_and_overlap_counts_all(spark):
    leads = [
        make_lead(1, copy="a", email=" "),
        make_lead(2, copy="a"),
        make_lead(3, phone_1=None),
    ]
    leads += [
        make_lead(4),
        make_lead(4),
        make_lead(5),
        make_lead(6),
        make_lead(7, "base_ATIVA", email=None, phone="1"),
    ]
    tables = make_tables(
        spark,
        leads=leads,
        blacklist=[{"telefone": mobile(4)}],
        mailing_files=[
            make_upload("a.csv", f"Fone_1\n{mobile(4)}\n{mobile(5)}".encode())
        ],
    )
    steps = sorted(suppression.suppression_waterfall(tables, RUN_DATE).collect())
    assert [row.removed for row in steps] == [0, 1, *[0] * 10, *[1] * 6, *[0] * 6]
    assert [row.remaining for row in steps] == [1, *[0] * 11, 6, 5, 4, 3, 2, *[1] * 7]
    assert_same_rows(
        suppression.suppression_overlap(tables, RUN_DATE).collect(),
        [("base_inativa", "blacklisted", 1, 0), ("base_inativa", "in_flight", 2, 1)],
    )
