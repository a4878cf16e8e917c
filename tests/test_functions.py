"""Boundary-case tests for column expressions."""

from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import hour

from ringfence.functions import dates, measures, phones, text
from ringfence.functions.matching import Contains, Labels, StartsWith
from ringfence.rules import areas, enrollment, sales
from ringfence.rules.outcomes import CALL_RECONTACT_RULE, CHAT_RECONTACT_RULE
from tests.support.compare import fold
from tests.support.tables import frame

# Each case pairs a function of one string column with a mapping of inputs to expected outputs.
CASES = {
    "canonical": (
        phones.canonical,
        {
            "+55 (11) 90000-0001": "11900000001",
            "5511900000001": "11900000001",
            "551130000001": "1130000001",
            "55900000001": "55900000001",
            "5555900000001": "55900000001",
            "55119000000012": "55119000000012",
            "11900000001\n": "11900000001",
            "11900000001.0": "119000000010",
            "ramal ٣ 7": "7",
            "não tem": None,
            "": None,
            None: None,
        },
    ),
    "without_55": (
        phones.without_55,
        {"55900000001": "900000001", "5555": "55", "x": ""},
    ),
    "last_11_stripped": (
        phones.last_11_stripped,
        {"+55 (11) 90000-0001": "11900000001", "1.0": "1.0"},
    ),
    "from_chat_id": (
        phones.from_chat_id,
        {"5511900000001@chat.example": "11900000001", "5": ""},
    ),
    "is_mobile": (
        phones.is_mobile,
        {"11900000001": True, "1130000001": False, "11300000001": False, None: False},
    ),
    "normalize_email": (
        text.normalize_email,
        {
            "\xa0\tANA@Example.com\N{EM SPACE}\n": "ana@example.com",
            "a b": "a b",
            " ": "",
            None: None,
        },
    ),
    "first_name": (
        text.first_name,
        {
            "ANA-MARIA SILVA": "Ana-Maria",
            "ÉRICA": "Érica",
            "D'ÁVILA": "D'Ávila",
            " ANA": "",
            None: "",
        },
    ),
    "capitalised": (
        lambda name: text.first_name(name, title_case=False),
        {"ANA-MARIA X": "Ana-maria"},
    ),
    "fold_accents": (
        text.fold_accents,
        {"proﬁsio": "PROFISIO", "Terapêutica 🌻": "TERAPEUTICA ", "ß": "", None: None},
    ),
    "parse_sheet_date": (
        dates.parse_sheet_date,
        {
            "2026-02-03 23:59:59": date(2026, 2, 3),
            "03/02/2026": date(2026, 2, 3),
            "29/02/2024": date(2024, 2, 29),
            **dict.fromkeys(
                ["31/02/2026", "3/2/2026", "2026-02-03", "2026-02-03 24:00:00"]
            ),
            **dict.fromkeys(
                [" 03/02/2026", "03/02/2026\n", "01/01/0000", "ontem", "", None]
            ),
        },
    ),
    "contains": (
        Contains("não", "TO+"),
        {"xNÃOx": True, "nao": False, "to+": True, "too": False, None: False},
    ),
    "no_terms": (StartsWith(), {"": False, "a": False}),
    "no_rules": (Labels((), default="other"), {"a": "other"}),
    "mailing_area": (
        areas.MAILING_AREA,
        {
            "fisio_INATIVA": "Fisioterapia",
            "ped_medic": "Medicina",
            None: "Outras Áreas",
        },
    ),
    "list_type": (
        areas.MAILING_LIST_TYPE,
        {"fisio_INATIVA": "inativa", "Ativa": "ativa", "x": None},
    ),
    "cart_area": (
        areas.CART_AREA,
        {
            "PROPSICOMED": "Psiquiatria",
            "PROPSICO 2": "Psicologia",
            "PROFISIO/TO": "Não identificado",
        },
    ),
    "report_channel": (
        sales.REPORT_CHANNEL,
        {
            "9186": "Receptivo",
            "9001": "Call Center",
            "r1": "Call Center",
            None: "eCommerce",
        },
    ),
    "line_channel": (
        sales.LINE_CHANNEL,
        {"9186": "Call Center", "9001": "Receptivo", "R1": "Renovacao"},
    ),
    "call_waits": (
        CALL_RECONTACT_RULE.wait_days,
        {"SEM INTERESSE - FINANCEIRO": 30, "Matrícula": 0, None: 0},
    ),
    "chat_waits": (
        CHAT_RECONTACT_RULE.wait_days,
        {"": 0, "sem tag": 15, "tag": 0, "semestre": 180, None: 10},
    ),
    "admission_mode": (
        enrollment.ADMISSION_MODE,
        {
            "75": "PROUNI",
            " 75": " 75",
            "TRANSFERÊNCIAINTERNA 2": "Transferencia Interna",
            None: None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_text_function(spark, name):
    function, expected = CASES[name]
    input_df = frame(spark, "value string", [(value,) for value in expected])
    assert dict(input_df.select("value", function("value")).collect()) == expected


def test_fold_accents_and_is_blank_match_python_unicode_handling(spark):
    characters = [chr(n) for n in range(0x20000) if not 0xD800 <= n < 0xE000]
    input_df = frame(spark, "value string", [(c,) for c in characters])
    actual = input_df.select(
        "value", text.fold_accents("value"), text.is_blank("value")
    ).toArrow()
    for character, folded, is_blank in zip(*actual.to_pydict().values()):
        # Arrow may support characters that are newer than Python's Unicode database.
        if character.isprintable() or character.isspace():
            assert folded == fold(character)
        assert is_blank == (character.isspace() and character not in "\x1c\x1d\x1e\x1f")


def test_contact_key_propagates_nulls_but_build_phone_number_skips_them(spark):
    input_df = frame(
        spark, "a string, b string", [("11", "9"), ("11", None), (None, None)]
    )
    actual = input_df.select(
        text.contact_key("a", "b"), phones.build_phone_number("a", "b")
    ).collect()
    assert actual == [("11;9", "119"), (None, "11"), (None, "")]


def test_percent_rounds_half_to_even(spark):
    pairs = [
        (part, whole) for whole in (7, 32, 800, 4000, 20_000) for part in range(60)
    ]
    pairs.append((10**13 + 1, 8 * 10**15))
    input_df = frame(spark, "part long, whole long", [*pairs, (1, 0)])
    actual = [
        value
        for (value,) in input_df.select(measures.percent("part", "whole")).collect()
    ]
    assert actual == [float(round(Fraction(100 * a, b), 2)) for a, b in pairs] + [None]


def test_timestamp_functions_ignore_session_time_zone(spark):
    # This timestamp falls in a daylight saving gap in the test session's time zone.
    timestamp = datetime(2025, 9, 28, 2, 30)
    input_df = frame(
        spark,
        "at timestamp_ntz, until timestamp_ntz",
        [(timestamp, timestamp.replace(hour=4))],
    )
    actual_df = input_df.select(
        dates.truncate_to_hour("at"),
        dates.hour_label("at"),
        dates.day_label("at"),
        dates.month_label("at"),
        dates.weekday_week_label(dates.day_of("at")),
        dates.seconds_between("at", "until"),
    )
    assert actual_df.first() == (
        timestamp.replace(minute=0),
        "02:00",
        "28/09/2025",
        "09/2025",
        "Domingo_W4",
        7200,
    )


def test_utc_to_local_applies_historical_dst_rules(spark):
    input_df = frame(
        spark,
        "at timestamp_ntz",
        [(datetime(2018, 1, 5, 12),), (datetime(2026, 1, 5, 12),)],
    )
    assert input_df.select(hour(dates.utc_to_local("at"))).collect() == [(10,), (9,)]


def test_month_arithmetic():
    assert dates.shift_months(date(2026, 5, 31), -3) == date(2026, 2, 28)
    assert dates.shift_months(date(2026, 11, 15), 2) == date(2027, 1, 15)
    starts = dates.month_starts(date(2025, 11, 2), date(2026, 1, 1))
    assert starts == [date(2025, 12, 1), date(2026, 1, 1)]
