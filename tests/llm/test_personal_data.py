import random
import re

from pyspark.sql.functions import col

from ringfence.llm.personal_data import find_personal_data
from ringfence.llm.spans import redact
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents,
    prose,
    with_clashing_columns,
)


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def is_ip(text: str) -> bool:
    return all(float(octet) <= 255 for octet in text.split("."))


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", is_ip),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def test_parsers_match_reference_regexes(spark):
    # Fragments of synthetic addresses and numbers, concatenated at random.
    fragments = [
        *"@.+- ()0159aé😀\n",
        "4111 1111 1111 1111",
        "a@b.c",
        "10.0.",
        "256",
        "+1 (555) 010",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(6_000)
    ]
    texts += [
        f"{prose(100_000, 1)} last@example.com",
        "0" * 5_000 + "1.2.3.4",
        "+1 " * 20_000,
    ]
    seen_kinds = set()
    for row in find_personal_data(make_documents(spark, texts)).collect():
        expected = [
            (kind, *match.span())
            for kind, (pattern, is_valid) in PATTERNS.items()
            for match in re.finditer(pattern, row.text)
            if is_valid(match[0])
        ]
        assert [tuple(span) for span in row.personal_data] == expected, row.text
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(PATTERNS)


def test_detects_contextual_pii_and_ignores_near_misses(spark):
    # All values are synthetic; the IBAN is the example from the IBAN standard.
    cases = {
        "write to ann.lee [at] example.org.": [
            ("masked_email", "ann.lee [at] example.org")
        ],
        "Tel: (011) 5555-0100, ask": [("local_phone", "(011) 5555-0100")],
        "at ftp://ann:opensesame@host/x": [("login", "ann:opensesame")],
        "IBAN GB82 WEST 1234 5698 7654 32 TODAY": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "her Account no.: 0012-345678 is": [("account", "0012-345678")],
        "passport number is XK1234567.": [("identity", "XK1234567")],
        "lives at 221B Old Baker Street, and": [("address", "221B Old Baker Street")],
        "na Rua 7 de Setembro, 100.": [("address", "Rua 7 de Setembro, 100")],
        "IBAN GB82 WEST 1234 5698 7654 33": [],
        "see https://example.org/a and the hotel: 12345678": [],
        "accounting 12345678, the account 2020-01-31, account 42": [],
        "in 12 the street was the High Street, or the Rua Nova": [],
    }
    for row in find_personal_data(make_documents(spark, cases)).collect():
        assert [
            (s.kind, row.text[s.start : s.end]) for s in row.personal_data
        ] == cases[row.text]


def test_redaction_merges_overlapping_spans(spark):
    pii_df = find_personal_data(
        make_documents(spark, ["😀 a@10.0.0.1 é 10.0.0.2", "clean", None])
    )
    redacted = pii_df.select(redact(col("text"), col("personal_data"), "*")).collect()
    assert [row[0] for row in redacted] == ["😀 * é *", "clean", None]


def test_handles_edge_case_rows_and_empty_table(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS), "personal_data")
    rows = find_personal_data(docs).collect()
    assert [row.personal_data for row in rows] == [[]] * len(EDGE_CASE_ROWS)
    assert_clashing_columns_kept(rows)
    assert find_personal_data(make_documents(spark, [])).collect() == []
