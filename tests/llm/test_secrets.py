"""Tests for secret detection. All keys and passwords are dummy or randomly generated values."""

import random
import re

import numpy as np
from pyspark.sql.functions import col

from ringfence.llm import randomness
from ringfence.llm.secrets import calibrate_thresholds, find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_kept,
    make_documents,
    prose,
    with_clashing_columns,
)

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = (
    ("assign", rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", r"()(AKIA[A-Z0-9]+)", 20),
    ("hex", r"()([0-9a-f]+)", 24),
)
NAME_PARTS = "get set user Http request Handler 2 v1 utf8 Base64 config Manager 404 Id List".split()


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return [
        "".join(rng.choices(randomness.ALPHABETS[encoding], k=length))
        for _ in range(count)
    ]


def random_identifiers(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        rng.choice(["", "_", "/"]).join(rng.choices(NAME_PARTS, k=7))
        for _ in range(count)
    ]


def test_patterns_match_reference_regexes(spark):
    fragments = [
        *"\"':= é😀\nſ",
        "token",
        "API_Key",
        "ecret",
        "AKIA",
        "0123456789AB",
        "abcdef012345",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3_000)
    ]
    texts += [f"{prose(100_000, 1)} passwd=opensesame", "token: opensesame, " * 20_000]
    seen_kinds = set()
    for row in find_secrets(make_documents(spark, texts)).collect():
        expected = sorted(
            (match.start(), rank, kind, match.end())
            for rank, (kind, pattern, min_length) in enumerate(PATTERNS)
            for match in re.finditer(pattern, row.text)
            if len(match[2]) >= min_length
        )
        actual = [tuple(span) for span in row.secrets if span.kind != "random"]
        assert actual == [
            (kind, start, end) for start, _, kind, end in expected
        ], row.text
        seen_kinds.update(kind for kind, _, _ in actual)
    assert len(seen_kinds) == len(PATTERNS)


def test_random_tokens_have_uniform_p_values_in_every_encoding(spark):
    tokens = [t for name in randomness.ALPHABETS for t in random_tokens(name, 40, 400)]
    encoding = randomness.detect_encoding(col("text"))
    rows = (
        make_documents(spark, tokens)
        .select(randomness.combined_p_value(col("text"), encoding))
        .collect()
    )
    for p_values in np.reshape(rows, (-1, 400)):
        assert np.mean(p_values < 0.01) < 0.04 and 0.35 < np.mean(p_values < 0.5) < 0.65


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = {
        "symbols": "aZ3aaZZ3Za3aZaZZa3aaZ3ZZaa",
        "classes": "qwhzjxkvbnmdlrtpfgcysoeuiA",
        "runs": "QWHZJXKVBNMDlrtpfgcysoeu7391",
        "serial": "0123456789abcdeffedcba9876543210",
    }
    results = randomness.run_randomness_tests(
        col("text"), randomness.detect_encoding(col("text"))
    )
    rows = make_documents(spark, tokens.values()).select(results).collect()
    assert all(row[0][name] < 1e-4 for row, name in zip(rows, tokens))


def test_false_discovery_rate_is_low_and_thresholds_vary_by_length(spark):
    keys = [*random_tokens("base62", 24, 100), *random_tokens("base62", 80, 300)]
    docs = make_documents(
        spark, [f"use {token}, then" for token in keys + random_identifiers(3_000)]
    )
    flagged = [row.doc_id for row in find_secrets(docs).collect() if row.secrets]
    true_positives = sum(doc_id < len(keys) for doc_id in flagged)
    assert true_positives >= 0.97 * len(keys) and true_positives >= 0.93 * len(flagged)
    strict = calibrate_thresholds(docs, 0.01)
    lenient = calibrate_thresholds(docs, 0.5)
    assert strict["base62/4"] > lenient["base62/4"] and len(set(strict.values())) > 1


def test_redacts_secrets_and_preserves_edge_case_rows(spark):
    secret_row = (
        1,
        f"😀 token = 'abcdef012345abcdef012345', {random_tokens('base64', 44, 1)[0]}.",
    )
    docs = with_clashing_columns(
        make_documents(spark, [secret_row, *EDGE_CASE_ROWS]), "secrets"
    )
    assert [len(row.secrets) for row in find_secrets(docs).collect()] == [3] + [
        0
    ] * len(EDGE_CASE_ROWS)
    redacted_df = redact_secrets(docs, "*")
    rows = redacted_df.collect()
    assert [(row.doc_id, row.text) for row in rows] == [
        (1, "😀 *', *."),
        *EDGE_CASE_ROWS,
    ]
    assert redacted_df.columns == docs.columns
    assert_clashing_columns_kept(rows)


def test_scan_avoids_python_udfs_and_shuffles_and_handles_empty_table(spark):
    docs = spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    redacted_df = redact_secrets(docs)
    assert redacted_df.collect() == []
    plan = redacted_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
