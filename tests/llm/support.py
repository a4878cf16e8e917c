"""Helpers for small test corpora. All texts, names, numbers and credentials are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support.tables import frame

_SYLLABLES = (
    "an ber co di el fo gu hal in jo ka lum me nor op pa qui ros su tel".split()
)
_FUNCTION_WORDS = "the of and to in a is it".split()

# Null and blank texts, a duplicate row, an ID shared by two texts, null IDs and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "twice the same row"),
    (9004, "twice the same row"),
    (9005, "one id"),
    (9005, "for two texts"),
    (None, "no id at all"),
    (None, None),
    (-1, "﻿École 😀 naïve space\x00nul\x1cfile İstanbul ǅ 中文 line"),
]
# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = "block bucket class count label length node others result row_key seed value".split()


def random_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    """Generate `count` words of text, with twelve words per sentence and three sentences per line."""
    words = random_words(count, seed)
    sentences = [
        " ".join(words[n : n + 12]).capitalize() + "." for n in range(0, count, 12)
    ]
    return "\n".join(
        " ".join(sentences[n : n + 3]) for n in range(0, len(sentences), 3)
    )


def junk(count: int, seed: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy or pipe-separated like a navigation menu."""
    corrupt_word = (
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w}$$$",
        lambda w: f"{w} |",
    )[seed % 3]
    return " ".join(map(corrupt_word, random_words(count, seed)))


def make_documents(spark, rows):
    """Build a DataFrame from (doc_id, text) tuples or plain texts, which use their index as ID."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return frame(spark, "doc_id long, text string", rows)


def make_labels(spark, column: str, labels):
    return frame(spark, f"doc_id long, {column} int", labels)


def with_clashing_columns(df, *output_cols: str):
    return df.withColumns(
        {name: lit("mine") for name in (*CLASHING_COLUMNS, "a.b", *output_cols)}
    )


def assert_clashing_columns_kept(rows) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in (*CLASHING_COLUMNS, "a.b")
    )
