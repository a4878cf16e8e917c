"""Helpers for comparing Spark results with DuckDB results or expected rows."""

import math
import unicodedata
from functools import cache

import duckdb
import pyarrow as pa

from ringfence.sources.schemas import SCHEMAS
from tests.support.plain_files import expected_in_flight_rows


def fold(text: str) -> str:
    return (
        unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode().upper()
    )


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables and two helper tables SQL cannot compute."""
    db = duckdb.connect()
    for table in SCHEMAS:
        db.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)

    in_flight_rows = expected_in_flight_rows(data_dir)
    db.register(
        "in_flight_list",
        pa.table(
            {
                "fone_1": [row[0] for row in in_flight_rows],
                "file_name": [row[-1] for row in in_flight_rows],
            }
        ),
    )
    programs = db.sql(
        "SELECT DISTINCT programa FROM leads WHERE programa NOT NULL"
    ).fetchall()
    texts = [text for (text,) in programs]
    db.register(
        "folded_texts", pa.table({"programa": texts, "folded": list(map(fold, texts))})
    )
    return db


def _sort_key(row) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, which must be non-empty."""
    expected = database(data_dir).sql(sql).to_arrow_table()
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert expected.num_rows > 0, "the data does not exercise this query"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
