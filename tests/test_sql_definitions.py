"""Check that every query with a SQL definition returns the same result as that SQL."""

from functools import partial

import pyarrow.parquet as pq
import pytest

from ringfence.catalog import named_queries
from ringfence.concurrency import run_concurrently
from ringfence.plans.definitions import PLANS_DIR, definition
from ringfence.sources.schemas import SCHEMAS
from tests.support.compare import assert_matches_sql
from tests.support.tables import make_arrow_table

QUERIES = named_queries()


def run_queries(spark, data_dir: str, names: list[str]) -> dict:
    """Return results by query name. Queries run concurrently, as one leaves most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    return dict(
        zip(
            names, run_concurrently(spark, (partial(run_query, name) for name in names))
        )
    )


@pytest.mark.parametrize(
    "subject", sorted(path.parent.name for path in PLANS_DIR.glob("*/sql"))
)
def test_queries_match_their_sql(spark, data_dir, subtests, subject):
    names = [
        path.stem
        for path in PLANS_DIR.glob(f"{subject}/sql/*.sql")
        if path.stem in QUERIES
    ]
    assert names
    for name, result in run_queries(spark, data_dir, names).items():
        with subtests.test(name):
            assert_matches_sql(result, data_dir, definition(name))


def test_every_query_runs_on_empty_tables(spark, tmp_path):
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), tmp_path / f"{name}.parquet")
    results = run_queries(spark, str(tmp_path), list(QUERIES))
    assert [name for name, rows in results.items() if len(rows)] == [
        "export_screened_lists"
    ]
