"""Reference DuckDB SQL for each result, as of the default run date.

The queries define the expected output without regard to performance, and the tests compare the
Spark jobs against them. A file can declare dependencies by starting with "-- uses: a, b".
"""

import re
from collections.abc import Sequence
from pathlib import Path

PLANS_DIR = Path(__file__).parent


def definition(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Load sql/<name>.sql from this package or `extra_dirs`, inlining its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        paths = [
            path
            for root in (PLANS_DIR, *extra_dirs)
            for path in root.glob(f"**/sql/{cte_name}.sql")
        ]
        if not paths:
            raise KeyError(f"no SQL is named {cte_name}")
        sql = paths[0].read_text(encoding="utf-8")
        uses_match = re.match(r"-- uses: (.+)", sql)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
