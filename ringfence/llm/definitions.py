"""DuckDB reference queries for the corpus results that can be expressed in plain SQL."""

from pathlib import Path

from ringfence.plans import definitions


def load_sql_definition(name: str) -> str:
    """Load a self-contained query over `documents` from sql/<name>.sql."""
    return definitions.definition(name, [Path(__file__).parent])
