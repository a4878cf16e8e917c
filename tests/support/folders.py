"""Helpers for inspecting a job's output files."""

import csv
import io
from pathlib import Path


def read_files(folder: Path | str) -> dict[str, bytes]:
    """Read a folder's top-level files. The dialer does not see subfolders."""
    return {
        path.name: path.read_bytes()
        for path in Path(folder).iterdir()
        if path.is_file()
    }


def parse_csv_records(
    content: bytes, encoding: str, delimiter: str = ";"
) -> list[list[str]]:
    return list(
        csv.reader(
            io.StringIO(content.decode(encoding), newline=""), delimiter=delimiter
        )
    )


def to_csv_values(values, encoding: str) -> list[str]:
    """Convert values to CSV strings. Nulls become empty and unencodable characters become `?`."""
    texts = ("" if value is None else str(value) for value in values)
    return [text.encode(encoding, "replace").decode(encoding) for text in texts]
