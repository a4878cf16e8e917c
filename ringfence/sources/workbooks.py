"""Executor-side parsing of a single .xlsx or .xlsm workbook, with cell values read as strings."""

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree

# (row number, cell values starting at column A). Empty cells are None.
SheetRow = tuple[int, list[str | None]]

MAX_COLUMNS = 16_384


def read_sheets(
    content: bytes, names: Sequence[str] | None
) -> dict[str, list[SheetRow]]:
    """Return the rows of each named sheet that exists. Defaults to the first sheet in tab order."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        paths = _read_sheet_paths(archive)
        selected = (
            [next(iter(paths))] if names is None else [n for n in names if n in paths]
        )
        shared_strings = _read_shared_strings(archive)
        return {
            name: list(_rows(archive.open(paths[name]), shared_strings))
            for name in selected
        }


def _read_sheet_paths(archive: zipfile.ZipFile) -> dict[str, str]:
    """Map each sheet name to its path in the archive, in tab order."""
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): rel.get("Target") for rel in relationships}
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    paths = {}
    for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
        rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        paths[sheet.get("name")] = posixpath.normpath(
            posixpath.join("/xl", targets[rel_id])
        )[1:]
    return paths


def _read_shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    return [
        _extract_text(item)
        for item in ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
    ]


def _extract_text(element: ElementTree.Element) -> str:
    """Return the text of a string element, concatenating any rich text runs."""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _extract_text(child)
        for child in element
        if child.tag.endswith(("}t", "}r", "}is"))
    )


def _rows(sheet: IO[bytes], shared_strings: list[str]) -> Iterator[SheetRow]:
    row_no = 0
    for _, row in ElementTree.iterparse(sheet):
        if not row.tag.endswith("}row"):
            continue
        row_no = int(row.get("r", row_no + 1))
        cells, col_no = [], 0
        for cell in row:
            col_no = (
                _parse_column_number(cell.get("r")) if cell.get("r") else col_no + 1
            )
            cells += [None] * (col_no - len(cells))
            cells[col_no - 1] = _parse_cell_value(cell, shared_strings) or None
        row.clear()
        yield row_no, cells


def _parse_column_number(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    if not 1 <= col_no <= MAX_COLUMNS:
        raise ValueError(f"no cell is at {cell_ref}")
    return col_no


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return _extract_text(cell)
    raw_value = next((child.text for child in cell if child.tag.endswith("}v")), None)
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)]
    if raw_value and cell_type == "n" and "e" in raw_value.lower():
        return format(Decimal(raw_value), "f")
    return raw_value
