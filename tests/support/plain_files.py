"""Plain Python reference parsers for shared drive files, used to validate the library's readers."""

import csv
import io
import re
import zipfile
from dataclasses import dataclass, field
from datetime import datetime
from xml.dom import minidom

import pyarrow.parquet as pq

LEAD_SHEETS = ("base_carrinho", "base_inativa", "base_ATIVA")


@dataclass
class ParsedTable:
    """A parsed file or worksheet. `header` and each row map column numbers to cell text."""

    path: str
    modified_at: datetime
    sheet: str | None
    header: dict[int, str]
    rows: dict[int, dict[int, str]]
    rejected: list[int] = field(default_factory=list)

    def cell(self, row_no: int, name: str) -> str | None:
        col_no = min(
            (n for n, text in self.header.items() if text == name), default=None
        )
        return self.rows[row_no].get(col_no)

    def cells(self):
        for row_no, row in self.rows.items():
            for col_no, value in row.items():
                yield self.path, self.sheet, row_no, col_no, self.header.get(
                    col_no
                ), value


def normalize_phone(phone: str | None) -> str | None:
    digits = "".join(c for c in phone or "" if c in "0123456789")
    return (
        digits[2:] if digits[:2] == "55" and len(digits) in (12, 13) else digits
    ) or None


def _list_visible_files(
    data_dir: str, folder: str, extensions: tuple[str, ...]
) -> list[dict]:
    files = pq.read_table(f"{data_dir}/mailing_files.parquet").to_pylist()
    return [
        file
        for file in files
        if re.fullmatch(rf"{folder}/[^.~/][^/]*", file["path"])
        and file["path"].lower().endswith(extensions)
    ]


def read_text_tables(data_dir: str) -> list[ParsedTable]:
    tables = []
    for file in _list_visible_files(data_dir, "upload", (".csv", ".txt")):
        text = file["content"].decode("latin-1")
        first_line = text.lstrip("\r\n").split("\n")[0]
        # Append a sentinel line to detect an unclosed quote, which would consume it as field text.
        stream = io.StringIO(text + "\nEND", newline="")
        delimiter = max(";,\t|", key=first_line.count)
        *records, sentinel = filter(None, csv.reader(stream, delimiter=delimiter))
        if sentinel != ["END"] or not records:
            continue
        header = {n: name.strip().lower() for n, name in enumerate(records[0], 1)}
        table = ParsedTable(file["path"], file["modified_at"], None, header, {})
        for row_no, record in enumerate(records[1:], 1):
            if len(record) > len(header):
                table.rejected.append(row_no)
            elif any(record):
                table.rows[row_no] = {
                    n: value for n, value in enumerate(record, 1) if value
                }
        tables.append(table)
    return tables


def read_workbook_tables(data_dir: str, folder: str) -> list[ParsedTable]:
    tables, has_leads = [], folder == "builder"
    for file in _list_visible_files(
        data_dir, folder, (".xlsx", ".xlsm") if has_leads else (".xlsx",)
    ):
        if not zipfile.is_zipfile(io.BytesIO(file["content"])):
            continue
        sheets = _read_sheets(zipfile.ZipFile(io.BytesIO(file["content"])))
        sheet_names = (
            [n for n in sheets if n in LEAD_SHEETS] if has_leads else list(sheets)[:1]
        )
        for name in sheet_names:
            header = {
                n: text.strip().lower() for n, text in sheets[name].pop(0, {}).items()
            }
            tables.append(
                ParsedTable(
                    file["path"], file["modified_at"], name, header, sheets[name]
                )
            )
    return tables


def _read_sheets(workbook: zipfile.ZipFile) -> dict[str, dict[int, dict[int, str]]]:
    def read_elements(member, tag):
        exists = member in workbook.namelist()
        return (
            minidom.parseString(workbook.read(member)).getElementsByTagName(tag)
            if exists
            else []
        )

    def get_text(element, tag):
        return "".join(
            n.data for e in element.getElementsByTagName(tag) for n in e.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in read_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = read_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheets = {}
    for sheet in read_elements("xl/workbook.xml", "sheet"):
        rows = sheets[sheet.getAttribute("name")] = {}
        for cell in read_elements("xl/" + targets[sheet.getAttribute("r:id")], "c"):
            col_letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                26**n * (ord(c) - 64) for n, c in enumerate(reversed(col_letters))
            )
            value = get_text(cell, "v") or get_text(cell, "t")
            if value := (
                shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
            ):
                rows.setdefault(int(row_no) - 1, {})[col_no] = value
    return sheets


def read_uploaded_tables(data_dir: str) -> list[ParsedTable]:
    return sorted(
        read_text_tables(data_dir) + read_workbook_tables(data_dir, "upload"),
        key=lambda t: t.path,
    )


def expected_in_flight_rows(data_dir: str) -> list[tuple]:
    first_row_by_phone = {}
    for table in read_uploaded_tables(data_dir):
        for row_no in sorted(table.rows):
            if phone := normalize_phone(table.cell(row_no, "fone_1")):
                details = [
                    table.cell(row_no, n)
                    for n in ("e_mail", "fone_2", "data_importa__o")
                ]
                first_row_by_phone.setdefault(
                    phone, (phone, *details, table.path.removeprefix("upload/"))
                )
    return list(first_row_by_phone.values())
