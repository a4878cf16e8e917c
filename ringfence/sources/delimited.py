"""Executor-side parsing of a single delimited file into records.

Spark's CSV reader is unsuitable for the shared drive: it assumes the same delimiter and header for
all files, skips file names that start with an underscore, and cannot detect truncated files.
"""

import re
from collections.abc import Iterator

# Supported delimiters, in order of preference.
DELIMITERS = ";,\t|"

_LINE_PATTERN = re.compile(r"[^\n]*\n?")
_FIRST_LINE_PATTERN = re.compile(r"(?:\r?\n)*([^\n]*)")
_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'


def split_records(text: str) -> Iterator[list[str]]:
    """Yield the fields of each record, starting with the header and skipping empty lines.

    Uses the delimiter that occurs most often in the first line. Raises ValueError before yielding
    any record if a quoted field is unterminated.
    """
    delimiter = max(DELIMITERS, key=_FIRST_LINE_PATTERN.match(text)[1].count)
    quoted_fields = re.finditer(
        rf'"(?<![^{delimiter}\n]"){_QUOTED_CONTENT_PATTERN}(")?', text
    )
    if not all(field[1] for field in quoted_fields):
        raise ValueError("a quoted field never closes")

    field_pattern = re.compile(
        rf'(?:"({_QUOTED_CONTENT_PATTERN})")?((?:[^{delimiter}\r\n]+|\r(?!\n))*+)([{delimiter}]|\r?\n)?'
    )
    offset = 0
    while offset < len(text):
        line = _LINE_PATTERN.match(text, offset)[0]
        if '"' in line:
            fields, offset = _split_quoted_record(
                text, offset, field_pattern, delimiter
            )
            yield fields
        else:
            offset += len(line)
            if content := line.removesuffix("\r\n").removesuffix("\n"):
                yield content.split(delimiter)


def _split_quoted_record(
    text: str, offset: int, field_pattern: re.Pattern, delimiter: str
) -> tuple[list[str], int]:
    """Parse the possibly multiline record at `offset` and return its fields and end offset."""
    fields, terminator = [], delimiter
    while terminator == delimiter:
        field_match = field_pattern.match(text, offset)
        quoted, unquoted, terminator = field_match.groups("")
        fields.append(quoted.replace('""', '"') + unquoted)
        offset = field_match.end()
    return fields, offset
