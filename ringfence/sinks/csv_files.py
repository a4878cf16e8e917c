"""CSV dialects accepted by the dialer and the messaging tool."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, expr, lit
from pyspark.sql.types import StructType

from ringfence.errors import MissingInputError
from ringfence.storage import Folder

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class Dialect:
    """A CSV delimiter and encoding. Characters that cannot be encoded are written as `?`.

    All dialects use LF line endings and write nulls and empty strings as empty fields. Fields
    containing the delimiter, a quote or a line break are quoted, with embedded quotes doubled.
    """

    name: str
    delimiter: str
    encoding: str
    prefix: str = ""

    def encode(self, text: str) -> bytes:
        return text.encode(self.encoding, errors="replace")

    def header(self, columns: Sequence[str]) -> bytes:
        """Return the encoded header line, including any prefix such as a BOM."""
        return self.encode(self.prefix + self.delimiter.join(columns) + "\n")

    def line(self, columns: Sequence[str]) -> Column:
        """Return an expression that formats `columns` as a newline-terminated CSV record."""
        special_chars = [
            f"char({ord(character)})" for character in f'{self.delimiter}"\r\n'
        ]

        def format_field(name: str) -> Column:
            text = f"CAST(`{name}` AS STRING)"
            needs_quotes = " OR ".join(
                f"contains({text}, {character})" for character in special_chars
            )
            quoted = f"""concat('"', replace({text}, '"', '""'), '"')"""
            return expr(f"if({needs_quotes}, {quoted}, coalesce({text}, ''))")

        return concat(concat_ws(self.delimiter, *map(format_field, columns)), lit("\n"))

    def options(self) -> dict[str, str | bool]:
        """Return the Spark CSV reader and writer options for this dialect."""
        return {
            "header": True,
            "sep": self.delimiter,
            "encoding": self.encoding,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


SEMICOLON_LATIN1 = Dialect("semicolon_latin1", ";", "ISO-8859-1")
SEMICOLON_UTF8_BOM = Dialect("semicolon_utf8_bom", ";", "UTF-8", prefix=BYTE_ORDER_MARK)
SEMICOLON_UTF8 = Dialect("semicolon_utf8", ";", "UTF-8")
COMMA_UTF8 = Dialect("comma_utf8", ",", "UTF-8")
DIALECTS = (SEMICOLON_LATIN1, SEMICOLON_UTF8_BOM, SEMICOLON_UTF8, COMMA_UTF8)
DIALECTS_BY_NAME = {dialect.name: dialect for dialect in DIALECTS}


def write_csv(df: DataFrame, path: str, dialect: Dialect) -> None:
    """Write a new folder of CSV files, each with its own header."""
    first_column = df.columns[0]
    prefixed = df.withColumnRenamed(first_column, dialect.prefix + first_column)
    prefixed.write.options(**dialect.options(), lineSep="\n", emptyValue="").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    dialect: Dialect,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files with LF or CRLF line endings.

    Types are never inferred: without a schema, every column is a string. Spark skips files whose
    names start with an underscore, so they raise an error here; read them with `sources.drive`.
    """
    source = Folder(spark, path)
    for name in (source.name, *source.names()):
        if name.startswith("_") and name.lower().endswith((".csv", ".txt")):
            raise MissingInputError(
                f"{name} cannot be read as CSV while its name starts with _"
            )
    return spark.read.options(**dialect.options(), multiLine=True).csv(
        path, schema=schema
    )
