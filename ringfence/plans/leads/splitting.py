"""Split large lists into files sized for the dialer or messaging tool, preserving row order."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, struct

from ringfence.concurrency import run_concurrently
from ringfence.functions.text import as_column
from ringfence.operators.batching import PartSize, at_most_parts, batch, target_size
from ringfence.operators.columns import require_columns
from ringfence.rules.sheets import ALL_SHEETS, Sheet
from ringfence.sinks.csv_files import COMMA_UTF8, SEMICOLON_LATIN1, Dialect
from ringfence.sinks.named_files import write_named_files
from ringfence.storage import materialize

DIALER_TARGET_ROWS = 400
MESSAGE_FILES = 10


def split_table(
    df: DataFrame,
    order_by: Sequence[Column | str],
    part_size: PartSize,
    output_dir: str,
    prefix: str,
    dialect: Dialect,
) -> DataFrame:
    """Write `df` as <prefix>_V<rows>_pt<n>.csv files and return the manifest.

    Rows are sorted by `order_by`, which must uniquely identify each row.
    """
    sort_keys = [as_column(key).alias(f"key_{n}") for n, key in enumerate(order_by)]
    keyed_rows = materialize(df.select(struct("*").alias("row"), *sort_keys))
    file_name = format_string("%s_V%d_pt%d.csv", lit(prefix), "part_rows", "part")
    batched = batch(keyed_rows, [], keyed_rows.columns[1:], part_size)
    return write_named_files(
        batched.select(
            "row.*", col("position").alias("_position"), file_name.alias("_file_name")
        ),
        output_dir,
        columns=df.columns,
        order="_position",
        dialect=dialect,
        export=f"split-{prefix}",
        name="_file_name",
    )


def split_dialer_lists(
    leads: DataFrame,
    output_dir: str,
    sheets: Sequence[Sheet] = ALL_SHEETS,
    target_rows: int = DIALER_TARGET_ROWS,
) -> DataFrame:
    """Write each sheet as evenly sized files of at least `target_rows`; return file assignments."""
    require_columns(
        leads, (column for sheet in sheets for column in sheet.columns), "leads"
    )
    selected_leads = leads.filter(col("sheet").isin([sheet.name for sheet in sheets]))
    file_name = format_string("%s_V%d_pt%d.csv", "sheet", "part_rows", "part")
    batched = materialize(
        batch(
            selected_leads, ["sheet"], ["row_id"], target_size(target_rows)
        ).withColumn("file_name", file_name)
    )

    def write_sheet(sheet: Sheet) -> None:
        write_named_files(
            batched.filter(col("sheet") == sheet.name),
            output_dir,
            columns=sheet.columns,
            order="position",
            dialect=SEMICOLON_LATIN1,
            export=f"split-{sheet.name}",
        )

    run_concurrently(
        leads.sparkSession, (partial(write_sheet, sheet) for sheet in sheets)
    )
    return batched.select("row_id", "sheet", "position", "part", "file_name")


def split_message_list(
    contacts: DataFrame,
    output_dir: str,
    prefix: str = "mensagens",
    max_files: int = MESSAGE_FILES,
) -> DataFrame:
    """Write phones and names in row_id order to at most `max_files` files; return their rows."""
    file_name = format_string("%s_v%d_pt%d.csv", lit(prefix), "part_rows", "part")
    batched = materialize(
        batch(contacts, [], ["row_id"], at_most_parts(max_files)).select(
            "row_id",
            "phone",
            "name",
            "position",
            col("part").cast("int"),
            file_name.alias("file_name"),
        )
    )
    write_named_files(
        batched,
        output_dir,
        columns=["phone", "name"],
        order="position",
        dialect=COMMA_UTF8,
        export=f"split-{prefix}",
    )
    return batched
