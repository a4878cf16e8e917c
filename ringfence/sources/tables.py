"""Load input tables from a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ringfence.concurrency import run_concurrently
from ringfence.errors import MissingInputError
from ringfence.operators.columns import conform_to_schema
from ringfence.sinks.datasets import resolve_current_version
from ringfence.sources.schemas import SCHEMAS
from ringfence.storage import Folder


def _table(name: str) -> property:
    return property(lambda tables: tables.load(name))


class Tables:
    """The call center's input tables, loaded lazily from <data_dir>/<name>.parquet.

    A DataFrame passed by keyword overrides the table of that name, so inputs can come from a
    catalog, the warehouse or the shared drive. A missing table or column raises an error rather
    than being treated as empty, because a mailing must not be built without its suppression inputs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **overrides: DataFrame
    ):
        unknown_tables = sorted(set(overrides) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self._data_dir = data_dir
        self._given = overrides
        self._loaded: dict[str, DataFrame] = {}

    calls = _table("calls")
    chat_tickets = _table("chat_tickets")
    applicants = _table("applicants")
    leads = _table("leads")
    blacklist = _table("blacklist")
    mailing_files = _table("mailing_files")
    buyers = _table("buyers")
    purchases = _table("purchases")
    purchase_items = _table("purchase_items")
    products = _table("products")
    subscriptions = _table("subscriptions")
    payments = _table("payments")

    def load(self, name: str) -> DataFrame:
        """Return the named table, conformed to its declared schema."""
        if name not in self._loaded:
            raw_df = self._given[name] if name in self._given else self._read(name)
            self._loaded[name] = conform_to_schema(raw_df, SCHEMAS[name], name)
        return self._loaded[name]

    def require(self, *names: str) -> "Tables":
        """Load the named tables concurrently to fail fast if any is missing."""
        run_concurrently(self.spark, (partial(self.load, name) for name in names))
        return self

    def _read(self, name: str) -> DataFrame:
        if self._data_dir is None:
            raise MissingInputError(
                f"table {name} was not given, and there is no data folder"
            )
        folder = resolve_current_version(
            Folder(self.spark, f"{self._data_dir}/{name}.parquet")
        )
        if not folder.exists():
            raise MissingInputError(
                f"table {name} is missing: {folder.uri} does not exist"
            )
        return self.spark.read.parquet(folder.uri)


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
