"""Base classes for streaming jobs: query startup, micro-batch writes and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringfence.rules.scopes import RUN_DATE
from ringfence.session import default_settings
from ringfence.sinks.stored_tables import KeyedTable
from ringfence.sources.tables import Tables
from ringfence.storage import scratch_space, get_parallelism
from ringfence.streaming.ledger import Ledger

# State grows with the number of phones, so use RocksDB to keep it off the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in `output_dir`.

    Restarting with the same directory resumes without losing or duplicating rows. `static` holds
    the job's lookup tables.
    """

    # Source table names, in the order `start` expects their streams.
    inputs: tuple[str, ...] = ("calls",)

    def __init__(self, static: Tables, output_dir: str, as_of: date = RUN_DATE):
        self.static = static
        self.spark = static.spark
        self.output_dir = output_dir
        self.as_of = as_of

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch from `prepare` to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def ledger(self, schema: str, name: str = "seen") -> Ledger:
        """Return the named day-partitioned ledger. The default one tracks rows already seen."""
        return Ledger(self.spark, f"{self.output_dir}/{name}", schema)

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger every `interval` (e.g. "1 minute") if set."""

        def store_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark):
                self.store(batch_df, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(store_batch)
        )
        # Each shuffle partition opens its own state store, and the count is fixed on the first run.
        settings = {
            **STATE_STORE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
        }
        with default_settings(self.spark, settings):
            return writer.start()


class UpsertJob(StreamJob):
    """A job that upserts into a single keyed table as the last step of each micro-batch."""

    schema: str
    keys: Sequence[str]

    @cached_property
    def table(self) -> KeyedTable:
        path = f"{self.output_dir}/table"
        return KeyedTable(self.spark, path, self.schema, self.keys, snapshot_every=None)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a new micro-batch to the table. By default, upsert its rows unchanged."""
        self.table.apply(batch_df, batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            # A replayed batch must still be evaluated so that Spark rebuilds the upstream state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.update(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
