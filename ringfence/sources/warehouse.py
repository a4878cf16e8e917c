"""Parallel reads from the relational warehouse over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col

from ringfence.errors import MissingInputError
from ringfence.operators.filters import filter_scope
from ringfence.rules.scopes import RUN_DATE, Scope
from ringfence.sinks.datasets import publish

SETTINGS_PREFIX = "spark.ringfence.warehouse."
STATEMENT_TIMEOUT_SECONDS = 600
FETCH_SIZE = 10_000

_TIMESTAMP_NTZ = "timestamp_ntz"


@dataclass(frozen=True)
class Warehouse:
    """A database connection: `options` are Spark's JDBC options, such as url, user and password."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Warehouse":
        """Create a connection from the session's spark.ringfence.warehouse.* settings."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            raise MissingInputError(
                f"set {SETTINGS_PREFIX}url to the warehouse's JDBC address"
            )
        return cls(spark, options)

    def read(
        self,
        table: str,
        split_column: str,
        scope: Scope | None = None,
        as_of: date = RUN_DATE,
        connections: int = 8,
    ) -> DataFrame:
        """Read a table, view or aliased subquery over parallel JDBC connections.

        The read is range-partitioned on the integer `split_column`, using its bounds within the
        scope's date range. The first and last partitions are open-ended and the first includes
        nulls, so no rows are lost. The `scope` filter is pushed down to the database.
        """
        # Read timestamps as strings, because JDBC converts them using the machine's time zone.
        ts_cols = [
            name
            for name, dtype in self._reader(table).load().dtypes
            if dtype == _TIMESTAMP_NTZ
        ]
        custom_schema = ", ".join(f"`{name}` STRING" for name in ts_cols)
        first_day = scope and scope.first_day(as_of)
        since = (
            f"{first_day} 00:00:00"
            if first_day and scope.time_column in ts_cols
            else first_day
        )
        where_clause = (
            f" WHERE {_quote_identifier(scope.time_column)} >= '{since}'"
            if since
            else ""
        )
        partition_options = self._split_options(
            table + where_clause, split_column, connections
        )
        df = (
            self._reader(table)
            .options(customSchema=custom_schema, **partition_options)
            .load()
        )
        if since:
            df = df.filter(col(scope.time_column) >= since)
        df = df.withColumns({name: col(name).cast(_TIMESTAMP_NTZ) for name in ts_cols})
        return df if scope is None else filter_scope(df, scope, as_of)

    def _split_options(
        self, source: str, column: str, connections: int
    ) -> dict[str, str | int]:
        quoted = _quote_identifier(column)
        bounds_query = (
            f"(SELECT MIN({quoted}) AS low, MAX({quoted}) AS high FROM {source}) bounds"
        )
        lower_bound, upper_bound = self._reader(bounds_query).load().first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": column,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": connections,
        }

    def _reader(self, table: str) -> DataFrameReader:
        return (
            self.spark.read.format("jdbc")
            .options(queryTimeout=STATEMENT_TIMEOUT_SECONDS, fetchsize=FETCH_SIZE)
            .options(**self.options)
            .options(dbtable=table, preferTimestampNTZ=True)
        )


def _quote_identifier(column: str) -> str:
    return '"{}"'.format(column.replace('"', '""'))


def extract_table(
    warehouse: Warehouse,
    table: str,
    output_dir: str,
    *,
    split_column: str,
    scope: Scope | None = None,
    as_of: date = RUN_DATE,
    connections: int = 8,
) -> DataFrame:
    """Extract a warehouse table, optionally filtered by `scope`, to <output_dir>/<table>.parquet.

    The extract is published atomically, so a failed read leaves the previous version in place.
    """
    df = warehouse.read(table, split_column, scope, as_of, connections)
    return publish(df, f"{output_dir}/{table}.parquet")
