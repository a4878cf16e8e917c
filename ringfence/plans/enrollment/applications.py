"""Track the latest state of each application from extracts that may contain out-of-order updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ringfence.concurrency import run_concurrently
from ringfence.operators.ranking import latest_per_key
from ringfence.sinks.stored_tables import KeyedTable
from ringfence.sources.schemas import SCHEMAS

PRIMARY_KEY = "subscription_id"


def current_applications(applicants: DataFrame) -> DataFrame:
    """Return the row with the latest activity per application, breaking ties by highest row_id."""
    return latest_per_key(
        applicants.dropna(subset=PRIMARY_KEY),
        [PRIMARY_KEY],
        "last_activity_at",
        "row_id",
    )


class ApplicationStore:
    """A persistent table with one row per application, plus a quarantine table for null keys."""

    def __init__(self, spark: SparkSession, path: str):
        schema = SCHEMAS["applicants"].toDDL()
        self._current = KeyedTable(spark, f"{path}/current", schema, [PRIMARY_KEY])
        self._quarantine = KeyedTable(spark, f"{path}/quarantine", schema, ["row_id"])

    def merge(self, extract: DataFrame) -> None:
        """Upsert applications from an extract, keeping the stored row if it is newer.

        The merge is idempotent and does not depend on the order of the extracts.
        """
        extract = extract.select(*SCHEMAS["applicants"].names)
        run_concurrently(
            extract.sparkSession,
            [
                lambda: self._quarantine.apply(
                    extract.filter(col(PRIMARY_KEY).isNull())
                ),
                lambda: self._current.merge(
                    extract.dropna(subset=PRIMARY_KEY), current_applications
                ),
            ],
        )

    def read(self) -> DataFrame:
        return self._current.read()

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()
