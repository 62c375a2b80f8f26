"""Full-table reads and writes against a SQL warehouse: either a JDBC database or the session catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.scratch import materialized

SETTINGS_PREFIX = "spark.tripmart.sync."

# Default limits on concurrent connections and rows per round trip.
_JDBC_DEFAULTS = {"numPartitions": "16", "batchsize": "10000", "fetchsize": "10000"}

_JDBC_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class SqlTable:
    """A table name and its connection options.

    ``connection`` holds Spark JDBC options: ``url``, ``user``, ``password``, and ``partitionColumn``
    with its bounds to read a large table in parallel. If it is empty, the session catalog is used.
    """

    name: str
    connection: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> SqlTable | None:
        """The table named by ``spark.tripmart.sync.table``, with the other ``sync.*`` settings as options."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if options and "table" not in options:
            raise ValueError(
                f"{SETTINGS_PREFIX}table must be set along with the connection"
            )
        return cls(options.pop("table"), options) if options else None

    def replace(self, df: DataFrame) -> None:
        """Create or overwrite the table.

        Over JDBC, a task that fails just after committing inserts duplicate rows when it is retried.
        The row count is therefore validated, and the write is retried on a mismatch.
        """
        if not self.connection:
            df.write.saveAsTable(self.name, mode="overwrite")
            return
        with materialized(df) as materialized_df:
            expected_count = materialized_df.count()
            for _ in range(_JDBC_MAX_ATTEMPTS):
                materialized_df.write.save(
                    format="jdbc", mode="overwrite", **self._jdbc_options()
                )
                if self.read(df.sparkSession).count() == expected_count:
                    return
        raise RuntimeError(
            f"{self.name} does not hold the {expected_count} rows that were written to it"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table by name."""
        if self.connection:
            return spark.read.load(format="jdbc", **self._jdbc_options())
        return spark.table(self.name)

    def _jdbc_options(self) -> dict[str, str]:
        return {
            **_JDBC_DEFAULTS,
            **self.connection,
            "dbtable": self.name,
            "preferTimestampNTZ": "true",
        }
