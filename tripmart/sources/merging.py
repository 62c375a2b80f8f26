"""Merge-on-read tables, which ingest batches without rewriting existing data."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.warehouse import Transaction, Table, Warehouse

COMPACTED_COLUMN = "compacted"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of partial rows that ``merge`` reduces to one row per key, such as a sum or the latest value.

    ``merge`` must preserve the input columns and be commutative and associative.
    It defaults to the identity function, for append-only tables.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame] = lambda df: df

    def fed_by(self, warehouse: Warehouse) -> str | None:
        """Return the name of the job registered as the table's writer, if any."""
        return warehouse.note(f"fed_by:{self.table.name}")

    def claim(self, txn: Transaction, job_name: str) -> None:
        """Register a job as the table's only writer. Raises ``ValueError`` if another job is registered."""
        if (writer_job := self.fed_by(txn.warehouse)) is None:
            txn.notes[f"fed_by:{self.table.name}"] = job_name
        elif writer_job != job_name:
            raise ValueError(
                f"{self.table.name} is fed by another job, and would get its rows twice"
            )

    def add(self, txn: Transaction, partials_df: DataFrame) -> None:
        """Upsert a batch. The cost scales with the batch size rather than the table size."""
        txn.append(self.table, partials_df)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current merged row for each key."""
        return self.merge(warehouse.read(self.table))

    def compact(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the table with its merged rows and return the stored result."""
        return warehouse.replace(self.table, self.read(warehouse))


@dataclass(frozen=True)
class KeyedMergeOnReadTable(MergeOnReadTable):
    """A merge-on-read table with a high-cardinality, non-null ``key``, partitioned by :data:`COMPACTED_COLUMN`.

    Reads merge only the keys upserted since the last compaction; other rows are scanned without merging.
    """

    key: tuple[str, ...] = ()

    def add(self, txn: Transaction, partials_df: DataFrame) -> None:
        super().add(txn, partials_df.withColumn(COMPACTED_COLUMN, F.lit(False)))

    def read(self, warehouse: Warehouse) -> DataFrame:
        partition_groups = ["true"], set(warehouse.partitions(self.table)) - {"true"}
        compacted_df, delta_df = (
            warehouse.read(self.table, values).drop(COMPACTED_COLUMN)
            for values in partition_groups
        )
        changed_keys_df = broadcast_if_small(delta_df.select(*self.key))
        join_keys = list(self.key)
        merged_df = self.merge(
            delta_df.unionByName(
                compacted_df.join(changed_keys_df, join_keys, "left_semi")
            )
        )
        return merged_df.unionByName(
            compacted_df.join(changed_keys_df, join_keys, "left_anti")
        )

    def compact(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.replace(
            self.table, self.read(warehouse).withColumn(COMPACTED_COLUMN, F.lit(True))
        ).drop(COMPACTED_COLUMN)
