"""A directory of plain Parquet tables that jobs update using the write-audit-publish pattern.

::

    <root>/fct_trips/pickup_month=202301/part-....parquet    published data, readable by path or through the catalog
    <root>/_staged/<txn_id>/...                              staged data that a job is still auditing
    <root>/_retired/<txn_id>/...                             data replaced by a transaction; never read again

Publishing only moves files (see :mod:`tripmart.sources.switch`), so its cost scales with the size of the change, not
the warehouse's history. A job that stops before publishing leaves the tables unchanged. As with any Spark table, only
one job may write to a table at a time, and a DataFrame created before an overwrite must be recreated.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import Schema, to_ddl
from tripmart.session import overridden
from tripmart.sources import catalog, files
from tripmart.sources.scratch import create_scratch_folder
from tripmart.sources.switch import FileCommit, complete_pending_commit

# Parquet files do not record an empty table's schema or a partition column's type. Parquet readers ignore this file.
TABLE_DEFINITION_FILE = "_table.json"

# By default a task sorts all its rows by partition before writing. With this setting it keeps one writer open per
# partition, and falls back to sorting the remaining rows only when it reaches the limit.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


@dataclass(frozen=True)
class Table:
    """The name and physical layout of a stored table, and whether it is registered in the catalog on publish."""

    name: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    in_catalog: bool = False

    def write(self, df: DataFrame, folder: str) -> None:
        """Write a DataFrame in this layout to a folder that does not exist yet.

        Sorted tables are range-partitioned, so a small partition gets one file and a large one is split across tasks,
        each file covering its own key range. The Spark partition ID breaks ties, so skewed keys are split too.
        Unsorted tables are written without a shuffle.
        """
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.sort_by:
            sort_cols = [*partition_cols, *self.sort_by]
            df = df.repartitionByRange(
                *sort_cols, F.spark_partition_id()
            ).sortWithinPartitions(*sort_cols)
        with overridden(
            df.sparkSession,
            CONCURRENT_WRITERS_CONF if partition_cols and not self.sort_by else {},
        ):
            files.parquet_writer(df).partitionBy(*partition_cols).save(folder)


class Warehouse:
    """The published tables under a root directory. ``database`` is the catalog database they are registered in."""

    def __init__(self, spark: SparkSession, root: str, database: str = "tripmart"):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.database = database
        complete_pending_commit(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder that lasts until the application exits."""
        root = create_scratch_folder(spark)
        return cls(spark, root, database=posixpath.basename(root))

    def path(self, relative_path: str) -> str:
        """Resolve a path against the warehouse root."""
        return f"{self.root}/{relative_path}"

    def tables(self) -> list[Table]:
        """List all tables, sorted by name."""
        return [
            self.table(name)
            for name in files.list_visible_names(self.spark, self.root)
            if self.has(Table(name))
        ]

    def table(self, name: str) -> Table:
        """Return the named table with its stored layout."""
        layout = self._definition(name)["layout"]
        return Table(**{**layout, "sort_by": tuple(layout["sort_by"])})

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return files.exists(
            self.spark, self.path(f"{table.name}/{TABLE_DEFINITION_FILE}")
        )

    def schema(self, table: Table) -> Schema:
        """Return the table's column names and types."""
        return self._definition(table.name)["schema"]

    def partitions(self, table: Table) -> list[str]:
        """List the table's partition values as strings."""
        return list(_list_partition_folders(self.spark, self.path(table.name)))

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing the files of the others."""
        return _read_table_folder(
            self.spark, self.path(table.name), self.schema(table), partitions
        )

    def note(self, key: str, default: Any = None) -> Any:
        """Return the metadata last committed under this key, such as a job's last processed batch ID."""
        path = self.path(_get_metadata_path(key))
        return (
            json.loads(files.read_text(self.spark, path))
            if files.exists(self.spark, path)
            else default
        )

    def catalog_name(self, table_name: str) -> str:
        """Return the table's qualified name, creating the warehouse's database on first use."""
        catalog.ensure_database(self.spark, self.database, self.path("_catalog"))
        return f"{self.database}.{table_name}"

    def register(self, table: Table) -> None:
        """Register a table in the catalog with its current schema and partitions."""
        name = self.catalog_name(table.name)
        folder = self.path(table.name)
        catalog.refresh_table(
            self.spark,
            name,
            folder,
            self.schema(table),
            partition_by=table.partition_by,
        )

    def draft(self) -> Transaction:
        """Begin a transaction."""
        complete_pending_commit(self.spark, self.root)
        return Transaction(self)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table, publish it, and return the stored data."""
        txn = self.draft()
        txn.replace(table, df)
        return txn.publish().read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to one table and publish them."""
        txn = self.draft()
        txn.append(table, df)
        txn.publish()

    def _definition(self, name: str) -> dict:
        if not self.has(Table(name)):
            raise LookupError(f"table {name} has not been built in {self.root}")
        return json.loads(
            files.read_text(self.spark, self.path(f"{name}/{TABLE_DEFINITION_FILE}"))
        )


@dataclass
class _StagedChange:
    """A staged write that overwrites either the ``whole`` table or the given ``partitions`` (none for an append)."""

    table: Table
    schema: Schema
    folder: str
    whole: bool
    partitions: set[str] = field(default_factory=set)


class Transaction:
    """A set of staged changes, at most one per table, that are invisible to other readers until published.

    Staging methods return the staged data, which is valid until then. Metadata in ``notes`` is committed with the data.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.notes: dict[str, Any] = {}
        self._name = uuid.uuid4().hex
        self._changes: dict[str, _StagedChange] = {}
        self._retired: list[str] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table, including its schema."""
        return self._stage(table, df, dict(df.dtypes), whole=True)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name. Columns missing from either the new or existing rows read as null."""
        return self.replace_partitions(table, df, [])

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Iterable
    ) -> DataFrame:
        """Overwrite the given partitions. Any of them that receives no rows is dropped."""
        if not self.warehouse.has(table):
            return self.replace(table, df)
        if (
            existing_table := self.warehouse.table(table.name)
        ).partition_by != table.partition_by:
            raise ValueError(
                f"{table.name} is partitioned by {existing_table.partition_by}"
            )
        schema = self.warehouse.schema(table)
        for name, data_type in df.dtypes:
            if schema.setdefault(name, data_type) != data_type:
                raise ValueError(
                    f"{table.name}.{name} is {schema[name]}, not {data_type}"
                )
        return self._stage(
            table,
            df,
            schema,
            whole=False,
            partitions=set(map(_format_partition_value, partitions)),
        )

    def retire(self, path: str) -> None:
        """Mark a warehouse folder to be moved to ``_retired`` on publish."""
        self._retired.append(path)

    def read(self, table: Table, partitions: Iterable | None = None) -> DataFrame:
        """Read the table, or the given partitions, with this transaction's staged changes applied."""
        if table.name not in self._changes:
            return self.warehouse.read(table, partitions)
        warehouse = self.warehouse
        change = self._changes[table.name]
        retained = requested = (
            None
            if partitions is None
            else set(map(_format_partition_value, partitions))
        )
        staged_df = _read_table_folder(
            warehouse.spark, warehouse.path(change.folder), change.schema, requested
        )
        if change.whole:
            return staged_df
        if change.partitions:
            retained = (
                set(warehouse.partitions(table) if requested is None else requested)
                - change.partitions
            )
        return _read_table_folder(
            warehouse.spark, warehouse.path(table.name), change.schema, retained
        ).unionByName(staged_df)

    def publish(self) -> Warehouse:
        """Publish all staged changes and metadata in a single commit."""
        commit = FileCommit(
            texts={
                _get_metadata_path(key): json.dumps(value)
                for key, value in self.notes.items()
            }
        )
        for change in self._changes.values():
            self._plan(change, commit)
        commit.departures = [
            (path, f"_retired/{self._name}/{path}") for path in self._retired
        ]
        commit.throw(self.warehouse.spark, self.warehouse.root, self._folder)
        self.discard()
        for change in self._changes.values():
            if change.table.in_catalog:
                self.warehouse.register(change.table)
        return self.warehouse

    def discard(self) -> None:
        """Delete this transaction's unpublished staged files."""
        files.remove(self.warehouse.spark, self.warehouse.path(self._folder))

    @property
    def _folder(self) -> str:
        return f"_staged/{self._name}"

    def _stage(
        self, table: Table, df: DataFrame, schema: Schema, **overwrite_scope
    ) -> DataFrame:
        if table.name in self._changes:
            raise ValueError(f"this draft already changes {table.name}")
        change = _StagedChange(
            table, schema, f"{self._folder}/{table.name}", **overwrite_scope
        )
        table.write(df, self.warehouse.path(change.folder))
        self._changes[table.name] = change
        return _read_table_folder(
            self.warehouse.spark, self.warehouse.path(change.folder), schema
        )

    def _plan(self, change: _StagedChange, commit: FileCommit) -> None:
        warehouse = self.warehouse
        table = change.table
        name = change.table.name
        if change.whole:
            old_paths, new_paths = (
                [name] if files.exists(warehouse.spark, warehouse.path(name)) else []
            ), [name]
        else:
            folders = (
                _list_partition_folders(warehouse.spark, warehouse.path(name))
                if change.partitions
                else {}
            )
            old_paths = [
                f"{name}/{folders[value]}"
                for value in sorted(change.partitions & folders.keys())
            ]
            new_paths = [name]
            for _ in range(2 if table.partition_by else 1):
                new_paths = [
                    f"{folder}/{entry}"
                    for folder in new_paths
                    for entry in files.list_visible_names(
                        warehouse.spark, warehouse.path(f"{self._folder}/{folder}")
                    )
                ]
        self._retired += old_paths
        commit.arrivals += [(f"{self._folder}/{path}", path) for path in new_paths]
        if change.whole or change.schema != warehouse.schema(table):
            commit.texts[f"{name}/{TABLE_DEFINITION_FILE}"] = json.dumps(
                {"schema": change.schema, "layout": asdict(table)}
            )


def _read_table_folder(
    spark: SparkSession, folder: str, schema: Schema, partitions: Iterable | None = None
) -> DataFrame:
    paths = [folder]
    if partitions is not None:
        requested = set(map(_format_partition_value, partitions))
        paths = [
            f"{folder}/{name}"
            for value, name in _list_partition_folders(spark, folder).items()
            if value in requested
        ]
    return (
        spark.read.schema(to_ddl(schema))
        .option("basePath", folder)
        .parquet(*paths)
        .select(*schema)
    )


def _list_partition_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    return {
        unquote(name.partition("=")[2]): name
        for name in files.list_visible_names(spark, folder)
        if "=" in name
    }


def _format_partition_value(value: object) -> str:
    """Format a value as Spark does for a partition folder name, before escaping."""
    return "__HIVE_DEFAULT_PARTITION__" if value in (None, "") else str(value)


def _get_metadata_path(key: str) -> str:
    return f"_notes/{quote(key, safe='')}.json"
