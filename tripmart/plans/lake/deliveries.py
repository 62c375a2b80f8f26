"""Define and read raw trip sources, and track which files each table has ingested."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.times import to_utc_ntz, in_dates
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.layouts import cast_to_schema
from tripmart.operators.relational import collect_distinct_values, union_all
from tripmart.schemas import DELIVERY_METADATA, RAW_TRIPS
from tripmart.sources.inputs import read_with_schema
from tripmart.sources.warehouse import Transaction, Table


@dataclass(frozen=True)
class Deliveries:
    """Files, directories or globs of raw trips, read with the declared schema :data:`tripmart.schemas.RAW_TRIPS`.

    Vendors change column casing and types from month to month. With ``own_layouts``, each path's schema is
    inferred and the data is cast to the declared schema. If the metadata columns are missing, ``source_file``
    then defaults to the file name and ``load_date`` to the file's modification date.
    """

    paths: tuple[str, ...]
    own_layouts: bool = False
    file_format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all paths into one DataFrame with the declared schema."""
        return union_all(*(self._read(spark, path) for path in self.paths))

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        if not self.own_layouts:
            return read_with_schema(spark, path, RAW_TRIPS, self.file_format)
        df = with_file_metadata(spark.read.load(path, self.file_format))
        known_columns = {
            name.lower(): F.col(name)
            for name in df.columns
            if name.lower() in RAW_TRIPS
        }
        return cast_to_schema(
            df.select(*(column.alias(name) for name, column in known_columns.items())),
            RAW_TRIPS,
        )


def as_raw_trip_source(source: str | Deliveries) -> Deliveries:
    """Coerce ``source`` to a :class:`Deliveries`, treating a plain path as Parquet with the declared schema."""
    return source if isinstance(source, Deliveries) else Deliveries((source,))


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add ``source_file`` and ``load_date`` from file metadata if missing. ``df`` must be read directly from files."""
    metadata_columns = {
        "source_file": F.col("_metadata.file_name"),
        "load_date": F.to_date(to_utc_ntz("_metadata.file_modification_time")),
    }
    existing_columns = {name.lower() for name in df.columns}
    return df.withColumns(
        {
            name: column
            for name, column in metadata_columns.items()
            if name not in existing_columns
        }
    )


def get_source_files(df: DataFrame) -> DataFrame | None:
    """Return the distinct ``source_file`` and ``load_date`` pairs, or None if either column is missing."""
    return (
        df.select(*DELIVERY_METADATA).distinct()
        if DELIVERY_METADATA.keys() <= set(df.columns)
        else None
    )


def register_new_files(
    txn: Transaction, manifest: Table, raw_df: DataFrame, **scope: str
) -> tuple[DataFrame, list[date]]:
    """Record new files from ``raw_df`` in the ingestion manifest, and return their rows and sorted load dates.

    Files are keyed by name, load date and any constants in ``scope``. A null load date raises ValueError.
    """
    new_files_df = get_source_files(raw_df).withColumns(
        {name: F.lit(value) for name, value in scope.items()}
    )
    if txn.warehouse.has(manifest):
        new_files_df = new_files_df.subtract(
            txn.warehouse.read(manifest).select(*new_files_df.columns)
        )
    new_files_df = txn.append(manifest, new_files_df)
    if None in (load_dates := collect_distinct_values(new_files_df, "load_date")):
        raise ValueError("a delivered row has no load_date")
    file_keys_df = broadcast_if_small(
        new_files_df.select(F.struct(*DELIVERY_METADATA).alias("_file"))
    )
    new_rows_df = raw_df.filter(in_dates("load_date", load_dates)).join(
        file_keys_df, F.struct(*DELIVERY_METADATA) == F.col("_file"), "left_semi"
    )
    return new_rows_df, sorted(load_dates)
