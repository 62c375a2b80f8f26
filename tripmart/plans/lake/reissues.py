"""File-level upserts: a reissued (corrected) file replaces all rows from its earlier version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.conditions import null_to_false
from tripmart.functions.numbers import exact_sum
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.layouts import conform_to_schema
from tripmart.operators.relational import collect_distinct_values
from tripmart.schemas import DELIVERY_METADATA, LAKE_TRIPS
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Table, Warehouse

# Each load's files are hashed into this many partitions, so replacing a file rewrites only a small part of its load
# and leaves other loads untouched.
BUCKETS_PER_LOAD = 64

DELIVERED = Table("delivered_trips", partition_by="file_bucket")
DELIVERED_FILES = Table("delivered_files")
DELIVERED_SCHEMA = {**DELIVERY_METADATA, **LAKE_TRIPS}


def with_file_bucket(df: DataFrame) -> DataFrame:
    """Add the ``file_bucket`` partition column, built from the load date and a hash bucket of the file name."""
    bucket = F.pmod(F.xxhash64("source_file"), BUCKETS_PER_LOAD)
    return df.withColumn("file_bucket", F.concat_ws("_", "load_date", bucket))


def get_latest_file_versions(reissued: DataFrame) -> DataFrame:
    """Return the latest ``load_date`` for each reissued ``source_file``."""
    return reissued.groupBy("source_file").agg(F.max("load_date").alias("load_date"))


class FileUpsert:
    """An upsert of selected versions of reissued files into a table of delivered rows."""

    def __init__(self, reissued: DataFrame, versions_df: DataFrame | None = None):
        self.copies = materialize(
            get_latest_file_versions(reissued) if versions_df is None else versions_df
        )
        self._lookup = broadcast_if_small(self.copies)
        self.rows = conform_to_schema(reissued, DELIVERED_SCHEMA).join(
            self._lookup, list(DELIVERY_METADATA), "left_semi"
        )

    def superseded(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows that this upsert replaces."""
        return target_df.join(self._lookup, "source_file", "left_semi")

    def untouched(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows from files that this upsert does not replace."""
        return target_df.join(self._lookup, "source_file", "left_anti")

    def applied_to(self, target_df: DataFrame) -> DataFrame:
        """Return the target rows after the upsert, conformed to ``DELIVERED_SCHEMA``."""
        return self.untouched(
            conform_to_schema(target_df, DELIVERED_SCHEMA)
        ).unionByName(self.rows)


def initialize_delivered_table(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Overwrite the table with the initial deliveries, retaining each row's source file."""
    initial_df = conform_to_schema(raw_df, DELIVERED_SCHEMA).withColumn(
        "reissued", F.lit(False)
    )
    txn = warehouse.draft()
    stored_df = txn.replace(DELIVERED, with_file_bucket(initial_df))
    txn.replace(
        DELIVERED_FILES, stored_df.select(*DELIVERY_METADATA, "reissued").distinct()
    )
    return txn.publish().read(DELIVERED)


def upsert_reissued_files(warehouse: Warehouse, reissued: DataFrame) -> DataFrame:
    """Atomically upsert whole files into the stored table, and return the updated table.

    A file version is skipped if the table already has a reissue of that file with the same or a later load date,
    so reissues are idempotent and can be applied in any order.
    """
    txn = warehouse.draft()
    manifest_df = warehouse.read(DELIVERED_FILES)
    applied_df = get_latest_file_versions(manifest_df.filter("reissued")).toDF(
        "source_file", "applied_date"
    )
    is_stale = F.col("load_date") <= F.col("applied_date")
    new_versions_df = (
        get_latest_file_versions(reissued)
        .join(applied_df, "source_file", "left")
        .filter(~null_to_false(is_stale))
    )
    upsert = FileUpsert(reissued, new_versions_df.select(*DELIVERY_METADATA))

    if upsert.copies.isEmpty():
        return warehouse.read(DELIVERED)
    affected_buckets = collect_distinct_values(
        with_file_bucket(upsert.superseded(manifest_df)), "file_bucket"
    )
    unchanged_df = upsert.untouched(txn.read(DELIVERED, affected_buckets))
    new_rows_df = with_file_bucket(upsert.rows.withColumn("reissued", F.lit(True)))
    txn.replace_partitions(
        DELIVERED, unchanged_df.unionByName(new_rows_df), affected_buckets
    )
    new_files_df = upsert.copies.withColumn("reissued", F.lit(True))
    txn.replace(
        DELIVERED_FILES, upsert.untouched(manifest_df).unionByName(new_files_df)
    )
    return txn.publish().read(DELIVERED)


def upsert_and_report(warehouse: Warehouse, reissued: DataFrame) -> DataFrame:
    """Apply reissues and report each file's outcome ('kept', 'replaced' or 'inserted'), row counts and total amount."""
    before_df = materialize(
        warehouse.read(DELIVERED)
        .groupBy("source_file")
        .agg(F.count("*").alias("rows_before"))
    )
    upserted_df = upsert_reissued_files(warehouse, reissued)
    after_df = upserted_df.groupBy("source_file").agg(
        F.bool_or("reissued").alias("reissued"),
        F.count("*").alias("rows_after"),
        F.max("load_date").alias("load_date"),
        exact_sum("total_amount").alias("amount_after"),
    )
    outcome = (
        F.when(F.isnull("rows_before"), "inserted")
        .when(F.col("reissued"), "replaced")
        .otherwise("kept")
    )
    return after_df.join(before_df, "source_file", "left").select(
        "source_file",
        outcome.alias("outcome"),
        F.zeroifnull("rows_before").alias("rows_before"),
        "rows_after",
        "load_date",
        "amount_after",
    )
