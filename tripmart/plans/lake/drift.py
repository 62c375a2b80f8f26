"""Schema evolution for a lake table whose source columns are added, dropped, reordered or retyped over time."""

from pyspark.sql import DataFrame

from tripmart.operators.layouts import (
    LAKE_COLUMN_MAPPING,
    conform_to_schema,
    diff_schemas,
)
from tripmart.plans.lake.deliveries import register_new_files
from tripmart.schemas import DELIVERY_METADATA, LAKE_TRIPS, RAW_TRIPS
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.warehouse import Table, Warehouse

EVOLVING_LAKE = Table("evolving_trips")
EVOLVING_FILES = Table("evolving_files")
SCHEMA_CHANGES = Table("layout_changes")

INITIAL_SCHEMA = {**DELIVERY_METADATA, **LAKE_TRIPS, "airport_fee": "double"}

_CHANGE_SCHEMA = dict.fromkeys(
    ["delivery", "column_name", "change", "known_type", "delivered_type"], "string"
)


def append_with_schema_evolution(
    warehouse: Warehouse, delivery_name: str, source_df: DataFrame
) -> None:
    """Append a delivery read with its own schema, and record any drift from the declared raw schema.

    Existing columns are cast to their stored types. New columns are added to the table and read as null for
    earlier rows, without a rewrite. Files already ingested under ``delivery_name`` are skipped.
    """
    txn = warehouse.draft()
    changes = diff_schemas(
        RAW_TRIPS, {column.lower(): data_type for column, data_type in source_df.dtypes}
    )
    schema = dict(
        warehouse.schema(EVOLVING_LAKE)
        if warehouse.has(EVOLVING_LAKE)
        else INITIAL_SCHEMA
    )
    for column, change, _, data_type in changes:
        if change == "added":
            schema.setdefault(
                LAKE_COLUMN_MAPPING.get(column, column), _stored_type(data_type)
            )

    new_rows_df, load_dates = register_new_files(
        txn,
        EVOLVING_FILES,
        conform_to_schema(source_df, schema),
        delivery=delivery_name,
    )
    if (
        not load_dates
        and warehouse.has(EVOLVING_LAKE)
        and schema == warehouse.schema(EVOLVING_LAKE)
    ):
        txn.discard()
        return
    txn.append(EVOLVING_LAKE, new_rows_df)
    if changes:
        changes_df = create_dataframe(
            warehouse.spark,
            [(delivery_name, *change) for change in changes],
            _CHANGE_SCHEMA,
        )
        txn.append(SCHEMA_CHANGES, changes_df)
    txn.publish()


def _stored_type(source_type: str) -> str:
    """Map decimal and float types to double, matching the other amount columns in the lake."""
    return "double" if source_type.startswith(("decimal", "float")) else source_type
