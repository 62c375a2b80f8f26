"""Insert and delete operations on stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.conditions import null_to_false
from tripmart.operators.relational import collect_distinct_values
from tripmart.sources.warehouse import Transaction, Table


def append_rows(txn: Transaction, table: Table, df: DataFrame) -> None:
    """Insert rows by column name, casting to the table's types and filling missing columns with null."""
    schema = txn.warehouse.schema(table)
    if unknown_columns := [name for name in df.columns if name not in schema]:
        raise ValueError(f"{table.name} has no columns {unknown_columns}")
    values = {
        name: F.col(name) if name in df.columns else F.lit(None) for name in schema
    }
    txn.append(
        table,
        df.select(
            *(value.cast(schema[name]).alias(name) for name, value in values.items())
        ),
    )


def delete_where(txn: Transaction, table: Table, predicate: Column) -> DataFrame:
    """Delete and return the rows matching the predicate. The result is valid until the transaction is published.

    Rows where the predicate is null are retained. For partitioned tables, only affected partitions are rewritten.
    """
    if not table.partition_by:
        existing_df = txn.read(table)
        txn.replace(table, existing_df.filter(~null_to_false(predicate)))
        return existing_df.filter(predicate)

    affected_partitions = collect_distinct_values(
        txn.read(table).filter(predicate), table.partition_by
    )
    existing_df = txn.read(table, affected_partitions)
    if affected_partitions:
        txn.replace_partitions(
            table, existing_df.filter(~null_to_false(predicate)), affected_partitions
        )
    return existing_df.filter(predicate)
