"""Column lineage recorded by the warehouse's own jobs, in the schema that the lineage queries expect."""

from collections.abc import Sequence
from typing import NamedTuple

from tripmart.schemas import COLUMN_EDGES
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.run_log import NAMESPACE
from tripmart.sources.warehouse import Transaction, Table

COLUMN_LINEAGE_EDGES = Table("column_links")


class ColumnEdge(NamedTuple):
    """A lineage edge from a source column to the destination column that a job derives from it."""

    job_name: str
    src_dataset: str
    src_column: str
    dst_dataset: str
    dst_column: str


def record_column_edges(txn: Transaction, edges: Sequence[ColumnEdge]) -> None:
    """Write column lineage edges, replacing all existing edges for the same destination datasets."""
    warehouse = txn.warehouse
    edges_df = create_dataframe(
        warehouse.spark, [(NAMESPACE, *edge) for edge in edges], COLUMN_EDGES
    )
    if warehouse.has(COLUMN_LINEAGE_EDGES):
        existing_df = warehouse.read(COLUMN_LINEAGE_EDGES)
        edges_df = edges_df.unionByName(
            existing_df.filter(
                ~existing_df.dst_dataset.isin({edge.dst_dataset for edge in edges})
            )
        )
    # One file is enough: the table has only a row or two per model column, regardless of data volume.
    txn.replace(COLUMN_LINEAGE_EDGES, edges_df.coalesce(1))
