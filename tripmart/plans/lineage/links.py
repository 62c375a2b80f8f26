"""Incrementally maintain the table of dataset lineage edges from batches of run events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import lineage
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialized
from tripmart.sources.warehouse import Table, Warehouse

LINEAGE_EDGES = Table("lineage_links")
LAST_RUNS = Table("lineage_last_runs")
COUNTED_RUNS = Table("lineage_counted_runs")


def merge_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Upsert the lineage edges in a batch of events. Batches may overlap, be replayed or arrive out of order.

    The table has one row per edge. Runs are deduplicated by a hash of the run and edge, so each counts once per edge.
    """

    def union_existing(table: Table, df: DataFrame) -> DataFrame:
        return (
            df.unionByName(warehouse.read(table).select(*df.columns))
            if warehouse.has(table)
            else df
        )

    txn = warehouse.draft()
    with materialized(lineage.extract_edge_observations(events)) as observations:
        new_digests = observations.select("digest")
        if warehouse.has(COUNTED_RUNS):
            # Filter the stored digests to this batch with a semi join to avoid shuffling the full table.
            new_digests = new_digests.join(
                warehouse.read(COUNTED_RUNS).join(
                    broadcast_if_small(new_digests), "digest", "semi"
                ),
                "digest",
                "anti",
            )
        run_increments = txn.append(COUNTED_RUNS, new_digests).withColumn(
            "runs", F.lit(1).cast("bigint")
        )
        partials = observations.join(run_increments, "digest", "left").drop("digest")
        last_runs = txn.replace(
            LAST_RUNS,
            lineage.get_last_runs(
                union_existing(LAST_RUNS, lineage.get_last_runs(observations))
            ),
        )
        txn.replace(
            LINEAGE_EDGES,
            lineage.build_edge_table(
                union_existing(LINEAGE_EDGES, partials), last_runs
            ),
        )
    txn.publish()
