"""Write a stream to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.schemas import Schema
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.merging import MergeOnReadTable
from tripmart.sources.scratch import materialized
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming.ledger import OffsetTracker

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its input schema and a micro-batch transform for each target table.

    ``prepare`` is preprocessing shared by all outputs, such as parsing. With ``drop_redeliveries``, the outputs see
    each broker message once over the job's lifetime. Jobs that only compute minimums or maximums do not need it, since
    duplicates cannot change their result. ``after_batch`` does extra work on the same tables and must be idempotent.
    """

    reads: Schema
    outputs: Mapping[MergeOnReadTable, Transform]
    prepare: Transform = lambda batch_df: batch_df
    drop_redeliveries: bool = False
    after_batch: Callable[[Warehouse, int], None] = lambda warehouse, batch_id: None

    @property
    def name(self) -> str:
        """The job identifier, used in its checkpoint path, progress key and offsets table name."""
        return "__".join(sorted(target.table.name for target in self.outputs))

    def start(
        self, warehouse: Warehouse, source_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every`` (e.g. '1 minute'). If unset, stop once caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = warehouse.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply_batch(warehouse, batch_df, query_id, batch_id)
            self.after_batch(warehouse, batch_id)

        checkpoint = warehouse.path(f"_checkpoints/{self.name}")
        writer = (
            source_df.select(*self.reads)
            .writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint)
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, warehouse: Warehouse, source_df: DataFrame) -> Warehouse:
        """Process all currently available data. The target tables are created even if the source is empty."""
        self.start(warehouse, source_df).awaitTermination()
        if not all(warehouse.has(target.table) for target in self.outputs):
            self.apply_batch(
                warehouse, create_dataframe(warehouse.spark, [], self.reads), "empty", 0
            )
        return warehouse

    def apply_batch(
        self, warehouse: Warehouse, batch_df: DataFrame, query_id: str, batch_id: int
    ) -> None:
        """Commit a batch's output together with its ID, so the batch is skipped if Spark replays it after a crash."""
        txn = warehouse.draft()
        progress_key = f"stream:{self.name}:{query_id}"
        if batch_id <= warehouse.note(progress_key, -1):
            return
        for target in self.outputs:
            target.claim(txn, self.name)

        batch_context = materialized if len(self.outputs) > 1 else nullcontext
        if self.drop_redeliveries:
            batch_context = partial(OffsetTracker(self.name).take, txn)
        with batch_context(self.prepare(batch_df)) as prepared_df:
            for target, transform in self.outputs.items():
                target.add(txn, transform(prepared_df))
        txn.notes[progress_key] = batch_id
        txn.publish()
