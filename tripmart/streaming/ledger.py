"""Deduplicate redelivered messages, however late they arrive, without keeping state in executor memory.

``dropDuplicates`` on a stream needs a watermark to bound its state, and a watermark would drop late trips. Instead,
processed offsets are stored alongside the output as bitmasks, 64 consecutive offsets per row. A redelivered message
keeps its timestamp, so the bitmasks are partitioned by date and each batch reads only the partitions for its dates.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.messages import OFFSET_KEY
from tripmart.sources.merging import MergeOnReadTable
from tripmart.sources.scratch import materialized
from tripmart.sources.warehouse import Transaction, Table

_BLOCK_KEY = ["msg_date", "msg_partition", "block"]


def _merge_bitmasks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(*_BLOCK_KEY).agg(F.bit_or("mask").alias("mask"))


def _with_offset_block(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumns(
        {
            "msg_date": F.to_date("msg_time"),
            "block": F.shiftright("msg_offset", 6),
            "mask": F.expr("shiftleft(1L, int(msg_offset & 63))"),
        }
    )


class OffsetTracker:
    """Tracks the message offsets that a stream has processed."""

    def __init__(self, name: str):
        self.positions = MergeOnReadTable(
            Table(f"{name}_offsets", partition_by="msg_date"), _merge_bitmasks
        )

    @contextmanager
    def take(self, txn: Transaction, messages_df: DataFrame) -> Iterator[DataFrame]:
        """Record a batch's offsets in the transaction and yield its previously unseen messages, deduplicated.

        The batch is materialized once, in a scratch table that lasts until the context exits.
        """
        observation = Observation()
        deduped_df = messages_df.dropDuplicates(list(OFFSET_KEY)).observe(
            observation, F.collect_set(F.to_date("msg_time")).alias("days")
        )
        with materialized(deduped_df) as batch_df:
            self.positions.add(txn, _merge_bitmasks(_with_offset_block(batch_df)))
            if txn.warehouse.has(self.positions.table):
                masks_df = txn.warehouse.read(
                    self.positions.table, observation.get.get("days", [])
                )
                seen_df = broadcast_if_small(
                    masks_df.toDF(*(f"taken_{name}" for name in masks_df.columns))
                )
                same_block = [
                    F.col(name) == F.col(f"taken_{name}") for name in _BLOCK_KEY
                ]
                batch_df = _with_offset_block(batch_df).join(
                    seen_df,
                    [*same_block, F.expr("mask & taken_mask != 0")],
                    "left_anti",
                )
            yield batch_df.select(*messages_df.columns)
