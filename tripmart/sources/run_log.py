"""Run event log for the warehouse's own jobs, using the schema that the lineage queries read."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tripmart.functions.times import utc_now
from tripmart.schemas import RUN_EVENTS, to_ddl
from tripmart.sources import files
from tripmart.sources.warehouse import Table, Warehouse

NAMESPACE = "core"
FOLDER = "run_log"
HISTORICAL_RUN_EVENTS = Table("earlier_run_events")


@dataclass
class JobRun:
    """A single job run. The job sets ``row_count``, or sets ``error`` to mark the run as failed without raising."""

    job_name: str
    inputs: Sequence[str]
    output: str
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=utc_now)
    row_count: int | None = None
    error: str | None = None


class RunLog:
    """Writes each event to its own file immediately, so events survive a crash and no Spark job is needed."""

    def __init__(
        self,
        warehouse: Warehouse,
        namespace: str = NAMESPACE,
        parent_run_id: str | None = None,
    ):
        self.warehouse = warehouse
        self.namespace = namespace
        self.parent_run_id = parent_run_id
        self.folder = warehouse.path(FOLDER)

    @contextmanager
    def run(
        self, job_name: str, inputs: Sequence[str], output: str
    ) -> Iterator[JobRun]:
        """Record START on entry and COMPLETE or FAIL on exit. Exceptions are re-raised."""
        run = JobRun(job_name, inputs, output)
        self._record(run, "START", run.started_at)
        try:
            yield run
        except BaseException as error:
            run.error = f"{type(error).__name__}: {error}"
            raise
        finally:
            self._record(
                run, "FAIL" if run.error else "COMPLETE", max(run.started_at, utc_now())
            )

    def audited_write(
        self, job_name: str, inputs: Sequence[str], table: Table, df: DataFrame
    ) -> DataFrame:
        """Overwrite a table within a logged run and return the stored result."""
        with self.run(job_name, inputs, table.name) as run:
            stored_df = self.warehouse.replace(table, df)
            run.row_count = stored_df.count()
        return stored_df

    def events(self) -> DataFrame:
        """Return all run events recorded in this warehouse."""
        recent_df = self._read_days(
            files.list_visible_names(self.warehouse.spark, self.folder)
        )
        return (
            recent_df.unionByName(self.warehouse.read(HISTORICAL_RUN_EVENTS))
            if self.warehouse.has(HISTORICAL_RUN_EVENTS)
            else recent_df
        )

    def gather(self) -> None:
        """Compact event files dated before yesterday into the historical events table."""
        yesterday = (utc_now().date() - timedelta(days=1)).isoformat()
        if days := [
            day
            for day in files.list_visible_names(self.warehouse.spark, self.folder)
            if day < yesterday
        ]:
            txn = self.warehouse.draft()
            txn.append(HISTORICAL_RUN_EVENTS, self._read_days(days).hint("rebalance"))
            for day in days:
                txn.retire(f"{FOLDER}/{day}")
            txn.publish()

    def _read_days(self, days: Sequence[str]) -> DataFrame:
        reader = self.warehouse.spark.read.schema(to_ddl(RUN_EVENTS)).option(
            "mode", "FAILFAST"
        )
        return reader.json([f"{self.folder}/{day}" for day in days])

    def _record(self, run: JobRun, event_type: str, event_time: datetime) -> None:
        event = {
            "run_id": run.run_id,
            "parent_run_id": self.parent_run_id,
            "job_namespace": self.namespace,
            "job_name": run.job_name,
            "producer": "tripmart",
            "event_type": event_type,
            "event_time": event_time.isoformat(),
            "received_at": event_time.isoformat(),
            "inputs": list(run.inputs),
            "outputs": [{"dataset": run.output, "row_count": run.row_count}],
            "error_message": run.error,
        }
        location = f"{self.folder}/{event_time.date()}/{run.run_id}-{event_type}.json"
        files.create_text_file(self.warehouse.spark, location, json.dumps(event))
