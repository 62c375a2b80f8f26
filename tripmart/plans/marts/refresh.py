"""The end-to-end refresh job: reload the lake, then build and test each model in dependency order."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.suites import Models, RowTest, run_suite
from tripmart.plans.lake.deliveries import Deliveries, as_raw_trip_source
from tripmart.plans.lake.ingest import LAKE, LAKE_FILES, reload_lake
from tripmart.plans.lineage.column_links import record_column_edges
from tripmart.plans.marts.build import MODELS, Model
from tripmart.plans.quality.model_tests import MODEL_TESTS, TEST_RESULT_LOG, to_log_rows
from tripmart.sources.inputs import create_dataframe
from tripmart.sources.run_log import RunLog
from tripmart.sources.warehouse import Transaction, Warehouse

_RESULT_SCHEMA = {
    "model_name": "string",
    "test_name": "string",
    "status": "string",
    "failures": "bigint",
}


@dataclass
class StepOutcome:
    """The result of a step: 'ok', 'failed' on an error-severity test, or 'skipped' after an upstream failure."""

    status: str
    row_count: int | None = None
    test_results: list = field(default_factory=list)


class RefreshJob:
    """A single, resumable run of the full refresh.

    Each step is committed together with a completion marker. After an interruption, rerunning with the same
    ``run_id`` resumes at the first unfinished step. A model that fails an error-severity test is not published, so
    readers still see its last good version.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        run_at: datetime | None = None,
    ):
        self.warehouse = warehouse
        self.run_id = run_id or str(uuid.uuid4())
        self.run_at = run_at
        self.log = RunLog(warehouse, parent_run_id=self.run_id)

    def run(
        self, source: str | Deliveries, zone_lookup: DataFrame
    ) -> dict[str, StepOutcome]:
        """Refresh all tables from the raw files at ``source``, and return the outcome for each."""
        outcomes = {
            LAKE.name: self._recorded(LAKE.name)
            or self._ingest(as_raw_trip_source(source))
        }
        available_inputs = {
            LAKE.name: self.warehouse.read(LAKE),
            "taxi_zones": zone_lookup,
        }
        for model in MODELS:
            if not all(name in available_inputs for name in model.inputs):
                outcomes[model.name] = StepOutcome("skipped")
                continue
            saved_outcome = self._recorded(model.name)
            outcomes[model.name] = saved_outcome or self._build_and_test(
                model, available_inputs
            )
            if outcomes[model.name].status == "ok":
                if saved_outcome and model.table:
                    self.warehouse.register(model.table)
                available_inputs[model.name] = model.serve(
                    self.warehouse, available_inputs
                )
        if not self._recorded(TEST_RESULT_LOG.name):
            self._log_results(
                [row for outcome in outcomes.values() for row in outcome.test_results]
            )
        self.log.gather()
        return outcomes

    def _ingest(self, source: Deliveries) -> StepOutcome:
        with self.log.run("ingest", source.paths, LAKE.name) as run:
            run.row_count = reload_lake(self.warehouse, source, recreate=True).count()
            return self._finish(
                self.warehouse.draft(), LAKE.name, StepOutcome("ok", run.row_count)
            )

    def _build_and_test(self, model: Model, available_inputs: Models) -> StepOutcome:
        with self.log.run(model.job_name, model.inputs, model.name) as run:
            txn = self.warehouse.draft()
            model_df = model.build(
                txn, available_inputs, self.warehouse.read(LAKE_FILES)
            )
            available_inputs = {**available_inputs, model.name: model_df}
            record_column_edges(txn, model.column_links(available_inputs))
            run.row_count, results = _count_rows_and_run_tests(
                model.name, available_inputs
            )
            if failed := [
                result.test_name for result in results if result.status == "fail"
            ]:
                run.error = f"failed tests: {', '.join(failed)}"
                txn.discard()
                return self._finish(
                    self.warehouse.draft(),
                    model.name,
                    StepOutcome("failed", run.row_count, results),
                )
            return self._finish(
                txn, model.name, StepOutcome("ok", run.row_count, results)
            )

    def _log_results(self, results: list) -> None:
        txn = self.warehouse.draft()
        txn.append(
            TEST_RESULT_LOG,
            to_log_rows(
                create_dataframe(self.warehouse.spark, results, _RESULT_SCHEMA),
                self.run_at,
            ),
        )
        self._finish(txn, TEST_RESULT_LOG.name, StepOutcome("ok", len(results)))

    def _finish(self, txn: Transaction, step: str, outcome: StepOutcome) -> StepOutcome:
        txn.notes[f"refresh:{step}"] = {"run_id": self.run_id, "outcome": vars(outcome)}
        txn.publish()
        return outcome

    def _recorded(self, step: str) -> StepOutcome | None:
        marker = self.warehouse.note(f"refresh:{step}")
        return (
            StepOutcome(**marker["outcome"])
            if marker and marker["run_id"] == self.run_id
            else None
        )


def build_refresh_report(
    spark: SparkSession, outcomes: Mapping[str, StepOutcome]
) -> DataFrame:
    """Return the status and row count of each table after a run."""
    rows = [
        (name, outcome.status, outcome.row_count) for name, outcome in outcomes.items()
    ]
    return create_dataframe(
        spark, rows, {"table_name": "string", "status": "string", "row_count": "bigint"}
    )


def _count_rows_and_run_tests(model_name: str, models: Models) -> tuple[int, list[Row]]:
    """Return a model's row count and test results. The count runs as an extra row test to avoid a separate scan."""
    row_count_test = RowTest(model_name, "every_row", lambda: F.lit(True))
    tests = [
        row_count_test,
        *(test for test in MODEL_TESTS if test.model == model_name),
    ]
    results = {
        result.test_name: result for result in run_suite(models, tests).collect()
    }
    return results.pop(row_count_test.name).failures, list(results.values())
