"""Run a single load definition, or all definitions that are due in a polling cycle."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from headrace.functions.times import (
    Moment,
    parse_timestamp_sql,
    format_iso_timestamp_sql,
)
from headrace.plans.connectors import Connectors
from headrace.plans.definition import Definition, Settings
from headrace.plans.load import Load
from headrace.plans.reports import Report, Retry, create_ledger
from headrace.plans.specs import with_due_status
from headrace.session import allow_duplicate_json_keys, parallel_map
from headrace.storage.dataset import LEDGER, Warehouse, to_catalog_name
from headrace.storage.tables import INTERNAL_PREFIX, Table

REPORTS_DATASET = f"{INTERNAL_PREFIX}reports"

# Each report is appended as its own partition. Above this limit, a poll first compacts them into one.
MAX_LEDGER_PARTS = 200


@dataclass(frozen=True)
class Worker:
    """Runs load definitions against one warehouse and records their reports in a shared ledger.

    If `snapshots` is set, state is backed up there after each successful run and restored when it is missing from
    the warehouse. Up to `datasets_at_once` datasets are loaded concurrently.
    """

    warehouse: Warehouse
    connectors: Connectors = field(default_factory=Connectors)
    retry: Retry = field(default_factory=Retry)
    snapshots: Warehouse | None = None
    datasets_at_once: int = 4

    def ledger(self) -> Table:
        return self.warehouse.dataset(REPORTS_DATASET).table(LEDGER)

    def run(
        self,
        definition: Definition,
        load_seq: int | None = None,
        report: Report | None = None,
    ) -> Report:
        """Load one definition's source into its dataset. Failures are returned in the report, not raised."""
        snapshot = self.snapshots and self.snapshots.state(
            definition.dataset_name, definition.name
        )
        load = Load.into(
            self.warehouse,
            definition.dataset_name,
            definition.name,
            retry=self.retry,
            snapshot=snapshot,
            ledger=self.ledger(),
            secrets=definition.secrets(),
        )
        if snapshot and load.state.read() is None:
            snapshot.copy_to(load.state)
        return load.run(
            lambda: self.connectors.sources(self.warehouse.spark, definition),
            load_seq,
            report,
        )

    def run_due(self, specs: DataFrame, now: Moment | None = None) -> list[Report]:
        """Run the definitions in `specs` that are due and return their final reports.

        Each due definition launches its own Spark jobs, so `specs` should hold only one worker's share of definitions.
        Definitions for the same dataset run sequentially to guarantee a single writer per table.
        """
        allow_duplicate_json_keys(specs.sparkSession)
        due_specs = (
            with_due_status(specs, now or datetime.now(UTC))
            .filter("due")
            .select(*specs.columns)
        )
        queues = defaultdict(list)
        for spec in sorted(due_specs.collect(), key=lambda spec: spec.spec_id):
            queues[to_catalog_name(spec.dataset_name)].append(spec.asDict())

        def run_queue(queue: list[Settings]) -> list[Report]:
            return [self._run_spec(spec) for spec in queue]

        self._tidy_ledger()
        reports_per_dataset = parallel_map(
            self.warehouse.spark, run_queue, queues.values(), self.datasets_at_once
        )
        return [report for reports in reports_per_dataset for report in reports]

    def with_own_runs(self, specs: DataFrame) -> DataFrame:
        """Update `last_run_at` from the ledger, for definitions that are not managed by a control service."""
        self._tidy_ledger()
        last_starts_df = (
            self.ledger()
            .read()
            .groupBy("spec_id")
            .agg(F.max("started_at").alias("_last_start"))
        )
        latest_run_sql = format_iso_timestamp_sql(
            f"greatest(_last_start, {parse_timestamp_sql('last_run_at')})"
        )
        last_run_at = expr(f"coalesce({latest_run_sql}, last_run_at)")
        return (
            specs.join(last_starts_df, "spec_id", "left")
            .withColumn("last_run_at", last_run_at)
            .drop("_last_start")
        )

    def _tidy_ledger(self) -> None:
        ledger = self.ledger()
        create_ledger(ledger)
        if len(ledger.parts()) > MAX_LEDGER_PARTS:
            ledger.overwrite(ledger.read())

    def _run_spec(self, spec: Settings) -> Report:
        """Run one spec and report any failure, including setup errors, so that the remaining specs still run."""
        report = Report(
            spec["spec_id"], spec["dataset_name"], spec["pending_run_id"] or ""
        )
        if report.run_id:
            report.record(self.ledger())
        try:
            return self.run(Definition.from_spec(spec), report=report)
        except Exception as error:
            report = report.failed(error)
            report.record(self.ledger())
            return report
