"""Run a single worker polling cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headrace.functions.times import Moment
from headrace.plans.connectors import Connectors
from headrace.plans.reports import Retry
from headrace.plans.worker import Worker
from headrace.storage.dataset import Warehouse


def run_due_loads(
    specs_df: DataFrame, now: Moment, connectors: Connectors, retry_policy: Retry
) -> DataFrame:
    """Run all due load specs end to end and return their final reports from the ledger."""
    worker = Worker(
        Warehouse.temporary(specs_df.sparkSession), connectors, retry_policy
    )
    worker.run_due(specs_df, now)
    final_reports_df = worker.ledger().read().filter("status != 'running'")
    return final_reports_df.select(
        "spec_id", "run_id", "dataset_name", "status", "rows_loaded", "error_message"
    )
