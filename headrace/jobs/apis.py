"""Jobs that load a billing API whose three resources use different pagination strategies."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headrace.operators.shapes import WORD_KEYS
from headrace.plans.connectors import Connectors
from headrace.plans.definition import Definition, Settings
from headrace.plans.reports import Report
from headrace.plans.worker import Worker
from headrace.session import parallel_map
from headrace.storage.dataset import QUARANTINE, Warehouse
from headrace.storage.tables import INTERNAL_PREFIX, Table

RESOURCES = {
    "users": {
        "paginator": {"type": "offset", "limit": 100},
        "data_selector": "data",
        "write_disposition": "replace",
    },
    "invoices": {"paginator": "header_link", "data_selector": "$"},
    "plans": {"params": {"state": "active"}, "data_selector": "$"},
}


def _build_definition(
    name: str, base_url: str, credentials: Settings, *resources: str
) -> Definition:
    resource_configs = [
        {
            "name": resource,
            "endpoint": f"/{resource}",
            "inferred_keys": WORD_KEYS,
            **RESOURCES[resource],
        }
        for resource in resources
    ]
    return Definition(
        name,
        name,
        "rest_api",
        {"base_url": base_url, "resources": resource_configs},
        credentials,
    )


def _get_table_row_counts(report: Report, table: Table) -> DataFrame:
    df = table.read() if table.exists() else table.spark.range(0)
    return df.selectExpr(
        f"{report.load_seq}L AS load_seq",
        f"'{table.name}' AS table_name",
        f"{report.table_rows.get(table.name, 0)}L AS rows_loaded",
        "count(*) AS table_rows",
    )


def load_billing(
    spark: SparkSession,
    base_url: str,
    credentials: Settings,
    connectors_by_run: Mapping[int, Connectors],
) -> DataFrame:
    """Load all resources into one dataset on each run, returning loaded and total row counts per run and table."""
    warehouse = Warehouse.temporary(spark)
    definition = _build_definition("billing", base_url, credentials, *RESOURCES)
    dataset = warehouse.dataset(definition.dataset_name)
    tables = [dataset.table(name) for name in (*RESOURCES, "invoices__lines")]
    row_counts_table = dataset.table("table_sizes")
    row_counts_table.create(
        StructType.fromDDL(
            "load_seq bigint, table_name string, rows_loaded bigint, table_rows bigint"
        )
    )
    for load_seq, connectors in connectors_by_run.items():
        report = Worker(warehouse, connectors).run(definition, load_seq)
        report.raise_if_failed()
        row_counts_table.append(
            reduce(
                DataFrame.union,
                (_get_table_row_counts(report, table) for table in tables),
            )
        )
    return row_counts_table.read()


def load_with_each_credential(
    spark: SparkSession,
    base_url: str,
    credentials_by_resource: Mapping[str, Settings],
    connectors: Connectors,
) -> DataFrame:
    """Load the resources in parallel, each with its own credentials, and return the run statuses and row counts."""
    worker = Worker(Warehouse.temporary(spark), connectors)
    definitions = [
        _build_definition(credentials["auth"]["type"], base_url, credentials, resource)
        for resource, credentials in credentials_by_resource.items()
    ]
    parallel_map(
        spark, lambda definition: worker.run(definition).raise_if_failed(), definitions
    )
    reports_df = worker.ledger().read()
    return reports_df.selectExpr(
        "spec_id AS auth_kind",
        "status",
        "explode(table_rows) AS (table_name, rows_loaded)",
        f"coalesce(table_rows['{QUARANTINE}'], 0) AS broken_collections",
    ).filter(f"NOT startswith(table_name, '{INTERNAL_PREFIX}')")
