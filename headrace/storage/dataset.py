"""Datasets: the catalog namespaces that loads write their tables to."""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.columns import quoted, sql_text
from headrace.storage.folders import Folder, unique_name
from headrace.storage.iceberg import IcebergTable
from headrace.storage.parquet import ParquetTable
from headrace.storage.scratch import new_scratch_folder
from headrace.storage.state import StateStore
from headrace.storage.tables import INTERNAL_PREFIX, Table

LEDGER = f"{INTERNAL_PREFIX}loads"
QUARANTINE = f"{INTERNAL_PREFIX}quarantine"
SCHEMA_VERSIONS = f"{INTERNAL_PREFIX}schemas"


def to_catalog_name(name: str) -> str:
    """Sanitize a name for any catalog or file system. Names that differ by more than case remain distinct."""
    lowercased = name.lower()
    sanitized = re.sub(r"[^a-z0-9_]", "_", lowercased)
    return (
        sanitized
        if sanitized and sanitized == lowercased
        else f"{sanitized}_{sha256(lowercased.encode()).hexdigest()[:8]}"
    )


class Dataset:
    """A namespace of tables, created when it is first opened."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, catalog: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        # Use an absolute URL, since the catalog would resolve a relative location against its own directory.
        self.location = Folder(spark, location).absolute_url()
        self._table_class = IcebergTable if catalog else ParquetTable
        self.namespace = ".".join(
            quoted(part) for part in (catalog, to_catalog_name(name)) if part
        )
        location_clause = "" if catalog else f"LOCATION {sql_text(self.location)}"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} {location_clause}")

    def table(self, name: str) -> Table:
        name = to_catalog_name(name)
        return self._table_class(
            self.spark, self.namespace, name, f"{self.location}/{name}"
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self, prefix: str = "") -> list[str]:
        """List the data tables whose names start with `prefix`, excluding internal tables.

        Each name is checked for existence because Spark also lists temporary views, and does not flag a view as
        temporary while another thread is dropping it.
        """
        all_names = (
            row.tableName
            for row in self.spark.sql(f"SHOW TABLES IN {self.namespace}").collect()
        )
        candidates = (
            name
            for name in all_names
            if name.startswith(prefix) and not name.startswith(INTERNAL_PREFIX)
        )
        return sorted(name for name in candidates if self.table(name).exists())


@dataclass(frozen=True)
class Warehouse:
    """Storage for one tenant's datasets and load state.

    `prefix` is prepended to each dataset's name in the catalog. `catalog` names an Iceberg catalog registered in the
    session; if unset, tables are stored as Parquet under `root`.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    catalog: str | None = None

    @classmethod
    def temporary(cls, spark: SparkSession, catalog: str | None = None) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, with a unique prefix to avoid name collisions."""
        return cls(
            spark,
            new_scratch_folder(spark, "warehouse"),
            unique_name("scratch") + "_",
            catalog,
        )

    def dataset(self, name: str) -> Dataset:
        return Dataset(
            self.spark,
            self.prefix + name,
            f"{self.root}/datasets/{to_catalog_name(name)}",
            self.catalog,
        )

    def state(self, dataset_name: str, load_name: str) -> StateStore:
        return StateStore(
            self.spark,
            f"{self.root}/state/{to_catalog_name(dataset_name)}/{to_catalog_name(load_name)}",
        )
