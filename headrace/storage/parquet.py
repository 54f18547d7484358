"""External Parquet tables in the session catalog.

Data is always written to a new directory and published by updating the partition location. As a result, a merge can
read the table it replaces, running queries keep their input files, and no file is ever overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql.types import StructType

from headrace.functions.columns import quoted, sql_text
from headrace.operators.evolution import (
    get_added_fields,
    evolve_schema,
    get_retyped_fields,
)
from headrace.storage.folders import Folder, unique_name
from headrace.storage.tables import (
    INTERNAL_PREFIX,
    PARTITION_COLUMN,
    TableChange,
    Publish,
    Table,
)


class ParquetTable(Table):
    writes_when_staged = True

    def exists(self) -> bool:
        """Check whether the table exists, completing any swap that was interrupted after the old table was dropped."""
        if super().exists():
            return True
        if not self.spark.catalog.tableExists(self._successor):
            return False
        self._promote_successor()
        return True

    def stage(self, change: TableChange) -> Publish:
        current_schema = self.schema()
        new_schema = evolve_schema(
            StructType() if change.parts is None else current_schema,
            change.schema,
            mixed_as_text=True,
        )
        change = change.conformed(new_schema)
        if change.parts is not None and get_retyped_fields(current_schema, new_schema):
            change = self._with_other_parts(change)
        locations, loaded_count = self._write_files(change)

        def publish() -> int:
            self._register(locations, change.parts, current_schema, new_schema)
            return loaded_count

        return publish

    def parts(self) -> set[str]:
        if not self.exists():
            return set()
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.identifier}").collect()
        return {
            row.partition.removeprefix(f"{PARTITION_COLUMN}=") for row in partitions
        }

    def drop_parts(self, partitions: Collection[str]) -> None:
        if partitions:
            self.spark.sql(
                f"ALTER TABLE {self.identifier} DROP IF EXISTS {', '.join(map(_partition_spec_sql, partitions))}"
            )

    def unused_folders(self) -> list[str]:
        """List orphaned directories left by replaced data and by failed or empty runs.

        Intended for a retention job, which must only delete them while no load is running.
        """
        referenced = {
            name
            for url in self.spark.table(self.identifier).inputFiles()
            for name in url.split("/")[-3:-1]
        }
        return sorted(
            f"{self.location}/{name}"
            for name in set(Folder(self.spark, self.location).names()) - referenced
        )

    def _write_files(self, change: TableChange) -> tuple[dict[str, str], int]:
        """Write the data files and return the location of each written partition and the loaded row count."""
        if change.parts is not None and not change.parts:
            return {}, 0
        output_dir = f"{self.location}/{unique_name('data')}"
        df, get_loaded_count = change.with_counter(change.labelled())
        if change.only_part:
            df.drop(PARTITION_COLUMN).write.parquet(output_dir)
            return {change.only_part: output_dir}, get_loaded_count()
        df.write.partitionBy(PARTITION_COLUMN).parquet(output_dir)
        partition_dirs = [
            name
            for name in Folder(self.spark, output_dir).names()
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]
        return {
            name.removeprefix(f"{PARTITION_COLUMN}="): f"{output_dir}/{name}"
            for name in partition_dirs
        }, get_loaded_count()

    def _register(
        self,
        locations: Mapping[str, str],
        replaced_partitions: Collection[str] | None,
        current_schema: StructType,
        new_schema: StructType,
    ) -> None:
        is_breaking_change = bool(
            get_retyped_fields(current_schema, new_schema)
            or get_added_fields(new_schema, current_schema)
        )
        if not current_schema:
            self._create(self.identifier, new_schema, locations)
        elif replaced_partitions is None and (
            is_breaking_change or not self.parts() <= locations.keys()
        ):
            self._recreate(new_schema, locations)
        else:
            self._add_columns(get_added_fields(current_schema, new_schema))
            self._add_parts(self.identifier, locations)
            for part, location in locations.items():
                self.spark.sql(
                    f"ALTER TABLE {self.identifier} {_partition_spec_sql(part)} SET LOCATION {sql_text(location)}"
                )
            self.drop_parts(set(replaced_partitions or ()) - locations.keys())

    def _create(
        self, identifier: str, schema: StructType, locations: Mapping[str, str]
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {identifier} ({schema.toDDL()}, {PARTITION_COLUMN} STRING) USING parquet "
            f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION {sql_text(self.location)}"
        )
        self._add_parts(identifier, locations)

    def _recreate(self, schema: StructType, locations: Mapping[str, str]) -> None:
        """Register the new data as a staging table and swap it in, so readers never see a mix of old and new rows."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._successor}")
        self._create(self._successor, schema, locations)
        self.spark.sql(f"DROP TABLE {self.identifier}")
        self._promote_successor()

    @property
    def _successor(self) -> str:
        return f"{self.namespace}.{quoted(f'{INTERNAL_PREFIX}next_{self.name}')}"

    def _promote_successor(self) -> None:
        self.spark.sql(f"ALTER TABLE {self._successor} RENAME TO {self.identifier}")

    def _add_parts(self, identifier: str, locations: Mapping[str, str]) -> None:
        if locations:
            clauses = " ".join(
                f"{_partition_spec_sql(part)} LOCATION {sql_text(location)}"
                for part, location in locations.items()
            )
            self.spark.sql(f"ALTER TABLE {identifier} ADD IF NOT EXISTS {clauses}")


def _partition_spec_sql(part: str) -> str:
    return f"PARTITION ({PARTITION_COLUMN} = {sql_text(part)})"
