"""Iceberg tables in a REST catalog. Requires the Iceberg Spark runtime on the classpath."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.functions import col, expr

from headrace.functions.columns import quote_identifiers, quoted
from headrace.operators.evolution import (
    get_added_fields,
    conform_to_schema,
    evolve_schema,
    get_retyped_fields,
)
from headrace.storage.scratch import materialize
from headrace.storage.tables import (
    PARTITION_COLUMN,
    TableChange,
    Publish,
    Table,
    partition_filter_sql,
)


def rest_catalog_settings(
    catalog: str,
    uri: str,
    warehouse: str = "default",
    *,
    s3_endpoint: str | None = None,
    region: str | None = None,
    token_url: str | None = None,
    client_id: str | None = None,
    client_secret: str | None = None,
) -> dict[str, str]:
    """Build the Spark config for a REST catalog. OAuth2 is enabled only if all three of its values are provided."""
    options = {
        "type": "rest",
        "uri": uri,
        "warehouse": warehouse,
        "s3.endpoint": s3_endpoint,
        "client.region": region,
    }
    if token_url and client_id and client_secret:
        options |= {
            "oauth2-server-uri": token_url,
            "credential": f"{client_id}:{client_secret}",
        }
    prefix = f"spark.sql.catalog.{catalog}"
    return {prefix: "org.apache.iceberg.spark.SparkCatalog"} | {
        f"{prefix}.{name}": value for name, value in options.items() if value
    }


class IcebergTable(Table):
    """An Iceberg table. Each change commits as a single snapshot, regardless of how many partitions it replaces.

    Iceberg writes and commits in one step, so all work is deferred until the change is published.
    """

    def stage(self, change: TableChange) -> Publish:
        return lambda: (
            self._replace(change)
            if change.parts is None or not self.exists()
            else self._update(change)
        )

    def parts(self) -> set[str]:
        if not self.exists():
            return set()
        partitions = (
            self.spark.table(f"{self.identifier}.partitions")
            .select(f"partition.{PARTITION_COLUMN}")
            .collect()
        )
        return {row[PARTITION_COLUMN] for row in partitions}

    def drop_parts(self, partitions: Collection[str]) -> None:
        self.spark.sql(
            f"DELETE FROM {self.identifier} WHERE {partition_filter_sql(partitions)}"
        )

    def _replace(self, change: TableChange) -> int:
        df, get_loaded_count = change.with_counter(change.labelled())
        df.writeTo(self.identifier).using("iceberg").partitionedBy(
            col(PARTITION_COLUMN)
        ).createOrReplace()
        return get_loaded_count()

    def _update(self, change: TableChange) -> int:
        current_schema = self.schema()
        new_schema = evolve_schema(current_schema, change.schema, mixed_as_text=True)
        change = change.conformed(new_schema)
        if get_retyped_fields(current_schema, new_schema):
            return self._replace(self._with_other_parts(change))
        self._add_columns(get_added_fields(current_schema, new_schema))
        return self._merge(change) if change.edit else self._overwrite(change)

    def _overwrite(self, change: TableChange) -> int:
        df, get_loaded_count = change.with_counter(change.labelled())
        df.writeTo(self.identifier).overwrite(expr(partition_filter_sql(change.parts)))
        return get_loaded_count()

    def _merge(self, change: TableChange) -> int:
        """Apply the row-level edit in a single `MERGE`, touching only the files that contain the affected keys.

        The merge source is the union of one delete marker per key and the rows to insert.
        """
        keys_df = change.edit.keys.rows
        key_cols = quote_identifiers(change.edit.keys.names)
        df, get_loaded_count = change.with_counter(change.edit.rows)
        inserts_df = materialize(df)
        loaded_count = get_loaded_count()
        deletes_df = conform_to_schema(
            keys_df.selectExpr(*key_cols).distinct(), inserts_df.schema
        )
        source_df = deletes_df.selectExpr("*", "true AS _removes").unionByName(
            inserts_df.selectExpr("*", "false AS _removes")
        )
        target = quoted(self.name)
        conditions = [
            f"{target}.{partition_filter_sql(change.parts)}",
            *(f"{target}.{name} = _edit.{name}" for name in key_cols),
        ]
        merge_writer = source_df.alias("_edit").mergeInto(
            self.identifier, expr(" AND ".join(["_removes", *conditions]))
        )
        merge_writer.whenMatched().delete().whenNotMatched(
            expr("NOT _removes")
        ).insertAll().merge()
        return loaded_count
