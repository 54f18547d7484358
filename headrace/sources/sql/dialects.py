"""SQL dialects: identifier quoting and the metadata queries for tables and primary keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Dialect:
    """Database-specific quoting, JDBC properties and metadata queries.

    The `tables` query returns the name of each table in the connection's default schema and whether it is a view.
    The `key_columns` query returns the position and name of each primary key column of `{table}`. A database without
    these queries can still be read, provided the load definition lists its tables and keys explicitly.
    """

    tables: str | None = None
    key_columns: str | None = None
    quote: str = '"'
    properties: Mapping[str, str] = field(default_factory=dict)

    def quoted(self, name: str) -> str:
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote


def _build_information_schema_dialect(current_schema: str, **options) -> Dialect:
    tables_query = f"""
        SELECT table_name, CASE WHEN table_type = 'BASE TABLE' THEN 0 ELSE 1 END AS is_view
        FROM information_schema.tables WHERE table_schema = {current_schema}"""
    primary_key_query = f"""
        SELECT k.ordinal_position, k.column_name
        FROM information_schema.table_constraints c
        JOIN information_schema.key_column_usage k
          ON k.constraint_name = c.constraint_name AND k.table_schema = c.table_schema AND k.table_name = c.table_name
        WHERE c.constraint_type = 'PRIMARY KEY' AND c.table_schema = {current_schema} AND c.table_name = {{table}}"""
    return Dialect(tables_query, primary_key_query, **options)


DIALECTS = {
    "postgresql": _build_information_schema_dialect("current_schema()"),
    "mysql": _build_information_schema_dialect(
        "DATABASE()", quote="`", properties={"useCursorFetch": "true"}
    ),
    "mariadb": _build_information_schema_dialect("DATABASE()", quote="`"),
    "sqlserver": _build_information_schema_dialect("SCHEMA_NAME()"),
    "derby": Dialect(
        tables="""
            SELECT t.tablename, CASE WHEN t.tabletype = 'V' THEN 1 ELSE 0 END AS is_view
            FROM sys.systables t JOIN sys.sysschemas s ON s.schemaid = t.schemaid
            WHERE t.tabletype IN ('T', 'V') AND s.schemaname = CURRENT SCHEMA""",
        # Derby exposes key columns only as ordinals in the index descriptor, e.g. "UNIQUE BTREE (3, 1)".
        key_columns="""
            SELECT LOCATE(mention, numbers) AS place, columnname
            FROM (
                SELECT columnname, ' ' || TRIM(CHAR(columnnumber)) || ',' AS mention,
                       ' ' || TRIM(TRAILING ')' FROM SUBSTR(described, LOCATE('(', described) + 1)) || ',' AS numbers
                FROM (
                    SELECT f.columnname, f.columnnumber, CAST(i.descriptor AS VARCHAR(4000)) AS described
                    FROM sys.systables t
                    JOIN sys.sysschemas s ON s.schemaid = t.schemaid
                    JOIN sys.sysconstraints c ON c.tableid = t.tableid
                    JOIN sys.syskeys k ON k.constraintid = c.constraintid
                    JOIN sys.sysconglomerates i ON i.conglomerateid = k.conglomerateid
                    JOIN sys.syscolumns f ON f.referenceid = t.tableid
                    WHERE c.type = 'P' AND s.schemaname = CURRENT SCHEMA AND t.tablename = {table}) fields) listed
            WHERE LOCATE(mention, numbers) > 0""",
    ),
}
