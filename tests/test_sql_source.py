"""Tests for the JDBC source, using an in-memory Derby database. All hosts and passwords are fake."""

import re
from contextlib import closing
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id

from headrace import Database, Definition, DefinitionError
from headrace.operators.cursor import filter_since
from headrace.sources.sql.dialects import DIALECTS
from tests.comparison import assert_rows_equal, get_executed_plan

URL = "jdbc:derby:memory:shop;create=true"
DATABASE = Database(URL, max_connections=4, min_rows_per_connection=10)
START = datetime(2024, 1, 1, microsecond=1, tzinfo=UTC)

# The IDs have a large gap, one customer accounts for a third of the rows, and the last row is all nulls.
ORDERS = [
    *(
        (
            n + 10**4 * (n > 1_500),
            10**9 if n % 3 == 0 else n,
            START + timedelta(hours=n),
            "",
        )
        for n in range(2_000)
    ),
    (None, None, None, None),
]
PRICES = [(Decimal("9999999999.99"), date(2024, 1, 15), " Zoë ")]


@pytest.fixture(scope="module", autouse=True)
def shop(spark, frame, tmp_path_factory):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "log")
    )
    tables = {
        "orders": frame(
            "id bigint, customer bigint, changed timestamp, note string", ORDERS
        ),
        '"Price List"': frame("amount decimal(12,2), since date, note string", PRICES),
    }
    for name, df in tables.items():
        df.write.jdbc(URL, name)


def rows_per_connection(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def definition(config: dict, url: str = URL, **settings) -> Definition:
    return Definition(
        "shop", "raw", "sql_database", config, {"connection_string": url}, **settings
    )


def execute(spark, url: str, *statements: str) -> None:
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


@pytest.mark.parametrize("split_column", [None, "id", "customer", "changed"])
def test_reads_each_row_exactly_once_for_any_split_column(spark, split_column):
    assert_rows_equal(DATABASE.read(spark, "ORDERS", split_column=split_column), ORDERS)


def test_partitions_are_balanced_despite_gaps_and_skew(spark):
    partition_sizes = rows_per_connection(DATABASE.read(spark, "ORDERS"))
    assert len(partition_sizes) == 4 and max(partition_sizes) < 0.4 * len(ORDERS)


def test_incremental_read_balances_partitions_and_pushes_down_filter(spark):
    lower_bound = START + timedelta(hours=1_800)
    df = filter_since(
        DATABASE.read(spark, "ORDERS", "changed", lower_bound),
        "changed",
        lower_bound,
        keep_nulls=True,
    )
    assert re.search(
        r"PushedFilters: \[\*\S*changed", get_executed_plan(df)
    ) and "Filter " not in get_executed_plan(df)
    partition_sizes = rows_per_connection(df)
    assert sum(partition_sizes) == 201 and max(partition_sizes) < 80


def test_partitioned_read_excludes_concurrent_inserts(spark):
    database = replace(DATABASE, url="jdbc:derby:memory:busy;create=true")
    spark.range(100).write.jdbc(database.url, "log")
    df = database.read(spark, "LOG", "id")
    spark.range(100, 105).write.mode("append").jdbc(database.url, "log")
    assert_rows_equal(df, [(number,) for number in range(100)])


def test_small_table_uses_single_connection(spark):
    assert rows_per_connection(Database(URL).read(spark, "ORDERS")) == [len(ORDERS)]


def test_loads_all_tables_by_default_and_preserves_types(worker):
    assert worker.run(definition({})).rows_loaded == len(ORDERS) + len(PRICES)
    prices_df = worker.warehouse.dataset("raw").read("Price List").drop("_load_seq")
    assert [dtype for _, dtype in prices_df.dtypes] == [
        "decimal(12,2)",
        "date",
        "string",
    ]
    assert_rows_equal(prices_df, PRICES)


def test_tables_config_overrides_tables_unless_empty(worker, caplog):
    incremental_entry = {
        "name": "orders",
        "incremental": {"cursor_path": "id", "initial_value": 11_990},
    }
    config = {"tables": ["Price List"], "tables_config": [incremental_entry]}
    assert [worker.run(definition(config)).rows_loaded for _ in range(2)] == [10, 0]
    assert "which is ignored" in caplog.text and worker.warehouse.dataset(
        "raw"
    ).table_names() == ["orders"]
    assert worker.run(definition(config | {"tables_config": []})).rows_loaded == len(
        PRICES
    )


def test_missing_table_fails_run_before_loading_any_table(worker):
    report = worker.run(definition({"tables": ["orders", "returns"]}))
    assert report.status == "failed" and "'returns'" in report.error_message
    assert worker.warehouse.dataset("raw").table_names() == []


def test_merge_without_primary_key_matches_on_row_hash_and_warns(worker, caplog):
    for _ in range(2):
        worker.run(
            definition({"tables": ["orders"]}, disposition="merge")
        ).raise_if_failed()
    assert_rows_equal(
        worker.warehouse.dataset("raw").read("orders").drop("_row_digest"),
        [(*row, 2) for row in ORDERS],
    )
    assert "no primary key" in caplog.text


def test_primary_key_lookup_preserves_column_order_and_ignores_other_constraints(spark):
    url = "jdbc:derby:memory:keys;create=true"
    columns = ", ".join(f"c{n} INT NOT NULL" for n in range(1, 13))
    execute(
        spark,
        url,
        f"CREATE TABLE wide ({columns}, UNIQUE (c4), PRIMARY KEY (c12, c3, c10))",
        "CREATE TABLE loose (c1 INT NOT NULL UNIQUE)",
        "CREATE TABLE other.loose (c1 INT PRIMARY KEY)",
    )
    assert [Database(url).primary_key(spark, table) for table in ("WIDE", "LOOSE")] == [
        ("c12", "c3", "c10"),
        (),
    ]


def test_merge_defaults_to_source_primary_key(spark, worker):
    url = "jdbc:derby:memory:depots;create=true"
    execute(
        spark,
        url,
        "CREATE TABLE stock (product INT, depot INT, on_hand INT, PRIMARY KEY (product, depot))",
    )
    for values_sql in ("(1, 1, 5), (1, 2, 6)", "(1, 2, NULL), (2, 1, 7)"):
        execute(
            spark, url, "DELETE FROM stock", f"INSERT INTO stock VALUES {values_sql}"
        )
        assert worker.run(definition({}, url, disposition="merge")).rows_loaded == 2
    assert_rows_equal(
        worker.warehouse.dataset("raw").read("stock"),
        [(1, 1, 5, 1), (1, 2, None, 2), (2, 1, 7, 2)],
    )


@pytest.mark.parametrize(
    ("text", "url"),
    [
        (
            "postgres://me:made%40up@db.test:5432/shop?ssl=true",
            "jdbc:postgresql://db.test:5432/shop?ssl=true",
        ),
        ("mysql+pymysql://me:made@up@db.test/shop", "jdbc:mysql://db.test/shop"),
        (
            "mssql://me:made%40up@db.test/shop?encrypt=true",
            "jdbc:sqlserver://db.test;databaseName=shop;encrypt=true",
        ),
    ],
)
def test_converts_connection_string_to_jdbc_url_without_password(text, url):
    database = Database.from_connection_string(text)
    assert (database.url, database.properties) == (
        url,
        {"user": "me", "password": "made@up"},
    )
    assert "made" not in repr(database)


def test_unknown_dialect_requires_explicit_table_list(spark):
    database = replace(DATABASE, url="jdbc:other://db.test")
    assert database.find_tables(spark, ["a"]) == {"a": "a"}
    with pytest.raises(DefinitionError, match="list the tables"):
        database.find_tables(spark)


def test_standard_catalog_queries_return_tables_and_primary_keys():
    dialect = DIALECTS["postgresql"]
    with duckdb.connect() as connection:
        connection.execute(
            "CREATE TABLE t (a INT, b INT, c INT UNIQUE, PRIMARY KEY (b, a)); CREATE VIEW v AS FROM t"
        )
        assert sorted(connection.sql(dialect.tables).fetchall()) == [("t", 0), ("v", 1)]
        assert sorted(
            connection.sql(dialect.key_columns.format(table="'t'")).fetchall()
        ) == [(1, "b"), (2, "a")]
