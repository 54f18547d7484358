"""Tests for table appends, replacement and schema evolution."""

from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from headrace import DefinitionError, Load, Resource, SchemaConflict
from headrace.operators.evolution import evolve_schema
from headrace.storage.dataset import SCHEMA_VERSIONS, to_catalog_name
from headrace.storage.iceberg import rest_catalog_settings
from headrace.storage.scratch import materialize
from tests.comparison import assert_rows_equal

APPENDED = Resource("t")
REPLACED = Resource("t", "replace")


@pytest.mark.parametrize(
    ("stored", "offered", "common"),
    [
        ("int", "bigint", "bigint"),
        ("double", "bigint", "double"),
        ("decimal(5,2)", "int", "decimal(12,2)"),
        ("string", "void", "string"),
        ("decimal(38,0)", "decimal(2,1)", None),
        ("boolean", "string", None),
        ("date", "timestamp", None),
    ],
)
def test_widens_only_numeric_types(spark, stored, offered, common):
    schemas = StructType.fromDDL(f"x {stored}"), StructType.fromDDL(f"X {offered}")
    if common:
        assert evolve_schema(*schemas).simpleString() == f"struct<x:{common}>"
    else:
        with pytest.raises(SchemaConflict, match="'x'"):
            evolve_schema(*schemas)


def test_schema_evolution_adds_null_fills_and_widens_columns(load, frame):
    load.write({APPENDED: frame("n int, `old.name` string", [(1, "a")])})
    load.write({APPENDED: frame("n int, `old.name` string", [(2, "")])})
    load.write(
        {APPENDED: frame("new boolean, N decimal(3,1)", [(True, Decimal("2.5"))])}
    )
    expected = [(1, "a", 1, None), (2, "", 2, None), (Decimal("2.5"), None, 3, True)]
    assert_rows_equal(load.dataset.read("t"), expected)
    assert_rows_equal(
        load.dataset.read(SCHEMA_VERSIONS).select("_load_seq", "columns.n"),
        [(1, "int"), (3, "decimal(11,1)")],
    )

    report = load.run({APPENDED: frame("n string, more int", [("x", 1)])})
    assert report.status == "failed" and "'n'" in report.error_message
    assert_rows_equal(load.dataset.read("t"), expected)


def test_replace_overwrites_schema_and_allows_empty_input(load, frame):
    load.write({APPENDED: frame("n int, old string", [(1, "a")])})
    load.write({REPLACED: frame("n string", [("x",)])})
    assert_rows_equal(load.dataset.read("t"), [("x", 2)])
    load.write({REPLACED: frame("n string", [])})
    assert (
        load.dataset.read("t").columns == ["n", "_load_seq"]
        and load.dataset.read("t").isEmpty()
    )


def test_replaced_folders_are_retained_and_listed_as_unused(load, frame):
    load.write({REPLACED: frame("n int", [(1,)])})
    (old_file,) = load.dataset.read("t").inputFiles()
    load.write({REPLACED: frame("n int", [(2,)])})
    (unused_folder,) = load.dataset.table("t").unused_folders()
    assert unused_folder.removeprefix("file:") in old_file
    assert_rows_equal(load.dataset.spark.read.parquet(old_file), [(1, 1)])


def test_two_loads_can_append_to_same_table(warehouse, frame):
    for name in ("one", "two"):
        Load.into(warehouse, "raw", name).write(
            {APPENDED: frame("name string", [(name,)])}
        )
    assert_rows_equal(warehouse.dataset("raw").read("t"), [("one", 1), ("two", 1)])


def test_does_not_replace_table_created_outside_headrace(load, frame):
    frame("theirs int", [(1,)]).write.saveAsTable(load.dataset.table("t").identifier)
    with pytest.raises(SchemaConflict, match="not made by a load"):
        load.write({REPLACED: frame("n int", [(2,)])})
    assert_rows_equal(load.dataset.read("t"), [(1,)])


def test_skipped_resource_is_not_read(load):
    assert (
        load.write({Resource("t", "skip"): lambda bound: pytest.fail("it was read")})
        == {}
    )
    assert load.dataset.table_names() == [] and load.state.read() is None


def test_rejects_invalid_settings_before_writing(warehouse, frame):
    df = frame("n int", [(1,)])
    with pytest.raises(DefinitionError, match="write_disposition"):
        Load.into(warehouse, "raw", disposition="Append").write(
            {REPLACED: df, Resource("other"): df}
        )
    with pytest.raises(DefinitionError, match="twice"):
        Load.into(warehouse, "raw").write({APPENDED: df, Resource("T"): df})
    assert warehouse.dataset("raw").table_names() == []


def test_catalog_names_are_unique_ascii_identifiers():
    names = [to_catalog_name(name) for name in ("a_b", "a-b", "a b", "../a", "", "é")]
    assert len(set(names)) == len(names) and all(
        name.isascii() and name.isidentifier() for name in names
    )


def test_materialize_preserves_variant_integer_and_decimal_types(frame):
    docs_df = frame("text string", [('{"n": 2}',), ('{"n": 2.5}',)]).selectExpr(
        "parse_json(text) AS doc"
    )
    schemas_df = materialize(docs_df).selectExpr("schema_of_variant(doc)")
    assert_rows_equal(
        schemas_df, [("OBJECT<n: BIGINT>",), ("OBJECT<n: DECIMAL(2,1)>",)]
    )


def test_rest_catalog_authenticates_only_with_complete_credentials():
    # The hosts and credentials are fake.
    partial_credentials = {
        "token_url": "https://login.example.test",
        "client_id": "made-up-id",
    }
    anonymous_conf = rest_catalog_settings(
        "lake", "https://catalog.example.test", **partial_credentials
    )
    authenticated_conf = rest_catalog_settings(
        "lake",
        "https://catalog.example.test",
        **partial_credentials,
        client_secret="made-up",
    )
    assert (
        anonymous_conf["spark.sql.catalog.lake.type"] == "rest"
        and "spark.sql.catalog.lake.credential" not in anonymous_conf
    )
    assert (
        authenticated_conf["spark.sql.catalog.lake.credential"] == "made-up-id:made-up"
    )
