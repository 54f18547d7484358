import json
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headrace import (
    DefinitionError,
    JsonRecords,
    Load,
    Resource,
    SchemaConflict,
    Warehouse,
)
from headrace.operators.normalize import nest_children
from headrace.operators.shapes import WORD_KEYS
from headrace.storage.dataset import QUARANTINE
from tests.comparison import assert_rows_equal, collect_tuples

COLLIDING_RECORDS = [
    {"Channel": "X", "Tags": ["a"], "a": {"b": [1]}},
    {"channel": "web", "tags": ["b"], "a": [{"b": [2]}]},
    {"CHANNEL": "Y", "tags": [{"value": "c"}], "a__b": 3},
    {"a": {"b": 4}, "a_": {"b": 5}},
    {"a": {"_b": 6}, "channel": "mail"},
]


@pytest.fixture
def append(load, frame):
    def write(*records, mixed_as_text: bool = True, **options) -> dict[str, int]:
        resource = Resource(
            "t",
            content=JsonRecords(link=("n",), **options),
            mixed_as_text=mixed_as_text,
        )
        payloads = (
            record if isinstance(record, str) else json.dumps(record)
            for record in records
        )
        return load.write(
            {resource: frame("n int, payload string", enumerate(payloads))}
        )

    return write


@pytest.fixture
def values_in(load):
    """Provide a function that returns the distinct non-null values of each inferred column in a table."""

    def get_column_values(table: str) -> list[set]:
        df = load.dataset.read(table).drop("n", "_root_n", "_pos_0", "_load_seq")
        return sorted(
            (set(column) - {None} for column in zip(*collect_tuples(df))), key=min
        )

    return get_column_values


def test_infers_types_from_all_records(load, append):
    records = [
        {
            "whole": 1,
            "number": 1,
            "flag": True,
            "mixed": 1,
            "time": "2024-01-01T00:00:00Z",
            "never": None,
        }
    ] * 50
    append(*records, {"number": 2.5, "mixed": "x", "deep": {"er": {"still": 2**63}}})
    assert dict(load.dataset.read("t").drop("n", "_load_seq").dtypes) == {
        "whole": "bigint",
        "number": "double",
        "flag": "boolean",
        "mixed": "string",
        "time": "string",
        "deep__er__still": "double",
    }


def test_normalized_records_round_trip(load, append):
    records = [
        {
            "notes": [
                {"by": "a", "files": [{"size": 3}, {"size": 1}]},
                {"by": "", "files": []},
            ]
        },
        {"notes": []},
    ]
    assert append(*records) == {
        "t": 2,
        "t__notes": 2,
        "t__notes__files": 2,
        "_ingest_schemas": 3,
    }
    root_df, notes_df, files_df = (
        load.dataset.read(name).drop("_load_seq") for name in load.dataset.table_names()
    )
    nested_df = (
        nest_children(root_df, nest_children(notes_df, files_df, "files"), "notes")
        .orderBy("n")
        .drop("n")
    )
    assert nested_df.toArrow().to_pylist() == records


def test_field_can_mix_scalars_objects_and_arrays(load, append):
    append({"x": 1}, {"x": {"y": 2}}, {"x": [3, {"z": 4}, [5]]})
    assert_rows_equal(
        load.dataset.read("t").select("x", "x__y"), [(1, None), (None, 2), (None, None)]
    )
    assert_rows_equal(
        load.dataset.read("t__x").select("_pos_0", "value", "z"),
        [(0, 3, None), (1, None, 4), (2, None, None)],
    )
    assert_rows_equal(
        load.dataset.read("t__x__value").select("_pos_0", "_pos_1", "value"),
        [(2, 0, 5)],
    )


def test_colliding_field_names_get_separate_columns(append, values_in):
    record = {
        "a": {"b": 1},
        "a__b": 2,
        "a.b": 3,
        "A": {"B": 4},
        "n": 5,
        "_load_seq": 6,
        "": 7,
        "`é'": 8,
    }
    append(record)
    append({"A": {"B": 4}, "a.b": 3})
    assert values_in("t") == [{value} for value in range(1, 9)]


def test_json_keys_are_case_sensitive(append, values_in):
    append({"mail": 1, "xs": [{"k": 3}, {"K": 4}]}, {"Mail": 2, "xs": [{"k": 3}]})
    assert (values_in("t"), values_in("t__xs")) == ([{1}, {2}], [{3}, {4}])


def test_type_mismatch_adds_text_column_without_rewriting_files(load, append):
    append({"x": 1})
    original_files = set(load.dataset.read("t").inputFiles())
    append({"x": 2}, {"x": "high"})
    assert_rows_equal(
        load.dataset.read("t").select("x", "x___text"),
        [(1, None), (2, None), (None, "high")],
    )
    assert original_files < set(load.dataset.read("t").inputFiles())
    with pytest.raises(SchemaConflict, match="'x'"):
        append({"x": True}, mixed_as_text=False)


def test_declared_columns_always_exist_and_hinted_columns_require_data(load, append):
    options = {
        "types": {"pinned": "bigint", "raw": "json"},
        "hints": {"late": "boolean"},
    }
    append({"raw": {"k": [1]}}, **options)
    assert (
        load.dataset.table_names() == ["t"]
        and "late" not in load.dataset.read("t").columns
    )
    append({"pinned": "7", "late": "yes"}, {"late": True}, **options)
    expected = [(None, '{"k":[1]}', None), (None, None, None), (None, None, True)]
    assert_rows_equal(load.dataset.read("t").select("pinned", "raw", "late"), expected)


def test_quarantines_non_object_payloads_with_raw_text(load, append):
    # The invalid payloads are synthetic test data.
    append({}, "[1]", '{"cut', "")
    expected = [("not_object", "[1]"), ("malformed", '{"cut'), ("empty", "")]
    assert_rows_equal(
        load.dataset.read(QUARANTINE).select("reason", "record"), expected
    )


@pytest.mark.parametrize("key", ["user{}", "User{}"])
def test_objects_with_dynamic_keys_can_be_stored_as_json(load, append, key):
    record = {
        "name": "a",
        "scores": {key.format(number): number for number in range(9)},
    }
    append(record, types={"scores": "json"})
    append(record, inferred_keys=WORD_KEYS)
    scores_json = json.dumps(record["scores"], separators=(",", ":"))
    assert_rows_equal(
        load.dataset.read("t").drop("n", "_load_seq"),
        [(scores_json, "a", None), (None, "a", json.dumps(record))],
    )


def test_string_columns_preserve_number_formatting(load, append):
    numbers = ["2.50", "1e2", "-0", "7", "-1.0E-7", "12345678901234567890123"]
    append(
        *(f'{{"note": "1.0 \\" 2", "x": {number}}}' for number in numbers),
        {"x": "a"},
        inferred_keys=WORD_KEYS,
    )
    assert_rows_equal(load.dataset.read("t").select("x"), zip([*numbers, "a"]))


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.permutations(COLLIDING_RECORDS),
    st.sets(st.integers(1, len(COLLIDING_RECORDS) - 1), min_size=1, max_size=2),
)
def test_output_is_independent_of_record_order_and_batch_boundaries(
    spark, frame, records, split_points
):
    def load_batches(*batches: list[dict]) -> dict[str, list]:
        load = Load.into(Warehouse.temporary(spark), "raw")
        for batch in batches:
            df = frame(
                "n int, payload string",
                [
                    (COLLIDING_RECORDS.index(record), json.dumps(record))
                    for record in batch
                ],
            )
            load.write({Resource("t", content=JsonRecords(link=("n",))): df})
        tables = {
            name: load.dataset.read(name).drop("_load_seq").toArrow()
            for name in load.dataset.table_names()
        }
        return {
            name: sorted(str(sorted(row.items())) for row in table.to_pylist())
            for name, table in tables.items()
        }

    assert load_batches(
        *(
            records[start:stop]
            for start, stop in pairwise([0, *sorted(split_points), None])
        )
    ) == load_batches(COLLIDING_RECORDS)


def test_child_tables_require_link_columns(load, frame):
    with pytest.raises(DefinitionError, match="link"):
        load.write(
            {
                Resource("t", content=JsonRecords()): frame(
                    "payload string", [('{"xs": [1]}',)]
                )
            }
        )
