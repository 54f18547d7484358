"""Tests for source scan counts and consistent edge-case handling with and without source materialization."""

from dataclasses import replace

import pytest

from headrace import Cursor, Extract, Resource
from headrace.storage.dataset import QUARANTINE
from headrace.storage.parquet import ParquetTable
from tests.comparison import assert_rows_equal

COLUMNS = "id bigint, at int"
APPEND_RESOURCE = Resource("t", "append", ("id",), Cursor("at"))


@pytest.mark.parametrize(
    ("disposition", "passes"), [("append", 2), ("replace", 2), ("merge", 4)]
)
def test_valid_rejected_and_boundary_rows_share_source_scans(
    load, frame, counting, disposition, passes
):
    resource = replace(APPEND_RESOURCE, disposition=disposition)
    source_rows = [(1, 1), (2, 1), (3, 2), (4, None)]
    load.write({resource: frame(COLUMNS, [(1, 1)])})
    df, rows_read = counting(frame(COLUMNS, source_rows))
    assert load.write({resource: df}) == {"t": 2, QUARANTINE: 1}
    assert rows_read.value == passes * len(source_rows)


@pytest.mark.parametrize("read_once", [False, True])
def test_handles_nulls_and_duplicates_at_unchanged_watermark(
    load, frame, any_size, read_once
):
    initial_rows = [(1, 5), (1, 5), (None, 5), (9, None), (9, None)]
    runs = [
        ("append", initial_rows),
        ("append", [*initial_rows, (2, 5)]),
        ("merge", [*initial_rows, (2, 5), (3, 5), (None, 6)]),
    ]
    counts_per_run = [
        load.write(
            {
                replace(APPEND_RESOURCE, disposition=disposition): Extract(
                    frame(COLUMNS, rows), read_once=read_once
                )
            }
        )
        for disposition, rows in runs
    ]
    assert [(counts["t"], counts[QUARANTINE]) for counts in counts_per_run] == [
        (3, 2),
        (1, 2),
        (1, 3),
    ]
    assert_rows_equal(
        load.dataset.read("t"),
        [(1, 5, 1), (1, 5, 1), (None, 5, 1), (2, 5, 2), (3, 5, 3)],
    )
    expected_rejects = [("no_cursor", '{"id":9}')] * 6 + [("no_key", '{"at":6}')]
    assert_rows_equal(
        load.dataset.read(QUARANTINE).select("reason", "record"), expected_rejects
    )
    position = load.state.read().positions["t"]
    assert (position.mark, load.state.read_ties(position).rows.count()) == ("5", 4)


@pytest.mark.parametrize(
    "values",
    [("id", "at"), ("id", "int(NULL) AS at"), ("array(id) AS id", "0 AS at")],
    ids=str,
)
def test_run_without_new_rows_leaves_table_and_watermark_unchanged(load, frame, values):
    df = frame(COLUMNS, [(1, 1)])
    table = load.dataset.table("t")
    load.write({APPEND_RESOURCE: df})
    before = table.parts(), table.schema(), load.state.read().positions
    assert load.write({APPEND_RESOURCE: df.selectExpr(*values)})["t"] == 0
    assert (
        load.write({APPEND_RESOURCE: df.selectExpr(*values).filter("false")})["t"] == 0
    )
    assert (table.parts(), table.schema(), load.state.read().positions) == before


def test_computes_row_count_and_watermark_when_write_is_deferred_to_publish(
    load, frame, monkeypatch
):
    original_stage = ParquetTable.stage
    monkeypatch.setattr(ParquetTable, "writes_when_staged", False)
    monkeypatch.setattr(
        ParquetTable,
        "stage",
        lambda table, change: lambda: original_stage(table, change)(),
    )
    assert load.write({APPEND_RESOURCE: frame(COLUMNS, [(1, 1), (2, None)])})["t"] == 1
    assert load.state.read().positions["t"].mark == "1"
