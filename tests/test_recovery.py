"""Runs that are cut short, repeated or disturbed end as undisturbed ones do."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext

from headrace import (
    Cursor,
    DefinitionError,
    Extract,
    JsonRecords,
    Load,
    Resource,
    Retry,
    SourceChanged,
)
from headrace.plans.batch import take_batch
from headrace.plans.drill import run_with_fault_injection
from headrace.session import parallel_map
from headrace.storage.dataset import LEDGER
from headrace.storage.parquet import ParquetTable
from headrace.storage.state import StateStore
from tests.comparison import assert_rows_equal, collect_tuples

COLUMNS = "id bigint, at int"
FIRST = [(1, 1), (7, 2)]
SECOND = [(7, 2), (8, 2), (1, 3), (7, 3), (20, 3)]
APPEND_RESOURCE = Resource("t", "append", ("id",), Cursor("at"), key_range=5)


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"disposition": "replace"},
        *({"disposition": "merge", "strategy": it} for it in ("upsert", "scd2")),
    ],
    ids=str,
)
def test_a_run_that_dies_while_publishing_can_be_repeated(
    warehouse, frame, monkeypatch, settings
):
    resource = replace(APPEND_RESOURCE, **settings)
    add_parts = ParquetTable._add_parts
    calm, shaken = (Load.into(warehouse, name) for name in ("calm", "shaken"))

    def write_both(rows: list[tuple], day: int) -> None:
        at = datetime(2024, 1, day, tzinfo=UTC)
        parallel_map(
            warehouse.spark,
            lambda load: load.write({resource: frame(COLUMNS, rows)}, at=at),
            [calm, shaken],
        )

    def add_parts_and_die(*arguments) -> None:
        add_parts(*arguments)
        raise ConnectionError

    write_both(FIRST, 1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "_add_parts", add_parts_and_die)
        shaken.write(
            {resource: frame(COLUMNS, SECOND)}, at=datetime(2024, 1, 2, tzinfo=UTC)
        )
    write_both(SECOND, 2)
    assert_rows_equal(shaken.dataset.read("t"), collect_tuples(calm.dataset.read("t")))


@pytest.mark.parametrize("dies_at", ["t", "t__tags"])
def test_old_child_rows_go_whichever_table_was_published_first(
    load, frame, monkeypatch, dies_at
):
    resource = Resource("t", "merge", ("id",), keys_per_part=9, content=JsonRecords())
    register = ParquetTable._register

    def write(tag: str) -> None:
        load.write(
            {resource: frame("payload string", [(f'{{"id": 1, "tags": ["{tag}"]}}',)])}
        )

    def register_or_die(table: ParquetTable, *arguments) -> None:
        if table.name == dies_at:
            raise ConnectionError
        register(table, *arguments)

    write("old")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ParquetTable, "_register", register_or_die)
        write("new")
    write("new")
    assert_rows_equal(load.dataset.read("t__tags").select("value"), [("new",)])


def test_a_table_swap_that_is_cut_short_is_finished_by_the_next_run(
    spark, load, frame, monkeypatch
):
    run_sql = spark.sql

    def dying_at_rename(statement: str):
        if "RENAME" in statement:
            raise ConnectionError
        return run_sql(statement)

    load.write({Resource("t"): frame("n int", [(1,)])})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(spark, "sql", dying_at_rename)
        load.write({Resource("t"): frame("n double", [(2.5,)])})
    load.write({Resource("t"): frame("n double", [(2.5,)])})
    assert_rows_equal(load.dataset.read("t"), [(1.0, 1), (2.5, 2)])


def test_a_finished_run_can_be_repeated_but_no_earlier_one(load, frame):
    for load_seq, rows in ((1, FIRST), (2, SECOND), (2, SECOND), (3, SECOND)):
        load.write({APPEND_RESOURCE: frame(COLUMNS, rows)}, load_seq)
    assert_rows_equal(load.dataset.read("t").select("id", "at"), {*FIRST, *SECOND})
    with pytest.raises(DefinitionError, match="cannot be repeated"):
        load.write({APPEND_RESOURCE: frame(COLUMNS, FIRST)}, 1)


def test_waits_double_and_only_the_outcome_is_reported(load, frame):
    waits = []
    report = run_with_fault_injection(
        replace(load, retry=Retry(sleep=waits.append)),
        {APPEND_RESOURCE: frame(COLUMNS, FIRST)},
    )
    assert (waits, report.status, report.load_seq) == ([30, 60], "success", 1)
    assert_rows_equal(
        load.dataset.read(LEDGER).select("status", "rows_loaded"), [("success", 2)]
    )
    assert_rows_equal(load.dataset.read("t").select("id", "at"), FIRST)


@pytest.mark.parametrize(
    ("error", "attempts"), [(ConnectionError, 3), (DefinitionError, 1)]
)
def test_a_failing_source_writes_nothing(load, frame, error, attempts):
    calls = []

    def failing(bound):
        calls.append(bound)
        raise error

    report = load.run(
        {APPEND_RESOURCE: frame(COLUMNS, FIRST), Resource("other"): failing}
    )
    assert (report.status, report.rows_loaded, report.error_message) == (
        "failed",
        0,
        error.__name__,
    )
    assert (
        len(calls) == attempts
        and load.dataset.table_names() == []
        and not load.state.read().positions
    )


def test_failed_tasks_are_neither_stored_nor_counted_twice(spark, load):
    def dying_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    rows = spark.range(100, numPartitions=4).selectExpr(
        "id", "CAST(id DIV 10 AS INT) AS at"
    )
    source = Extract(rows.mapInArrow(dying_on_first_attempt, COLUMNS), read_once=True)
    assert (
        load.write({APPEND_RESOURCE: source})["t"]
        == load.dataset.read("t").count()
        == 100
    )


@pytest.mark.parametrize(
    "screened", [[(7, 2)], [(7, 2), (12, 2)]], ids=["one range", "two ranges"]
)
def test_a_source_that_changes_between_reads_cannot_overwrite_other_ranges(
    load, frame, monkeypatch, screened
):
    resource = Resource("t", "merge", ("id",), key_range=5)

    def growing_after_screening(*arguments):
        return replace(take_batch(*arguments), rows=frame(COLUMNS, [*screened, (2, 2)]))

    load.write({resource: frame(COLUMNS, [(1, 1)])})
    monkeypatch.setattr("headrace.plans.load.take_batch", growing_after_screening)
    with pytest.raises(SourceChanged, match="read_once"):
        load.write({resource: frame(COLUMNS, screened)})
    assert_rows_equal(load.dataset.read("t"), [(1, 1, 1)])


def test_a_failed_snapshot_does_not_fail_the_run(spark, load, frame, tmp_path, caplog):
    (tmp_path / "file").touch()
    load = replace(
        load, snapshot=StateStore(spark, str(tmp_path / "file" / "no folder"))
    )
    assert load.run({APPEND_RESOURCE: frame(COLUMNS, FIRST)}).status == "success"
    assert "snapshot failed" in caplog.text


def test_of_two_runs_from_one_state_only_one_can_save(load):
    state = load.state.open()
    load.state.save(state)
    with pytest.raises(FileExistsError):
        load.state.save(state)


def test_a_run_removes_its_scratch_copies_and_nothing_else(
    load, frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "headrace.storage.scratch.shared_root", lambda spark: str(tmp_path)
    )
    (tmp_path / "foreign").touch()
    load.write({APPEND_RESOURCE: Extract(frame(COLUMNS, FIRST), read_once=True)})
    assert list(tmp_path.iterdir()) == [tmp_path / "foreign"]
