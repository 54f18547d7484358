from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headrace import Cursor, DefinitionError, JsonRecords, Load, Resource, Warehouse
from headrace.operators.cursor import filter_since
from headrace.plans.repair import rebuild_checkpoint
from headrace.storage.dataset import QUARANTINE
from tests.comparison import assert_rows_equal, get_executed_plan

COLUMNS = "id bigint, at int"
CURSOR_RESOURCE = Resource("t", primary_key=("id",), cursor=Cursor("at"))


def test_deduplicates_cursor_ties_across_runs(load, frame, any_size):
    runs = [
        [(1, 4), (2, 5)],
        [(2, 5), (3, 5)],
        [],
        [(2, 5), (3, 5), (4, 5), (5, 4), (2, 6)],
    ]
    assert [
        load.write({CURSOR_RESOURCE: frame(COLUMNS, rows)})["t"] for rows in runs
    ] == [2, 1, 0, 2]
    assert_rows_equal(
        load.dataset.read("t"), [(1, 4, 1), (2, 5, 1), (3, 5, 2), (4, 5, 4), (2, 6, 4)]
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    cursors=st.lists(st.integers(0, 3), min_size=6),
    cuts=st.tuples(st.integers(0, 6), st.integers(0, 6)),
)
def test_incremental_load_matches_full_load(spark, frame, cursors, cuts):
    rows = list(enumerate(sorted(cursors)))
    load = Load.into(Warehouse.temporary(spark), "raw")
    for row_count in (*sorted(cuts), len(rows)):
        load.write({CURSOR_RESOURCE: frame(COLUMNS, rows[:row_count])})
    assert_rows_equal(load.dataset.read("t").select("id", "at"), rows)


@pytest.mark.parametrize(
    ("data_type", "start", "below", "at_start"),
    [
        (
            "timestamp",
            "2024-01-15T01:59:59+02:00",
            *(datetime(2024, 1, 14, 23, 59, s, 1, UTC) for s in (58, 59)),
        ),
        (
            "timestamp_ntz",
            "2024-01-15T02:00:00+02:00",
            datetime(2024, 1, 14, 23),
            datetime(2024, 1, 15),
        ),
        ("date", "2024-01-15", date(2024, 1, 14), date(2024, 1, 15)),
        ("decimal(20, 2)", "0.10", Decimal("0.09"), Decimal("0.10")),
        ("bigint", 2**63 - 1, 2**63 - 2, 2**63 - 1),
        ("string", "it's", "it", "it's"),
    ],
)
def test_watermark_round_trips_for_each_data_type(
    load, frame, data_type, start, below, at_start
):
    resource = Resource("t", cursor=Cursor("at", start))
    df = frame(f"id int, at {data_type}", [(1, below), (2, at_start), (3, at_start)])
    load.write({resource: df.filter("id < 3")})
    load.write({resource: df})
    assert_rows_equal(load.dataset.read("t"), [(2, at_start, 1), (3, at_start, 2)])


def test_cursor_filter_is_pushed_down_to_scan(spark, data_dir):
    orders_df = spark.read.parquet(
        str(data_dir / "sf0.001" / "db_orders.parquet")
    ).select("order_id", "updated_at")
    plan = get_executed_plan(
        filter_since(orders_df, "updated_at", "2024-01-15T00:00:00Z")
    )
    assert (
        "GreaterThanOrEqual(updated_at" in plan
        and "ReadSchema: struct<order_id:bigint,updated_at" in plan
    )


def test_quarantines_rows_with_null_cursor(load, frame):
    report = load.run(
        {Resource("t", cursor=Cursor("at", 5)): frame(COLUMNS, [(1, 5), (2, None)])}
    )
    assert (report.rows_loaded, report.marks) == (1, {"t": "5"})
    assert_rows_equal(
        load.dataset.read(QUARANTINE), [("t", "no_cursor", None, '{"id":2}', 1)]
    )


def test_null_in_strict_cursor_fails_run_without_writing(load, frame):
    strict_resource = Resource("t", cursor=Cursor("at", strict=True))
    other_resource = Resource("other")
    report = load.run(
        {
            strict_resource: frame(COLUMNS, [(1, 5), (2, None)]),
            other_resource: frame(COLUMNS, [(1, 1)]),
        }
    )
    assert (report.status, report.rows_loaded, report.marks) == ("failed", 0, {})
    assert "'at'" in report.error_message and load.dataset.table_names() == []


def test_source_receives_watermark_minus_lookback(load, frame):
    noon = datetime(2024, 1, 1, 12, tzinfo=UTC)
    lower_bounds = []
    resource = Resource(
        "t", "merge", ("id",), Cursor("at", "2024-01-01", lookback=timedelta(hours=2))
    )

    def read_source(lower_bound):
        lower_bounds.append(lower_bound)
        return frame("id int, at timestamp", [(1, noon)])

    load.write({resource: read_source})
    load.write({resource: read_source})
    assert lower_bounds == ["2024-01-01", "2024-01-01T10:00:00+00:00"]


def test_numeric_cursor_lookback_is_in_seconds():
    assert (
        Cursor("at", lookback=timedelta(minutes=1)).lower_bound("1700000060")
        == 1_700_000_000
    )


def test_replace_preserves_watermark(load, frame, caplog):
    resource = Resource("t", "replace", cursor=Cursor("at"))
    for _ in range(2):
        load.write({resource: frame(COLUMNS, [(1, 5)])})
    assert_rows_equal(load.dataset.read("t"), [])
    load.write({resource: frame(COLUMNS, [(1, 5), (2, 5), (3, 4)])})
    assert_rows_equal(load.dataset.read("t"), [(2, 5, 3)])
    assert "discards earlier rows" in caplog.text


def test_json_cursor_is_compared_as_timestamp(load, frame):
    resource = Resource("t", cursor=Cursor("$.meta.at"), content=JsonRecords())
    timestamps = [
        "2024-01-01T12:00:00Z",
        "2024-01-01T13:00:00+02:00",
        "2024-01-01T11:00:00-02:00",
    ]
    payloads = [
        (f'{{"n": {index}, "meta": {{"at": "{timestamp}"}}}}',)
        for index, timestamp in enumerate(timestamps)
    ]
    for row_count in (0, 1, 3):
        load.write({resource: frame("payload string", payloads[:row_count])})
    expected = [
        (datetime(2024, 1, 1, hour, tzinfo=UTC), index)
        for hour, index in ((12, 0), (13, 2))
    ]
    assert_rows_equal(load.dataset.read("t").select("meta__at", "n"), expected)


def test_rebuilds_checkpoint_from_target_table(warehouse, load, frame):
    resource = Resource("t", cursor=Cursor("at"))
    load.write({resource: frame(COLUMNS, [(1, 4), (2, 5)])})
    new_load = Load.into(warehouse, "raw", "successor")
    rebuild_checkpoint(new_load.state, resource, load.dataset.read("t"))
    new_load.write({resource: frame(COLUMNS, [(1, 4), (2, 5), (3, 5)])})
    assert_rows_equal(load.dataset.read("t").select("id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize("cursor", [Cursor("absent"), Cursor("at", "soon")])
def test_rejects_invalid_cursor(load, frame, cursor):
    with pytest.raises(DefinitionError):
        load.write({Resource("t", cursor=cursor): frame(COLUMNS, [(1, 1)])})
