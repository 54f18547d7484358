import json
from dataclasses import replace
from datetime import UTC, datetime
from random import Random

import pytest

from headrace import Cursor, DefinitionError, Extract, JsonRecords, Resource
from headrace.jobs import shared_sql
from headrace.jobs.inputs import get_run_time
from headrace.jobs.merges import nested_history_merge
from headrace.plans.batch import take_batch
from headrace.plans.merges import plan_merge
from headrace.plans.repair import backfill, rollback_run
from headrace.plans.unpack import normalize_batch
from headrace.plans.writes import RunContext
from headrace.storage.dataset import QUARANTINE
from tests.comparison import (
    assert_rows_equal,
    get_executed_plan,
    run_sql,
    collect_tuples,
)

COLUMNS = "id bigint, version int, text string"
MERGE_RESOURCE = Resource("t", "merge", ("id",), order_by=("version",), key_range=3)
RUN_PARTITIONED_RESOURCE = replace(MERGE_RESOURCE, key_range=None, keys_per_part=4)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month, tzinfo=UTC)


def random_rows(seed: int) -> list[tuple]:
    rng = Random(seed)
    return [
        (rng.randrange(-3, 18), version, rng.choice([None, "", "a"]))
        for version in rng.sample(range(40), 25)
    ]


def reference_merge(strategy: str, runs: list[list[tuple]]) -> list[tuple]:
    target = {}
    for load_seq, rows in enumerate(runs, 1):
        for key in {row[0] for row in rows}:
            source_rows = sorted((*row, load_seq) for row in rows if row[0] == key)
            if strategy == "replace-group":
                target[key] = source_rows
            elif (
                strategy != "keep-newest"
                or key not in target
                or source_rows[-1][1] > target[key][0][1]
            ):
                target[key] = source_rows[-1:]
    return [row for rows in target.values() for row in rows]


@pytest.fixture
def write_json(load, frame):
    def write_records(
        resource: Resource, *records: dict, **write_options
    ) -> dict[str, int]:
        df = frame("version int, payload string", enumerate(map(json.dumps, records)))
        return load.write(
            {replace(resource, content=JsonRecords()): df}, **write_options
        )

    return write_records


@pytest.mark.parametrize(
    "strategy", ["delete-insert", "upsert", "keep-newest", "replace-group"]
)
def test_strategy_matches_reference_merge(load, frame, any_size, strategy):
    runs = [random_rows(seed) for seed in range(3)]
    for rows in runs:
        row_counts = load.write(
            {replace(MERGE_RESOURCE, strategy=strategy): frame(COLUMNS, rows)}
        )
    expected = reference_merge(strategy, runs)
    assert_rows_equal(load.dataset.read("t"), expected)
    assert row_counts["t"] == sum(row[-1] == len(runs) for row in expected)


@pytest.mark.parametrize("partial", [False, True])
def test_scd2_closes_changed_rows_and_closes_missing_rows_unless_partial(
    load, frame, any_size, partial
):
    resource = replace(MERGE_RESOURCE, strategy="scd2", order_by=(), partial=partial)
    runs = [
        [(1, "a"), (2, None), (9, "x")],
        [(1, "a"), (2, "")],
        [(1, "A"), (2, ""), (9, "x")],
    ]
    for run_no, rows in enumerate(runs, 1):
        load.write({resource: frame("id bigint, text string", rows)}, at=day(run_no))
    changed_rows = [
        (1, "a", day(1), day(3)),
        (1, "A", day(3), None),
        (2, None, day(1), day(2)),
        (2, "", day(2), None),
    ]
    reappearing_rows = (
        [(9, "x", day(1), None)]
        if partial
        else [(9, "x", day(1), day(2)), (9, "x", day(3), None)]
    )
    assert_rows_equal(
        load.dataset.read("t").drop("_load_seq"), changed_rows + reappearing_rows
    )


def test_switching_to_scd2_preserves_existing_rows(load, frame):
    load.write({MERGE_RESOURCE: frame(COLUMNS, [(1, 1, "same"), (2, 1, "old")])})
    load.write(
        {
            replace(MERGE_RESOURCE, strategy="scd2"): frame(
                COLUMNS, [(1, 1, "same"), (2, 2, "new")]
            )
        },
        at=day(2),
    )
    expected = [("same", None, None), ("old", None, day(2)), ("new", day(2), None)]
    assert_rows_equal(
        load.dataset.read("t").select("text", "_valid_from", "_valid_to"), expected
    )


def test_scd2_does_not_rewrite_closed_versions(load, frame):
    resource = replace(MERGE_RESOURCE, strategy="scd2")
    closed_files = []
    for run_no in (1, 2, 3):
        load.write({resource: frame(COLUMNS, [(1, run_no, "a")])}, at=day(run_no))
        closed_files.append(
            {path for path in load.dataset.read("t").inputFiles() if "closed" in path}
        )
    assert closed_files[1] and closed_files[1] < closed_files[2]


def test_scd2_empty_snapshot_closes_all_current_rows(load, write_json):
    resource = replace(MERGE_RESOURCE, strategy="scd2")
    for run_no, records in enumerate([[], [{"id": 1}], []], 1):
        write_json(resource, *records, at=day(run_no))
    assert_rows_equal(
        load.dataset.read("t").select("id", "_valid_from", "_valid_to"),
        [(1, day(2), day(3))],
    )


def test_unaffected_key_range_partitions_are_not_rewritten(load, frame):
    load.write({MERGE_RESOURCE: frame(COLUMNS, [(1, 1, "a"), (7, 1, "b")])})
    original_files = set(load.dataset.read("t").inputFiles())
    load.write({MERGE_RESOURCE: frame(COLUMNS, [(8, 2, "c")])})
    assert len(original_files & set(load.dataset.read("t").inputFiles())) == 1


@pytest.mark.parametrize("strategy", ["delete-insert", "replace-group"])
def test_run_partitioned_merge_matches_reference_merge(load, frame, any_size, strategy):
    runs = [random_rows(seed) for seed in range(3)]
    for load_seq, rows in [*enumerate(runs, 1), (len(runs), runs[-1])]:
        load.write(
            {
                replace(RUN_PARTITIONED_RESOURCE, strategy=strategy): frame(
                    COLUMNS, rows
                )
            },
            load_seq,
        )
    assert_rows_equal(load.dataset.read("t"), reference_merge(strategy, runs))


def test_rewrites_only_run_partitions_with_matching_keys(load, write_json):
    write_json(RUN_PARTITIONED_RESOURCE, {"id": "z", "tags": ["kept"]})
    original_files = set(load.dataset.read("t__tags").inputFiles())
    write_json(
        RUN_PARTITIONED_RESOURCE,
        *({"id": key, "tags": ["old"]} for key in "abcdefghij"),
    )
    write_json(
        RUN_PARTITIONED_RESOURCE,
        {"id": "a", "tags": ["new"]},
        *({"id": key} for key in "bcdefghi"),
    )
    assert_rows_equal(
        load.dataset.read("t__tags").select("_root_id", "value"),
        [("z", "kept"), ("j", "old"), ("a", "new")],
    )
    assert original_files < set(load.dataset.read("t__tags").inputFiles())


def test_merge_handles_partition_layout_changes(load, frame):
    resources = [
        Resource("t"),
        MERGE_RESOURCE,
        RUN_PARTITIONED_RESOURCE,
        replace(MERGE_RESOURCE, key_range=5),
        replace(MERGE_RESOURCE, key_range=None),
    ]
    for index, resource in enumerate(resources):
        load.write(
            {resource: frame(COLUMNS, [(7, index, "again"), (index, 0, "once")])}
        )
    assert_rows_equal(
        load.dataset.read("t").select("id", "version"),
        [(7, 4), *((index, 0) for index in range(5))],
    )


def test_quarantines_rows_with_null_key_columns(load, frame):
    load.write(
        {
            Resource("t", "merge", ("id", "text")): frame(
                COLUMNS, [(1, 1, ""), (1, 2, None), (None, 3, "a")]
            )
        }
    )
    assert_rows_equal(load.dataset.read("t"), [(1, 1, "", 1)])
    assert_rows_equal(load.dataset.read(QUARANTINE).select("reason"), [("no_key",)] * 2)


def test_merge_requires_primary_key():
    with pytest.raises(DefinitionError, match="primary key"):
        Resource("t", "merge")


def test_upsert_preserves_columns_missing_from_batch(load, frame):
    resource = replace(MERGE_RESOURCE, strategy="upsert", order_by=())
    load.write({resource: frame("id int, a string, b string", [(1, "a", "b")])})
    load.write(
        {
            resource: frame(
                "id bigint, a string, c int", [(1, None, 3), (2, "new", None)]
            )
        }
    )
    assert_rows_equal(
        load.dataset.read("t").select("id", "a", "b", "c"),
        [(1, None, "b", 3), (2, "new", None, None)],
    )


def test_json_upsert_updates_only_fields_in_patch(load, write_json):
    resource = replace(MERGE_RESOURCE, strategy="upsert")
    full_record = {"name": "n", "home": {"city": "c", "zip": 1}, "tags": ["x"]}
    write_json(resource, *({"id": key, **full_record} for key in (1, 2, 3)))
    patches = [
        {"id": 1, "name": None},
        {"id": 1, "home": {"city": "d"}},
        {"id": 2, "home": None, "tags": []},
    ]
    write_json(resource, *patches, {"id": 3, "tags": ["y", "z"]}, {"id": 3})
    root_df = load.dataset.read("t").select("id", "name", "home__city", "home__zip")
    assert_rows_equal(
        root_df, [(1, None, "d", 1), (2, "n", None, None), (3, "n", "c", 1)]
    )
    assert_rows_equal(
        load.dataset.read("t__tags").select("_root_id", "value"),
        [(1, "x"), (3, "y"), (3, "z")],
    )


def test_new_version_replaces_all_child_rows(load, write_json, any_size):
    resource = replace(MERGE_RESOURCE, delete_flag="gone")
    write_json(
        resource, *({"id": key, "notes": [{"files": ["f"]}]} for key in (1, 2, 7, 8))
    )
    write_json(
        resource,
        {"id": 1, "notes": [{}, {}]},
        {"id": 1, "notes": [None]},
        {"id": 7},
        {"id": 8, "gone": True},
    )
    assert_rows_equal(load.dataset.read("t").select("id"), [(1,), (2,), (7,)])
    assert_rows_equal(load.dataset.read("t__notes"), [(1, 0, 2), (2, 0, 1)])
    assert_rows_equal(load.dataset.read("t__notes__files"), [(2, 0, 0, "f", 1)])


def test_stale_record_does_not_replace_child_rows(load, write_json):
    resource = replace(MERGE_RESOURCE, strategy="keep-newest", order_by=("rev",))
    write_json(
        resource,
        {"id": 1, "rev": 5, "tags": ["kept"]},
        {"id": 2, "rev": 5, "tags": ["old"]},
    )
    write_json(
        resource,
        {"id": 1, "rev": 4, "tags": ["stale"]},
        {"id": 2, "rev": 6, "tags": ["new"]},
    )
    assert_rows_equal(
        load.dataset.read("t__tags").select("value"), [("kept",), ("new",)]
    )


def test_scd2_array_change_creates_new_version(load, write_json):
    resource = replace(MERGE_RESOURCE, strategy="scd2")
    for run_no, tag in enumerate("aab", 1):
        write_json(resource, {"id": 1, "tags": [tag]}, at=day(run_no))
    assert_rows_equal(
        load.dataset.read("t").select("_load_seq", "_valid_to"),
        [(1, day(3)), (3, None)],
    )
    assert_rows_equal(
        load.dataset.read("t__tags").select("_load_seq", "value"), [(1, "a"), (3, "b")]
    )


def test_ticket_history_matches_reference_scd2(spark, tables_dir):
    query = f"""
        SELECT {shared_sql.integer("doc", "$.id")} AS id, batch_no, record_id, {shared_sql.text("doc", "$.status")},
               len({shared_sql.items("doc", "$.comments")}), payload
        FROM {shared_sql.objects("tickets")} WHERE id IS NOT NULL
        QUALIFY record_id = max(record_id) OVER (PARTITION BY id, batch_no) ORDER BY id, batch_no"""
    versions, latest_payloads = [], {}
    for key, batch_no, *values, payload in collect_tuples(run_sql(query, tables_dir)):
        if json.loads(payload) != latest_payloads.get(key):
            if key in latest_payloads:
                versions[-1][2] = get_run_time(batch_no)
            versions.append([key, get_run_time(batch_no), None, *values])
            latest_payloads[key] = json.loads(payload)
    assert_rows_equal(nested_history_merge(spark, tables_dir), versions)


def test_restarted_backfill_skips_completed_ranges_and_preserves_watermark(load, frame):
    resource = replace(MERGE_RESOURCE, cursor=Cursor("version", 20), order_by=())
    source = Extract(
        frame(COLUMNS, [(1, 25, "live"), (1, 15, "older"), (2, 15, "b"), (3, 5, "c")])
    )
    load.write({resource: source})
    backfill(load, resource, source, [(10, 20)])
    backfill(load, resource, source, [(10, 20), (None, 10)])
    assert_rows_equal(
        load.dataset.read("t"), [(1, 25, "live", 1), (2, 15, "b", 2), (3, 5, "c", 3)]
    )
    assert load.state.read().positions["t"].mark == "25"


def test_backfill_reads_source_once_for_all_ranges(load, frame, counting):
    df, rows_read = counting(frame(COLUMNS, [(1, 25, "a"), (2, 15, "b"), (3, 5, "c")]))
    for _ in range(2):
        backfill(
            load,
            replace(MERGE_RESOURCE, cursor=Cursor("version")),
            Extract(df),
            [(20, 30), (10, 20), (None, 10)],
        )
    assert rows_read.value == load.dataset.read("t").count() == 3


@pytest.mark.parametrize("read_once", [False, True])
def test_backfill_handles_nulls_duplicates_and_overlapping_or_empty_ranges(
    load, frame, read_once
):
    rows = [
        (1, 15, None),
        (1, 15, None),
        (1, 5, "older"),
        (2, 5, ""),
        (3, None, "c"),
        (4, 25, "gap"),
        (None, 12, "e"),
    ]
    source = Extract(
        frame(COLUMNS, rows).selectExpr("*", "NULL AS untyped"), read_once=read_once
    )
    backfill(
        load,
        replace(MERGE_RESOURCE, cursor=Cursor("version")),
        source,
        [(30, 40), (10, 20), (10, 20), (None, 16)],
    )
    assert_rows_equal(load.dataset.read("t"), [(1, 15, None, 2), (2, 5, "", 3)])
    assert_rows_equal(
        load.dataset.read(QUARANTINE).select("reason", "_load_seq"),
        [("no_key", 2), ("no_key", 3)],
    )


def test_keep_newest_uses_single_shuffle(spark, load):
    resource = replace(MERGE_RESOURCE, strategy="keep-newest", key_range=None)
    df = spark.range(20, numPartitions=2).selectExpr("id % 5 AS id", "id AS version")
    load.write({resource: df})
    normalized_batch = normalize_batch(
        load.dataset, take_batch(resource, Extract(df), None, load.state)
    )
    [planned_write] = plan_merge(normalized_batch, RunContext(2, "second", day(2)))
    assert (
        get_executed_plan(planned_write.change.rows).count("Exchange hashpartitioning")
        == 1
    )


def test_batch_is_ordered_numerically_when_target_column_is_string(load, frame):
    resource = replace(MERGE_RESOURCE, strategy="keep-newest", mixed_as_text=True)
    load.write({resource: frame("id bigint, version string", [(1, "0")])})
    load.write(
        {resource: frame("id bigint, version int", [(1, 9), (1, 10), (1, None)])}
    )
    assert_rows_equal(load.dataset.read("t"), [(1, "10", 2)])


def test_rollback_run_is_idempotent(load, frame):
    raw_resource = Resource("log")
    for rows in ([(1, 1, "good")], [(1, 2, "bad"), (7, 2, "bad")], [(2, 3, "later")]):
        load.write(
            {raw_resource: frame(COLUMNS, rows), MERGE_RESOURCE: frame(COLUMNS, rows)}
        )
    for _ in range(2):
        rollback_run(load, 2, raw_resource, MERGE_RESOURCE)
        assert_rows_equal(
            load.dataset.read("t"), [(1, 1, "good", 1, True), (2, 3, "later", 3, None)]
        )
    assert_rows_equal(load.dataset.read("log").select("text"), [("good",), ("later",)])
