"""Tests for load definitions and worker polling. All hosts and credentials are fake."""

import json
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from headrace import Connectors, Definition, DefinitionError, Warehouse
from headrace.jobs import specs as spec_jobs
from headrace.jobs.inputs import NOW
from headrace.plans.specs import SPEC_COLUMNS
from headrace.session import create_literal_df
from tests import brute_force
from tests.comparison import assert_rows_equal, collect_tuples

ACCESS_KEYS = {"access_key_id": "made-up-id", "secret_access_key": "made-up-key"}


@pytest.fixture
def listing_spec(tmp_path):
    """Return a factory for valid specs that list a single-file bucket, with optional field overrides."""
    (tmp_path / "file").touch()

    def make_spec(spec_id: str, **overrides) -> dict:
        source_settings = {
            "source_config": json.dumps({"bucket_url": str(tmp_path)}),
            "source_credentials": json.dumps(ACCESS_KEYS),
        }
        base_fields = {
            "spec_id": spec_id,
            "name": spec_id,
            "dataset_name": "raw",
            "source_type": "filesystem",
        }
        return base_fields | source_settings | {"schedule": "0 0 1 1 *"} | overrides

    return make_spec


def test_due_specs_match_brute_force(spark, tables_dir):
    specs = pq.read_table(f"{tables_dir}/load_specs.parquet").to_pylist()
    due_reasons = {spec["spec_id"]: brute_force.due_reason(spec, NOW) for spec in specs}
    expected = [
        (spec_id, reason in ("triggered", "never_run", "tick"), reason, tick)
        for spec_id, (reason, tick) in due_reasons.items()
    ]
    assert_rows_equal(spec_jobs.specs_due(spark, tables_dir), expected)


def test_spec_validation_matches_definition_errors(spark, tables_dir):
    errors = dict(
        collect_tuples(
            spec_jobs.spec_validation(spark, tables_dir).select("spec_id", "error")
        )
    )
    for spec in pq.read_table(f"{tables_dir}/load_specs.parquet").to_pylist():
        if error := errors[spec["spec_id"]]:
            with pytest.raises(
                DefinitionError, match="JSON" if error == "bad_json" else repr(error)
            ):
                Definition.from_spec(spec)
        else:
            Definition.from_spec(spec)


@pytest.mark.parametrize(
    ("disposition", "strategy"), [("merge", "scd2"), ("append", "delete-insert")]
)
def test_merge_strategy_applies_only_when_definition_disposition_is_merge(
    spark, disposition, strategy
):
    resource_config = {
        "name": "a",
        "endpoint": "a",
        "primary_key": "id",
        "write_disposition": "merge",
    }
    definition = Definition(
        "d",
        "raw",
        "rest_api",
        {"base_url": "", "resources": [resource_config]},
        {},
        disposition,
        "scd2",
    )
    (resource,) = Connectors().sources(spark, definition)
    assert (resource.disposition, resource.strategy) == ("merge", strategy)


def test_poll_runs_due_specs_and_continues_after_failure(spark, worker, listing_spec):
    specs = [
        listing_spec("broken", source_config="{"),
        listing_spec("claimed", trigger_now=True, pending_run_id="r1"),
        listing_spec("disabled", enabled=False, trigger_now=True),
        listing_spec("new", dataset_name="other"),
        listing_spec("skipping", write_disposition="skip"),
        listing_spec("waiting", last_run_at="2024-01-01T00:00:00Z"),
    ]
    assert len(worker.run_due(create_literal_df(spark, specs, SPEC_COLUMNS), NOW)) == 4
    assert_rows_equal(
        worker.ledger()
        .read()
        .selectExpr(
            "spec_id", "run_id", "status", "rows_loaded", "completed_at >= started_at"
        ),
        [
            ("broken", "", "failed", 0, True),
            ("claimed", "r1", "running", 0, None),
            ("claimed", "r1", "success", 1, True),
            ("new", "", "success", 1, True),
            ("skipping", "", "success", 0, True),
        ],
    )


def test_worker_schedules_runs_from_its_own_ledger(
    spark, worker, listing_spec, monkeypatch
):
    monkeypatch.setattr("headrace.plans.worker.MAX_LEDGER_PARTS", 1)
    specs_df = create_literal_df(spark, [listing_spec("yearly")], SPEC_COLUMNS)
    now = datetime.now(UTC)
    poll_results = [
        worker.run_due(worker.with_own_runs(specs_df), now + timedelta(days))
        for days in (0, 0, 367, 0)
    ]
    assert list(map(len, poll_results)) == [1, 0, 1, 0]
    assert (len(worker.ledger().parts()), worker.ledger().read().count()) == (1, 2)


def test_new_worker_restores_state_from_snapshot(spark, worker, listing_spec, tmp_path):
    config = {
        "bucket_url": str(tmp_path),
        "incremental": {"cursor_path": "modified_at"},
    }
    definition = Definition.from_spec(listing_spec("new files", source_config=config))
    worker = replace(worker, snapshots=Warehouse.temporary(spark))
    assert worker.run(definition).rows_loaded == 1
    new_worker = replace(
        worker,
        warehouse=replace(worker.warehouse, root=Warehouse.temporary(spark).root),
    )
    report = new_worker.run(definition)
    assert (report.rows_loaded, report.load_seq) == (0, 2)


def test_secrets_are_redacted_from_reports_and_logs(worker, caplog):
    def raise_error_with_secrets(connection_string: str):
        raise ConnectionError(
            f"cannot reach {connection_string} with the password made@up"
        )

    credentials = {"connection_string": "postgresql://me:made%40up@db.test/shop"}
    definition = Definition("d", "raw", "sql_database", {}, credentials)
    report = replace(
        worker, connectors=Connectors(database=raise_error_with_secrets)
    ).run(definition)
    assert report.error_message == "cannot reach *** with the password ***"
    assert "made" not in caplog.text + repr(definition) + str(
        worker.ledger().read().collect()
    )
