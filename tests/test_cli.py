import json

import pytest

from headrace import cli
from headrace.jobs.monitoring_sql import ROWS_PER_LOAD
from tests.comparison import assert_same_as_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **options: spark)


@pytest.fixture
def command(warehouse, tmp_path, capsys):
    """Run a CLI command on a definition file whose source is its own directory, and return the exit code and reports."""

    def run(*args: str, **overrides) -> tuple[int, list[dict]]:
        base_fields = {
            "spec_id": "s",
            "name": "drops",
            "dataset_name": "raw",
            "source_type": "filesystem",
        }
        source_fields = {
            "source_config": {"bucket_url": str(tmp_path)},
            "source_credentials": {"access_key_id": None, "secret_access_key": None},
        }
        definition_path = tmp_path / "drops.json"
        definition_path.write_text(
            json.dumps(
                base_fields | source_fields | {"schedule": "0 0 1 1 *"} | overrides
            )
        )
        exit_code = cli.main(
            [
                *args,
                str(definition_path),
                "--warehouse",
                warehouse.root,
                "--prefix",
                warehouse.prefix,
            ]
        )
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run


def test_run_prints_report(command):
    exit_code, (report,) = command("run")
    assert (exit_code, report["status"], report["rows_loaded"]) == (0, "success", 1)


def test_run_rejects_invalid_definition(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        command("run", source_config={})
    assert "lacks 'bucket_url'" in capsys.readouterr().err


def test_second_poll_finds_no_due_runs(command):
    assert [len(command("poll", "--format", "json")[1]) for _ in range(2)] == [1, 0]


def test_failed_run_returns_nonzero_exit_code(command):
    assert command("poll", "--format", "json", source_type="queue")[0] == 1


def test_job_writes_result_to_output_dir(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.001")
    output_dir = str(tmp_path / "result")
    assert cli.main(["job", "rows_loaded", input_dir, "--output", output_dir]) == 0
    assert_same_as_sql(spark.read.parquet(output_dir), ROWS_PER_LOAD, input_dir)


def test_job_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["job", "--help"])
    assert set(cli.TABLE_JOBS) <= set(capsys.readouterr().out.split())
