"""Generators for load specs, run reports and metrics. All hosts and credentials are synthetic test data."""

from __future__ import annotations

from tests.awkward.dice import (
    ABSENT,
    INVALID_TIMESTAMP_STRINGS,
    NON_OBJECT_JSON,
    TEXTS,
    TIMESTAMP_STRINGS,
    Dice,
    to_json,
)
from tests.awkward.pages import BASE_URL

_SCHEDULES = (
    "* * * * *",
    "0 0 29 2 *",
    "0 0 30 2 *",
    "10-50/20 8-18 */2 1,7 1",
    "0 0 * * 7",
    "5/2 * * * *",
    "0 2 * *",
)
_CREDENTIALS = {
    "connection_string": "made-up-url",
    "access_key_id": "made-up-id",
    "secret_access_key": "made-up-key",
}
_METRIC_TABLES = (
    "a",
    "a__b",
    "a__b__c",
    "__a",
    "A",
    "_ingest_loads",
    "_INGEST_loads",
    "xingestx_a",
    "",
)
_VALID_COUNTS = ("12", " 12 ", "-37.9", "0.9", "1e3", "9007199254740993")
_INVALID_COUNTS = (None, "", "null", '"12"', "true", "1e30", "012", "+1", "1.", "[1]")


def _random_settings(dice: Dice, settings: dict) -> str | None:
    fuzzed = {
        key: dice.mostly(value, [ABSENT, ABSENT, None, 5], 0.15)
        for key, value in settings.items()
    }
    return dice.mostly(to_json(fuzzed), NON_OBJECT_JSON, 0.08)


def _random_table_entry(dice: Dice):
    incremental = dice.pick(
        ABSENT,
        ABSENT,
        {"cursor_path": "c"},
        dice.mostly({"cursor_path": None}, odds=0.5),
    )
    fields = dice.spoiled(
        {"name": "t", "endpoint": "/t", "write_disposition": ABSENT}, 0.15
    )
    return dice.mostly(fields | {"incremental": incremental}, [None, "t"], 0.05)


def _random_spec(dice: Dice, index: int) -> dict:
    table_entries = {
        name: dice.several(lambda: _random_table_entry(dice))
        for name in ("tables_config", "resources")
    }
    api_credentials = {
        "api_key": "made-up-token",
        "auth": dice.pick(ABSENT, {}, {"type": "x"}),
    }
    return {
        "spec_id": f"s{index}",
        "tenant": dice.pick("t", "T"),
        "name": dice.pick("load", "other"),
        "source_type": dice.mostly(
            dice.pick("sql_database", "rest_api", "filesystem"), ["rest_api ", ""], 0.1
        ),
        "source_config": _random_settings(
            dice,
            {
                "tables": ["a", 1, "a"],
                "base_url": "u",
                "bucket_url": "u",
                **table_entries,
            },
        ),
        "source_credentials": _random_settings(dice, _CREDENTIALS | api_credentials),
        "dataset_name": dice.pick("d", "d "),
        "schedule": dice.pick(None, "", *_SCHEDULES),
        "write_disposition": dice.pick(
            None, "append", "replace", "replace", "merge", "skip", "Merge", ""
        ),
        "merge_strategy": dice.pick(None, "", "scd2"),
        "enabled": dice.pick(None, True, True, False),
        "trigger_now": dice.pick(None, False, False, False, True),
        "pending_run_id": dice.pick(None, "", "r1"),
        "last_run_at": dice.pick(
            None, *TIMESTAMP_STRINGS, *INVALID_TIMESTAMP_STRINGS[:3]
        ),
    }


def load_specs(dice: Dice) -> list[dict]:
    return [_random_spec(dice, index) for index in range(200)]


def worker_specs(dice: Dice) -> list[dict]:
    """Generate valid and invalid triggered specs, several of which share a dataset and a table."""
    incremental_entry = {
        "name": "db_orders",
        "incremental": {"cursor_path": "updated_at"},
    }
    variants = [
        ("sql_database", {"tables": ["db_orders"]}, None),
        (
            "sql_database",
            {"tables_config": [incremental_entry], "tables": ["db_stock"]},
            "replace",
        ),
        ("sql_database", {"tables": ["db_stock", "db_absent"]}, "append"),
        ("sql_database", {"tables": ["db_customers"]}, "merge"),
        ("sql_database", {}, "skip"),
        ("sql_database", {}, "Append"),
        ("rest_api", {"base_url": BASE_URL}, "append"),
        ("rest_api", {"resources": []}, "append"),
        ("filesystem", {"bucket_url": "s3://made-up/drops"}, "replace"),
        ("filesystem", [], "append"),
    ]
    return [
        _random_spec(dice, index)
        | {
            "name": f"load{index}",
            "enabled": True,
            "trigger_now": True,
            "write_disposition": disposition,
        }
        | {
            "source_type": source_type,
            "source_config": to_json(config),
            "source_credentials": to_json(_CREDENTIALS),
        }
        for index, (source_type, config, disposition) in enumerate(variants)
    ]


def _random_spec_id(dice: Dice) -> str:
    return dice.pick(
        "s0", "s0", "s1", "unlisted", f"s{dice.randrange(30)}", f"s{dice.randrange(30)}"
    )


def run_reports(dice: Dice) -> list[dict]:
    reports = [
        {
            "report_id": report_id,
            "spec_id": _random_spec_id(dice),
            "run_id": dice.pick(None, "", "", "r1", "R1"),
            "status": dice.pick(
                "success", "success", "failed", "failed", "running", "Success"
            ),
            "started_at": dice.mostly(
                dice.choice(TIMESTAMP_STRINGS), INVALID_TIMESTAMP_STRINGS, 0.1
            ),
            "completed_at": dice.mostly(
                dice.choice(TIMESTAMP_STRINGS), [None, *INVALID_TIMESTAMP_STRINGS]
            ),
            "rows_loaded": dice.pick(None, 0, -4, 10, 10, 30, 31, 100),
            "error_message": dice.choice(TEXTS),
        }
        for report_id in range(400)
    ]
    return reports + dice.sample(reports, 60)


def load_metrics(dice: Dice) -> list[dict]:
    return [
        {
            "load_id": dice.randrange(60),
            "spec_id": _random_spec_id(dice),
            "job_id": "job",
            "table_name": dice.choice(_METRIC_TABLES),
            "items_count": dice.pick(*_VALID_COUNTS, *_INVALID_COUNTS),
        }
        for _ in range(250)
    ]
