"""Test the jobs on very wide, deeply nested or unusually formatted records. All records are synthetic."""

import json

import pytest

from headrace.jobs import writes
from tests.comparison import assert_rows_equal

WIDTH = 10_050
DEPTH = 600


@pytest.fixture
def folder_with(frame, tmp_path):
    """Return a function that writes (batch_no, resource, payload) tuples to `api_records` and returns the data directory."""

    def write_records(*records: tuple[int, str, str]) -> str:
        rows = [(record_id, *record) for record_id, record in enumerate(records)]
        df = frame(
            "record_id long, batch_no int, resource string, payload string", rows
        )
        df.write.parquet(f"{tmp_path}/api_records.parquet")
        return str(tmp_path)

    return write_records


def build_nested_json(depth: int, leaf: str = '{"name": "end", "size": 2.0}') -> str:
    return (
        "".join(f'{{"name": "\\"[{level}", "children": [' for level in range(depth))
        + leaf
        + ", null]}" * depth
    )


def test_schema_evolution_is_case_sensitive_and_does_not_coerce_strings(
    spark, folder_with
):
    first_payload = '{"id": "230", "reading": "1.5", "sealed": "true", "Voltage": 5}'
    meters_df = writes.evolve_schema(
        spark,
        folder_with((1, "meters", first_payload), (2, "meters", '{"voltage": 230}')),
    )
    assert_rows_equal(
        meters_df.select("id", "reading", "sealed", "voltage"),
        [(None,) * 4, (None, None, None, 230)],
    )
