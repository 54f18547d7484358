"""Brute-force Python reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

_CRON_BOUNDS = ((0, 59), (0, 23), (1, 31), (1, 12), (0, 6))


def readable_time(text: str | None) -> datetime | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", text or ""
    ):
        return None
    try:
        return datetime.fromisoformat(text).astimezone(UTC)
    except ValueError:
        return None


def _parse_cron_field(field: str, min_value: int, max_value: int) -> set[int]:
    values = set()
    for term in field.split(","):
        if not (match := re.fullmatch(r"(\d+)|(?:\*|(\d+)-(\d+))(?:/(\d+))?", term)):
            return set()
        first = int(match[1] or match[2] or min_value)
        last = int(match[1] or match[3] or max_value)
        if not (
            min_value <= first <= last <= max_value and (step := int(match[4] or 1))
        ):
            return set()
        values.update(range(first, last + 1, step))
    return values


def next_tick(schedule: str | None, after: datetime | None) -> datetime | None:
    """Find the next cron fire time after `after` by scanning each day of the next nine years."""
    fields = (schedule or "").split()
    allowed_values = [
        _parse_cron_field(field, *bounds) for field, bounds in zip(fields, _CRON_BOUNDS)
    ]
    if after is None or len(fields) != 5 or not all(allowed_values):
        return None
    minutes, hours, days, months, weekdays = allowed_values
    day_rule = all if "*" in (fields[2], fields[4]) else any
    for day in (after.date() + timedelta(offset) for offset in range(9 * 366)):
        if day.month in months and day_rule(
            [day.day in days, day.isoweekday() % 7 in weekdays]
        ):
            ticks = (
                datetime.combine(day, time(hour, minute), UTC)
                for hour in hours
                for minute in minutes
            )
            if future_ticks := [tick for tick in ticks if tick > after]:
                return min(future_ticks)
    return None


def due_reason(spec: Mapping, now: datetime) -> tuple[str, datetime | None]:
    if spec["enabled"] is False:
        return "disabled", None
    if spec["trigger_now"]:
        return "triggered", None
    if not spec["schedule"]:
        return "unscheduled", None
    if not spec["last_run_at"]:
        return "never_run", None
    tick = next_tick(spec["schedule"], readable_time(spec["last_run_at"]))
    return ("invalid" if tick is None else "tick" if tick <= now else "waiting"), tick


def get_latest_files(tables_dir: str) -> dict[str, bytes]:
    """Map each path in `bucket_files` to the content of its latest upload."""
    uploads = (
        pq.read_table(f"{tables_dir}/bucket_files.parquet")
        .sort_by("batch_no")
        .to_pylist()
    )
    return {upload["path"]: upload["content"] for upload in uploads}


def parse_valid_records(
    path: str, content: bytes, columns: Mapping[str, str]
) -> list[tuple]:
    """Return a file's valid records as tuples that start with the path. A corrupt file returns no records."""
    try:
        if path.endswith(".parquet"):
            return [
                (path, *map(row.get, columns))
                for row in pq.read_table(io.BytesIO(content)).to_pylist()
            ]
        text = (gzip.decompress(content) if path.endswith(".gz") else content).decode(
            "utf-8-sig"
        )
    except (OSError, EOFError, zlib.error, UnicodeDecodeError, pa.ArrowInvalid):
        return []
    is_csv = path.removesuffix(".gz").endswith(".csv")
    records, cast_value = (
        (_iter_csv_records(text), _cast_csv_value)
        if is_csv
        else (_iter_json_objects(text), _cast_json_value)
    )
    valid_records = []
    for record in records:
        try:
            valid_records.append(
                (
                    path,
                    *(
                        cast_value(record.get(name), kind)
                        for name, kind in columns.items()
                    ),
                )
            )
        except ValueError:
            continue
    return valid_records


def _iter_csv_records(text: str) -> Iterator[dict]:
    rows = filter(None, csv.reader(io.StringIO(text, newline="\n"), strict=True))
    header = next(rows, [])
    while True:
        try:
            yield dict(zip(header, next(rows), strict=True))
        except (csv.Error, ValueError):
            continue
        except StopIteration:
            return


def _iter_json_objects(text: str) -> Iterator[dict]:
    for line in text.split("\n"):
        try:
            if isinstance(record := json.loads(line), dict):
                yield record
        except ValueError:
            continue


def _cast_csv_value(text: str | None, kind: str):
    if not text:
        return None
    return _cast_json_value(
        text if kind in ("text", "timestamp") else json.loads(text), kind
    )


def _cast_json_value(value, kind: str):
    if value is None or (kind, type(value)) in (("text", str), ("boolean", bool)):
        return value
    if kind == "bigint" and type(value) is int and -(2**63) <= value < 2**63:
        return value
    if kind == "double" and type(value) in (int, float):
        return float(value)
    if (
        kind == "timestamp"
        and type(value) is str
        and (timestamp := readable_time(value))
    ):
        return timestamp
    raise ValueError(f"{value!r} is no {kind}")
