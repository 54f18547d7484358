"""Pools of synthetic edge-case values and helpers for sampling from them."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from random import Random

ABSENT = object()

BATCHES = (1, 2, 5)
SHORT_TEXTS = [None, "", "a", "A", "a "]
TEXTS = [
    *SHORT_TEXTS,
    " a",
    "null",
    'say "hi", twice',
    "two\r\nlines",
    "zörmé 🛰",
    "back\\slash",
]
TIMESTAMP_STRINGS = [
    "2024-01-01T00:00:00Z",
    "2024-01-01T01:00:00+01:00",
    "2023-12-31T23:59:59.999999Z",
    "2024-01-21T20:00:00.5-08:00",
    "2024-01-28T00:00:00Z",
    "2024-01-29T00:00:00.000001+00:00",
]
INVALID_TIMESTAMP_STRINGS = [
    "",
    "n/a",
    "2024-01-05",
    "2024-01-05T10:00:00",
    "2024-02-30T10:00:00Z",
    "2024-01-05T10:00:00Z\n",
]
NON_OBJECT_JSON = [
    None,
    "",
    " \n",
    "[]",
    "17",
    '"x"',
    "null",
    "<html>",
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1},{"id": 2}',
]
MISTYPED_VALUES = [None, ABSENT, 2, 2.5, 3.0, "7", "", True, [], [1], {}, {"k": 1}]


def to_json(value) -> str:
    """Serialize `value` to JSON, omitting fields and elements that are `ABSENT`."""
    return json.dumps(_drop_absent(value))


def _drop_absent(value):
    if isinstance(value, dict):
        return {
            key: _drop_absent(item) for key, item in value.items() if item is not ABSENT
        }
    return (
        [_drop_absent(item) for item in value if item is not ABSENT]
        if isinstance(value, list)
        else value
    )


class Dice(Random):
    def pick(self, *values):
        return self.choice(values)

    def mostly(
        self, default, alternatives: Sequence = MISTYPED_VALUES, odds: float = 0.25
    ):
        return self.choice(alternatives) if self.random() < odds else default

    def spoiled(self, fields: dict, odds: float = 0.25) -> dict:
        """Return a copy of `fields` in which each value is missing or mistyped with probability `odds`."""
        return {name: self.mostly(value, odds=odds) for name, value in fields.items()}

    def several(self, factory: Callable, max_count: int = 3) -> list:
        return [factory() for _ in range(self.randint(0, max_count))]

    def moment(self, batch_no: int) -> datetime | None:
        """Return None or a random timestamp at or before the batch time, which stops advancing after batch 2."""
        days = min(7 * batch_no, 14) - self.pick(0, 0, 0, 1, 2, 3, 7, 16)
        timestamp = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
            days, microseconds=self.pick(0, 0, -1)
        )
        return self.mostly(timestamp, [None], 0.1)
