"""Generators for typed tables with ties, duplicates and late-arriving rows."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from math import nan

from tests.awkward.dice import BATCHES, SHORT_TEXTS, TEXTS, Dice


def _random_order(dice: Dice, version: int, batch_no: int) -> dict:
    return {
        "order_id": dice.pick(0, 0, -5, 2**63 - 1, 3 * 10**9, *range(1, 14)),
        "row_version": version,
        "batch_no": batch_no,
        "customer_id": dice.pick(None, 1, 1, 2, 3, 4, 99),
        "status": dice.choice(SHORT_TEXTS),
        "amount": dice.pick(None, Decimal("-0.01"), Decimal("9999999999.99")),
        "currency": dice.pick("EUR", None),
        "note": dice.choice(TEXTS),
        "created_at": dice.moment(batch_no),
        "updated_at": dice.moment(batch_no),
    }


def db_orders(dice: Dice) -> list[dict]:
    rows = []
    for batch_no in BATCHES:
        new_rows = {
            version: _random_order(dice, version, batch_no)
            for version in dice.sample(range(90), 50)
        }
        redelivered_rows = {
            row["row_version"]: row | {"batch_no": batch_no}
            for row in dice.sample(rows, len(rows) // 5)
        }
        rows += [
            row
            for row in (new_rows | redelivered_rows).values()
            for _ in range(dice.pick(1, 1, 2))
        ]
    return rows


def db_customers(dice: Dice) -> list[dict]:
    return [
        {
            "customer_id": customer_id,
            "batch_no": batch_no,
            **{
                name: dice.mostly("a", TEXTS, 0.15)
                for name in ("full_name", "email", "country", "tier")
            },
            "credit_limit": dice.mostly(Decimal(1), [None], 0.1),
        }
        for batch_no in (0, 1, 2, 4)
        for customer_id in dice.sample(range(8), 6)
    ]


def db_events(dice: Dice) -> list[dict]:
    return [
        {
            "event_id": dice.pick(1, 2, 3, 3, 3),
            "batch_no": batch_no,
            "customer_id": dice.pick(None, 1, 7),
            "field_name": "f",
            "old_value": dice.pick(None, "", "null"),
            "new_value": dice.pick(None, "", "null"),
            "logged_at": datetime(2024, 1, 1, microsecond=dice.pick(1, 2), tzinfo=UTC),
        }
        for batch_no in BATCHES * 30
    ]


def db_stock(dice: Dice) -> list[dict]:
    return [
        {
            "product_id": key // 3,
            "depot_id": key % 3,
            "batch_no": batch_no,
            "on_hand": dice.pick(None, 1),
            "unit_cost": dice.pick(None, nan, 1.5),
            "counted_on": dice.mostly(
                date(2024, 1, dice.pick(14, 15, 15)),
                [None],
                0.25 if batch_no == 1 else 0,
            ),
        }
        for batch_no in (1, 2, 3, 7)
        for key in dice.sample(range(60), 25)
    ]


def events(dice: Dice) -> list[dict]:
    return [
        {
            "event_id": dice.pick(1, 2),
            "ts": dice.mostly(
                datetime(2024, 1, dice.pick(24, 25, 27, 27, 27, 28)), [None], 0.15
            ),
            "user_id": dice.pick(None, 1, 2, 3),
            "event_type": dice.choice(SHORT_TEXTS),
            "value": dice.pick(None, nan, 1.0),
        }
        for _ in range(120)
    ]
