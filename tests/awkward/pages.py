"""Recorded HTTP responses with errors, missing pages and link cycles. The host and truncated bodies are synthetic."""

from __future__ import annotations

from collections.abc import Iterator

from tests.awkward.dice import (
    ABSENT,
    INVALID_TIMESTAMP_STRINGS,
    BATCHES,
    TIMESTAMP_STRINGS,
    Dice,
    to_json,
)

BASE_URL = "https://api.example.test/v1"

_LONG_PAGE_COUNT = 70


def _random_attempts(
    dice: Dice, url: str, link_header: str | None, body, is_reliable: bool
) -> list[dict]:
    success = {
        "url": url,
        "status_code": 200,
        "link_header": link_header,
        "body": to_json(body),
    }
    faults = [
        {"status_code": None},
        {"status_code": 500},
        {"body": success["body"][:-1]},
        {"body": "{}"},
        {"body": None},
    ]
    failures = [success | fault for fault in faults]
    attempts = [
        *dice.several(lambda: dice.pick(success, *failures), 1),
        dice.mostly(success, failures, 0.04),
    ]
    return [success] if is_reliable else dice.mostly(attempts, [[]], 0.02)


def _random_item(dice: Dice):
    fields = {
        "id": dice.randrange(25),
        "name": "n",
        "active": True,
        "status": "paid",
        "total_cents": 5,
        "title": "t",
        "price": 9.5,
        "updated_at": dice.pick(*TIMESTAMP_STRINGS[:4], *INVALID_TIMESTAMP_STRINGS[:2]),
        "payer": dice.spoiled({"country": "XA"}),
        "lines": dice.several(lambda: dice.mostly({"sku": "s"})),
    }
    return dice.mostly(dice.spoiled(fields, 0.1), odds=0.1)


def _random_linked_pages(dice: Dice, first_url: str, num_pages: int) -> Iterator[dict]:
    urls = [
        first_url,
        *(f"{first_url}&page=t,{page_index}" for page_index in range(1, num_pages)),
    ]
    final_next_url = dice.mostly(None, [*urls, f"{first_url}&page=nowhere"], 0.15)
    for url, next_url in zip(urls, [*urls[1:], final_next_url]):
        links = [
            f'<{first_url}>; rel="first"',
            *([f'<{next_url}>; rel="next"'] if next_url else []),
        ]
        dice.shuffle(links)
        yield from _random_attempts(
            dice,
            url,
            ", ".join(links),
            dice.several(lambda: _random_item(dice)),
            num_pages == _LONG_PAGE_COUNT,
        )


def _random_offset_pages(dice: Dice, first_url: str, num_pages: int) -> Iterator[dict]:
    total = dice.pick(ABSENT, None, "250", 250.0, -1, 0, 100, 101, 250, 2**63 - 1)
    for page_index in range(num_pages):
        items = (
            [_random_item(dice), _random_item(dice)]
            if page_index < num_pages - 1
            else dice.mostly([], [[1]])
        )
        body = {"total": total if page_index == 0 else 1, "data": items}
        yield from _random_attempts(
            dice,
            f"{first_url}&limit=100&offset={page_index * 100}",
            None,
            body,
            num_pages == _LONG_PAGE_COUNT,
        )


def api_pages(dice: Dice) -> list[dict]:
    rows = []
    for batch_no, account in (
        (batch_no, f"account=a{index}") for batch_no in BATCHES for index in range(10)
    ):
        collections = [
            (
                "users",
                _random_offset_pages(
                    dice,
                    f"{BASE_URL}/users?{account}",
                    dice.pick(1, 2, 4, 4, _LONG_PAGE_COUNT),
                ),
            ),
            (
                "invoices",
                _random_linked_pages(
                    dice,
                    f"{BASE_URL}/invoices?{account}",
                    dice.pick(1, 2, 8, 9, _LONG_PAGE_COUNT),
                ),
            ),
            (
                "plans",
                _random_linked_pages(
                    dice, f"{BASE_URL}/plans?{account}&state=active", dice.pick(1, 2)
                ),
            ),
            (
                "plans",
                _random_linked_pages(
                    dice,
                    f"{BASE_URL}/plans?{account}&state={dice.pick('inactive', 'active2')}",
                    1,
                ),
            ),
        ]
        for resource, attempts in collections:
            for attempt in attempts:
                rows.append(
                    {
                        "response_id": len(rows),
                        "batch_no": batch_no,
                        "resource": resource,
                        **attempt,
                    }
                )
    return rows
