"""Generators for raw JSON records with missing, mistyped and colliding fields. Malformed payloads are synthetic."""

from __future__ import annotations

from tests.awkward.dice import (
    ABSENT,
    INVALID_TIMESTAMP_STRINGS,
    BATCHES,
    MISTYPED_VALUES,
    NON_OBJECT_JSON,
    TEXTS,
    TIMESTAMP_STRINGS,
    Dice,
    to_json,
)

_COLLIDING_KEYS = ("Status", "ID", "record_id", "meta__rev", "meta.rev", "_load_seq")
_FORM_KEYS = (
    "email",
    "Email",
    "ÉMAIL",
    "émail",
    "contact__handle",
    "contact.handle",
    "a/b",
    "a b",
    "",
    "q\"`'",
    "x[]",
)


def _random_comment(dice: Dice):
    files = dice.several(
        lambda: dice.mostly(dice.spoiled({"name": "f.png", "bytes": 12}))
    )
    return dice.mostly(
        dice.spoiled({"author": dice.choice(TEXTS), "body": "b", "files": files})
    )


def _random_ticket(dice: Dice, batch_no: int) -> dict:
    fields = {
        "id": dice.pick(*range(12), 2**63 - 1, 2**63),
        **{name: dice.choice(TEXTS) for name in ("subject", "status", "priority")},
        "score": 1.25,
        "meta": dice.spoiled(
            {
                "updated_at": dice.pick(*TIMESTAMP_STRINGS, *INVALID_TIMESTAMP_STRINGS),
                "rev": 1,
            }
        ),
        "requester": dice.spoiled(
            {"name": "n", "address": dice.spoiled({"city": "c"})}
        ),
        "tags": dice.several(lambda: dice.mostly(dice.choice(TEXTS)), 12),
        "comments": dice.several(lambda: _random_comment(dice)),
    }
    if batch_no > 1:
        fields |= {"sla": dice.spoiled({"breached": False})} | dict.fromkeys(
            _COLLIDING_KEYS, ABSENT
        )
    return dice.spoiled(fields) | {
        "drifting": (1, 1.5, "text")[BATCHES.index(batch_no)]
    }


def _random_contact(dice: Dice, batch_no: int) -> dict:
    patch = {
        name: dice.pick(ABSENT, ABSENT, "x", 4)
        for name in ("email", "company", "plan", "seats", "other")
    }
    return dice.spoiled({"id": dice.pick(1, 2, 3, 4, 10**10), **patch})


def _random_meter(dice: Dice, batch_no: int) -> dict:
    reading, sealed, site = {
        1: (5, True, None),
        2: (6, "yes", "s"),
        5: (dice.pick(7, 7.5), False, "007"),
    }[batch_no]
    sealed = dice.mostly(sealed, [None, ABSENT])
    return {
        "id": dice.pick(1, 2, None),
        "reading": reading,
        "sealed": sealed,
        "site": site,
    }


def _random_folder(dice: Dice, batch_no: int, depth: int = 0) -> dict:
    children = dice.several(
        lambda: dice.mostly(_random_folder(dice, batch_no, depth + 1)), 3 - depth
    )
    node = dice.spoiled({"name": dice.choice(TEXTS), "children": children})
    for _ in range(dice.pick(0, 0, 0, 20) if depth == 0 else 0):
        node = {"name": "deep", "children": [node]}
    return node


def _random_form(dice: Dice, batch_no: int) -> dict:
    top_level_fields = {
        key: dice.pick(*MISTYPED_VALUES, 3, 10**19)
        for key in dice.sample(_FORM_KEYS, 4)
    }
    contact = dice.mostly(dice.spoiled({"handle": "h", "Handle": ABSENT}))
    return dice.mostly(
        top_level_fields | {"contact": contact, "x": [[1, None], [], [[2.5]]]}, [{}]
    )


def api_records(dice: Dice) -> list[dict]:
    generators = {
        "tickets": _random_ticket,
        "contacts": _random_contact,
        "meters": _random_meter,
        "folders": _random_folder,
        "forms": _random_form,
    }
    rows = []
    for batch_no in sorted(BATCHES * 20):
        for resource, generate_record in generators.items():
            payload = dice.mostly(
                to_json(generate_record(dice, batch_no)), NON_OBJECT_JSON, 0.15
            )
            rows.append(
                {
                    "record_id": len(rows),
                    "batch_no": batch_no,
                    "resource": resource,
                    "payload": payload,
                }
            )
    return rows
