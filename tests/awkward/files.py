"""Generators for uploaded files with edge-case names, headers and encodings. All file corruption is synthetic."""

from __future__ import annotations

import gzip
import io
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward.dice import (
    BATCHES,
    NON_OBJECT_JSON,
    TEXTS,
    TIMESTAMP_STRINGS,
    Dice,
    to_json,
)

_FOLDERS = (
    "",
    "shipments/a/b/",
    "archive/",
    "archive/x/y/",
    "day=1/",
    "_hidden/",
    ".dot/",
)
_STEMS = (
    "drop-1",
    "drop 2 (copy)",
    "a+b 100%",
    "zörmé-ネルカミ",
    "_under",
    ".dot",
    "[x]{y}*",
)
_CSV_FIELDS = {
    "shipment_id": ["1", "-2", '"3"', "", "1.0", "9223372036854775808"],
    "carrier": [
        "x",
        '""',
        " padded ",
        '"a,""b""\r\nc"',
        'stray " quote',
        '"closed"early',
    ],
    "weight_kg": ["1", "2.5", "1e3", "", "n/a"],
    "shipped_at": [*TIMESTAMP_STRINGS, "2024-01-05"],
    "insured": ["true", "false", "", "TRUE"],
    "unknown": ["u"],
}
_PARQUET_COLUMNS = {
    "shipment_id": [1, None],
    "carrier": ["", "x"],
    "weight_kg": [1.5, None],
    "shipped_at": [datetime(2024, 1, 1, microsecond=7, tzinfo=UTC), None],
    "insured": [True, None],
    "unknown": [1, 2],
}


def _random_jsonl_bytes(dice: Dice) -> bytes:
    def random_line() -> str:
        string_fields = {
            "carrier": dice.choice(TEXTS),
            "shipped_at": dice.choice(TIMESTAMP_STRINGS),
        }
        record = dice.spoiled(
            {
                "shipment_id": 1,
                "weight_kg": 2,
                "insured": True,
                "unknown": 1,
                **string_fields,
            },
            0.08,
        )
        return dice.mostly(to_json(record), NON_OBJECT_JSON[1:])

    return dice.pick("\n", "\r\n").join(dice.several(random_line, 8)).encode()


def _random_csv_bytes(dice: Dice) -> bytes:
    header = dice.sample(list(_CSV_FIELDS), 4)

    def random_record() -> str:
        return dice.mostly(
            ",".join(dice.choice(_CSV_FIELDS[name]) for name in header),
            ["", "1,2", "1,2,3,4,5"],
        )

    text = dice.pick("\n", "\r\n").join(
        [",".join(header), *dice.several(random_record, 12)]
    )
    return text.encode(dice.pick("utf-8", "utf-8-sig"))


def _random_parquet_bytes(dice: Dice) -> bytes:
    columns = dict(dice.sample(list(_PARQUET_COLUMNS.items()), dice.pick(1, 4, 6)))
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=1)
    return buffer.getvalue()


def bucket_files(dice: Dice) -> list[dict]:
    generators = {
        ".jsonl": _random_jsonl_bytes,
        ".csv": _random_csv_bytes,
        ".parquet": _random_parquet_bytes,
        ".CSV": lambda dice: b"same",
    }
    uploads = {}
    for batch_no in BATCHES * 45:
        suffix = dice.pick(".jsonl", *generators)
        content = generators[suffix](dice)
        if suffix in (".jsonl", ".csv") and dice.random() < 0.3:
            suffix = f"{suffix}.gz"
            content = gzip.compress(
                content + dice.mostly(b"", [b"\xff"], 0.15), mtime=0
            )
        corrupt_variants = (
            [b"", content[:-5]] if suffix.endswith((".gz", ".parquet")) else [b""]
        )
        path = dice.choice(_FOLDERS) + dice.choice(_STEMS) + suffix
        uploads[path, batch_no] = {
            "path": path,
            "batch_no": batch_no,
            "modified_at": dice.moment(batch_no) or datetime(1999, 1, 1, tzinfo=UTC),
            "content": dice.mostly(content, corrupt_variants, 0.2),
        }
    return list(uploads.values())
