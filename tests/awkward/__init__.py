"""Small fuzzed input tables in which nearly every row is an edge case.

Values are drawn from small pools, so ties, duplicates and nulls are common. Batch numbers have gaps and differ between
tables. All hosts, credentials, malformed strings and corrupt files are synthetic test data.
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward import control, database, files, pages, records
from tests.awkward.dice import Dice

_TABLE_GENERATORS = (
    database.db_orders,
    database.db_customers,
    database.db_events,
    database.db_stock,
    database.events,
    records.api_records,
    pages.api_pages,
    files.bucket_files,
    control.load_specs,
    control.worker_specs,
    control.run_reports,
    control.load_metrics,
)

# Type overrides for columns whose type cannot be inferred from their Python values.
_COLUMN_TYPES = {
    "batch_no": pa.int32(),
    "on_hand": pa.int32(),
    "status_code": pa.int32(),
    "amount": pa.decimal128(12, 2),
    "credit_limit": pa.decimal128(12, 2),
}


def write_tables(output_dir: Path, seed: int) -> None:
    rng = Dice(seed)
    for generate_rows in _TABLE_GENERATORS:
        rows = generate_rows(rng)
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        schema = pa.schema(
            (field.name, _COLUMN_TYPES.get(field.name, field.type))
            for field in table.schema
        )
        pq.write_table(
            table.cast(schema), output_dir / f"{generate_rows.__name__}.parquet"
        )
