"""Tests for listing and reading bucket files. The corrupt files are synthetic test data."""

import csv
import gzip
import io

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headrace import Bucket, Definition, FileRecords
from headrace.sources.buckets import decoders, listing
from headrace.sources.buckets.decoders import FileSplit
from headrace.sources.buckets.listing import list_files
from tests.comparison import assert_rows_equal

FIELDS = st.text('aé,"\r\n ', max_size=4)


@pytest.fixture
def bucket_with(tmp_path):
    def upload(files: dict[str, bytes]) -> Bucket:
        for path, content in files.items():
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_bytes(content)
        return Bucket(str(tmp_path))

    return upload


def test_listing_is_complete_when_distributed_across_tasks(
    spark, bucket_with, monkeypatch
):
    monkeypatch.setattr(listing, "FOLDERS_PER_TASK", 1)
    files = {
        "top": b"1",
        "_SUCCESS": b"",
        ".git/x": b"",
        "a/b/c/d/100% é+.csv": b"123",
        "a/k=v/[x]*": b"12",
    }
    bucket = bucket_with(files)
    assert_rows_equal(
        list_files(spark, bucket).select("relative_path", "size_bytes"),
        zip(files, map(len, files.values())),
    )
    assert_rows_equal(
        list_files(spark, bucket, "a/b/**/*.csv").select("file_name"),
        [("100% é+.csv",)],
    )
    assert list_files(spark, bucket, "absent/*").isEmpty()


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text('a,"\n', max_size=40), st.integers(1, 9))
def test_reading_csv_in_splits_matches_reading_whole_file(body, split_bytes):
    content = f'\n"x\ny",z\n{body}'.encode("utf-8-sig")

    def read_records(split: FileSplit) -> list[str]:
        blocks = decoders.csv_records({}, io.BytesIO(content), split)
        return [
            record.rstrip("\n")
            for block in blocks
            for record in block["_text"].to_pylist()
        ]

    split_records, is_quoted = [], False
    for start in range(0, len(content), split_bytes):
        split = FileSplit("", start, start + split_bytes, is_quoted)
        split_records += read_records(split)
        is_quoted = decoders.get_end_quote_states(io.BytesIO(content), split)[is_quoted]
    assert split_records == read_records(FileSplit("", 0, len(content)))


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(FIELDS, FIELDS)),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(rows, quoting):
    csv.writer(buffer := io.StringIO(), quoting=quoting).writerows([("x", "y"), *rows])
    content = buffer.getvalue().encode()
    blocks = decoders.csv_records(
        {"x": "text", "y": "text"}, io.BytesIO(content), FileSplit("", 0, len(content))
    )
    actual = [
        row
        for block in blocks
        for row in zip(*(block[name].to_pylist() for name in ("x", "y", "_fault")))
    ]
    assert actual == [(x or None, y or None, None) for x, y in rows]


@pytest.mark.parametrize("piece_bytes", [1000, 2**20])
def test_unterminated_quote_rejects_only_its_own_line(spark, bucket_with, piece_bytes):
    lines = [f'{i},"open' if i == 1 else f"{i},text" for i in range(999)]
    bucket = bucket_with({"a.csv": "\n".join(["n,x", *lines]).encode()})
    extract = FileRecords(bucket, "csv", {"n": "bigint"}, piece_bytes).read(
        list_files(spark, bucket)
    )
    assert_rows_equal(extract.rows.select("n"), [(i,) for i in range(999) if i != 1])
    assert_rows_equal(
        extract.rejects.select("reason", "record"), [("malformed", '1,"open\n')]
    )


def test_read_fails_if_file_is_corrupted_after_validation(spark, bucket_with):
    bucket = bucket_with({"a.csv": b"n\n1\n"})
    extract = FileRecords(bucket, "csv", {"n": "bigint"}).read(
        list_files(spark, bucket)
    )
    bucket_with({"a.csv": b"n\n\xff\n"})
    with pytest.raises(Exception, match="changed while"):
        extract.rows.collect()


def test_rejects_include_origin_and_reason(spark, bucket_with):
    bucket = bucket_with(
        {
            "a.csv": b"n,x\n1,a\nno,b\n3\n",
            "b.csv": b"n\n1\n2\n\xff\n\xff\n",
            "c.csv.gz": b"no gzip",
        }
    )
    extract = FileRecords(bucket, "csv", {"n": "bigint"}, piece_bytes=2).read(
        list_files(spark, bucket)
    )
    assert_rows_equal(extract.rows, [("a.csv", 1)])
    assert_rows_equal(
        extract.rejects.selectExpr(
            "origin", "reason", "IF(origin = 'a.csv', record, NULL)"
        ),
        [
            ("a.csv", "bad_value:n", "no,b\n"),
            ("a.csv", "malformed", "3\n"),
            ("b.csv", "unreadable_file", None),
            ("c.csv.gz", "unreadable_file", None),
        ],
    )


def test_small_csv_files_share_record_batches_of_bounded_size(bucket_with):
    files = {f"{i}.csv": b"n\n1\n" for i in range(100)} | {
        "large.csv": b"n\n" + b"1\n" * 50_000
    }
    splits = pa.RecordBatch.from_pylist(
        [FileSplit(path, 0, len(content))._asdict() for path, content in files.items()]
    )
    schema = pa.schema({**decoders.VALIDATION_COLUMNS, "n": pa.string()})
    batches = decoders.decode_csv_pieces(
        bucket_with(files), {"n": "bigint"}, schema, [splits]
    )
    assert sorted(batch.num_rows for batch in batches) == [36, 64, 50_000]


def test_batched_small_csv_files_do_not_affect_each_other(spark, bucket_with):
    files = {
        "repeats.csv": b'n,x\n1,a\n1,a\n\n,""',
        "turned.csv": b'\xef\xbb\xbfx,more,n\r\n\r\n"b\r\n""",,2\r\nc,"m"m,3\r\n',
        "narrow.csv.gz": gzip.compress(b"x,x\nd,e\nf\n"),
        "open.csv": b'n,x\n4,g\n5,"h\n6,i\n',
        "broken.csv": b"n,x\n7,j\n8,\xff\n",
        "header.csv": b"n,x\n",
        "empty.csv": b"",
    }
    bucket = bucket_with(files)
    extract = FileRecords(bucket, "csv", {"n": "bigint", "x": "text"}).read(
        list_files(spark, bucket)
    )
    valid_rows_by_path = {
        "repeats.csv": [(1, "a"), (1, "a"), (None, None)],
        "turned.csv": [(2, 'b\r\n"')],
        "narrow.csv.gz": [(None, "d")],
        "open.csv": [(4, "g"), (6, "i")],
    }
    assert_rows_equal(
        extract.rows,
        [(path, *row) for path, rows in valid_rows_by_path.items() for row in rows],
    )
    malformed = [
        (path, "malformed") for path in ("turned.csv", "narrow.csv.gz", "open.csv")
    ]
    assert_rows_equal(
        extract.rejects.select("origin", "reason"),
        [*malformed, ("broken.csv", "unreadable_file")],
    )


def test_storage_error_is_not_treated_as_corrupt_file(bucket_with):
    bucket = bucket_with({"folder/file": b""})
    splits = pa.RecordBatch.from_pylist([FileSplit("folder", 0, 1)._asdict()])
    with pytest.raises(decoders.StoreError):
        list(
            decoders.decode_pieces(
                bucket,
                decoders.text_lines,
                pa.schema(decoders.VALIDATION_COLUMNS),
                [splits],
            )
        )


def test_reingested_file_replaces_its_records(worker, bucket_with):
    config = {
        "bucket_url": bucket_with(
            {"kept": b'{"n": 1}', "emptied": b'{"n": 2}\n{"n": 3}'}
        ).url,
        "name": "drops",
        "file_format": "jsonl",
        "columns": {"n": "bigint"},
        "incremental": {"cursor_path": "modified_at"},
    }
    definition = Definition(
        "d",
        "raw",
        "filesystem",
        config,
        {"access_key_id": "", "secret_access_key": ""},
        "merge",
    )
    worker.run(definition)
    bucket_with({"emptied": b"", "new": b'{"n": 4}'})
    assert worker.run(definition).table_rows == {"drops": 2, "drops__records": 1}
    assert_rows_equal(
        worker.warehouse.dataset("raw").read("drops__records"),
        [("kept", 1, 1), ("new", 4, 2)],
    )


def test_missing_bucket_raises_instead_of_returning_empty_listing(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFoundError"):
        list_files(spark, Bucket(str(tmp_path / "absent")))


def test_s3_bucket_opens_s3_filesystem_and_hides_credentials():
    # The host and credentials are dummy values.
    bucket = Bucket(
        "s3://drops/in", "made-up-id", "made-up-key", "https://s3.example.test"
    )
    filesystem, root = bucket.open()
    assert (filesystem.type_name, filesystem.region, root) == (
        "s3",
        "auto",
        "drops/in/",
    ) and "made-up" not in repr(bucket)
