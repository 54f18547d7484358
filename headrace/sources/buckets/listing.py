"""Distributed file listing for object stores and shared file systems.

Spark's built-in file index collects all paths on the driver and skips empty files and names that start with a dot
or an underscore. The listing must be complete at any scale, so folders are traversed on the executors instead.
"""

from __future__ import annotations

import os
import stat
from collections import deque
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from headrace.functions.columns import sql_text
from headrace.functions.globs import DEFAULT_GLOB, get_base_directory, matches_glob
from headrace.session import get_parallelism
from headrace.storage.scratch import materialize_with_metrics

PATH = "relative_path"

# After this many subfolders, a task defers the rest to the next round so large trees are spread across the cluster.
FOLDERS_PER_TASK = 1_000

_ENTRY_SCHEMA = pa.schema(
    {PATH: pa.string(), "size_bytes": pa.int64(), "modified_micros": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000
_FILE_TYPES_BY_MODE = {
    stat.S_IFDIR: fs.FileType.Directory,
    stat.S_IFREG: fs.FileType.File,
}


@dataclass(frozen=True)
class Bucket:
    """A storage location, given as a folder URL or a path mounted on all executors.

    The credentials apply to `s3://` URLs. If they are omitted, and for other stores, they come from the environment.
    """

    url: str
    access_key_id: str | None = field(default=None, repr=False)
    secret_access_key: str | None = field(default=None, repr=False)
    endpoint_url: str | None = None
    region: str = "auto"

    def __post_init__(self) -> None:
        if not urlsplit(self.url).scheme:
            object.__setattr__(self, "url", os.path.abspath(self.url))

    def open(self) -> tuple[fs.FileSystem, str]:
        """Return the file system and the bucket's root path, with a trailing slash."""
        url_parts = urlsplit(self.url)
        if url_parts.scheme in ("s3", "s3a"):
            region = (
                None if self.region == "auto" and not self.endpoint_url else self.region
            )
            filesystem = fs.S3FileSystem(
                access_key=self.access_key_id,
                secret_key=self.secret_access_key,
                endpoint_override=self.endpoint_url,
                region=region,
            )
            root = url_parts.netloc + url_parts.path
        else:
            filesystem, root = fs.FileSystem.from_uri(self.url)
        return filesystem, root.rstrip("/") + "/"


def list_files(spark: SparkSession, bucket: Bucket, *globs: str) -> DataFrame:
    """Return a snapshot with one row per file matching any of `globs` (default: all files), without opening them."""
    globs = globs or (DEFAULT_GLOB,)
    return finish_listing(
        start_listing(spark.range(1, numPartitions=1), bucket, *globs), bucket, *globs
    )


def start_listing(trigger_df: DataFrame, bucket: Bucket, *globs: str) -> DataFrame:
    """Run the first listing round from the base directory for each row of `trigger_df`, which may be streaming."""
    return _walk_folders(
        trigger_df.select(lit(get_base_directory(*globs)).alias(PATH)), bucket
    )


def finish_listing(listing_df: DataFrame, bucket: Bucket, *globs: str) -> DataFrame:
    """Traverse the folders deferred by `start_listing` and return all listed files that match `globs`."""
    file_dfs = []
    while True:
        entries_df, metrics = materialize_with_metrics(
            listing_df, handed_back="count_if(size_bytes IS NULL)"
        )
        file_dfs.append(entries_df.where("size_bytes IS NOT NULL"))
        if not metrics["handed_back"]:
            break
        num_partitions = min(
            metrics["handed_back"], get_parallelism(entries_df.sparkSession)
        )
        listing_df = _walk_folders(
            entries_df.where("size_bytes IS NULL").repartition(num_partitions), bucket
        )
    return (
        reduce(DataFrame.unionByName, file_dfs)
        .where(matches_glob(col(PATH), *globs))
        .selectExpr(
            PATH,
            f"substring_index({PATH}, '/', -1) AS file_name",
            f"{sql_text(bucket.url.rstrip('/'))} || '/' || {PATH} AS file_url",
            "size_bytes",
            "timestamp_micros(modified_micros) AS modified_at",
        )
    )


def _walk_folders(folders: DataFrame, bucket: Bucket) -> DataFrame:
    return folders.mapInArrow(
        partial(_iter_entry_batches, bucket, FOLDERS_PER_TASK),
        from_arrow_schema(_ENTRY_SCHEMA),
    )


def _iter_entry_batches(
    bucket: Bucket, allowance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entries in batched(
            _walk(bucket, batch[PATH].to_pylist(), allowance), _ENTRIES_PER_BATCH
        ):
            yield pa.record_batch(list(zip(*entries)), schema=_ENTRY_SCHEMA)


def _walk(
    bucket: Bucket, folders: list[str], allowance: int
) -> Iterator[tuple[str, int | None, int | None]]:
    """List `folders` and up to `allowance` subfolders breadth-first. Unvisited folders are yielded with a null size."""
    filesystem, root = bucket.open()
    pending = deque(folders)
    for _ in range(len(folders) + allowance):
        if not pending:
            break
        folder = pending.popleft()
        for entry in _entries(filesystem, root + folder, may_be_absent=bool(folder)):
            if entry.type == fs.FileType.Directory:
                pending.append(entry.path.removeprefix(root))
            elif entry.is_file:
                yield entry.path.removeprefix(root), entry.size, entry.mtime_ns // 1_000
    yield from ((folder, None, None) for folder in pending)


def _entries(
    files: fs.FileSystem, folder: str, may_be_absent: bool
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Mounted folders are scanned lazily; for other stores, Arrow only lists eagerly."""
    if not isinstance(files, fs.LocalFileSystem) or not os.path.isdir(folder):
        yield from files.get_file_info(
            fs.FileSelector(folder, allow_not_found=may_be_absent)
        )
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                stat_result = entry.stat()
                file_type = _FILE_TYPES_BY_MODE.get(
                    stat.S_IFMT(stat_result.st_mode), fs.FileType.Unknown
                )
                yield fs.FileInfo(
                    entry.path,
                    file_type,
                    mtime_ns=stat_result.st_mtime_ns,
                    size=stat_result.st_size,
                )
