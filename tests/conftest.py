from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pytest
from pyspark import Accumulator, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import tests
from headrace import Load, Retry, Warehouse, Worker, build_session
from headrace.operators import joins, ordered
from headrace.session import create_literal_df
from tests.awkward import write_tables

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session with task retries and an unusual time zone, which must not affect any result."""
    settings = {
        "spark.master": "local[*, 2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir, seed=1)
    return str(output_dir)


@pytest.fixture(params=["sf0.01", "awkward"])
def tables_dir(request: pytest.FixtureRequest, data_dir: Path, awkward_dir: str) -> str:
    return awkward_dir if request.param == "awkward" else str(data_dir / request.param)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    def create_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        column_names = StructType.fromDDL(schema).names
        return create_literal_df(
            spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
        )

    return create_df


@pytest.fixture(scope="session")
def counting(
    spark: SparkSession,
) -> Callable[[DataFrame], tuple[DataFrame, Accumulator]]:
    """Return a function that wraps a DataFrame with an accumulator counting the rows read from it."""

    def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema), rows_read

    return with_row_counter


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def load(warehouse: Warehouse) -> Load:
    return Load.into(warehouse, "raw", retry=Retry(base_delay=0))


@pytest.fixture
def worker(warehouse: Warehouse) -> Worker:
    return Worker(warehouse, retry=Retry(base_delay=0))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(monkeypatch: pytest.MonkeyPatch, configure: Callable) -> None:
    """Force the code paths for data too large to broadcast and for skewed keys too large for one task."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(ordered, "SMALL_KEY_ROWS", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(params=["small", "huge"])
def any_size(request: pytest.FixtureRequest) -> str:
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
    return request.param
