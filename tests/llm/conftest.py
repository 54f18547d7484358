from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names that collide with the operators' internal columns and variables, or that require quoting.
COLLIDING_COLUMNS = """
    _0 _cell a.b before block bytes copies count digits fingerprint first group hash host id identity ids kept label
    matches n_tokens n_words place rank row shard size slot spans target template value vector weight
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words\n\n",
    "a\x00b \x85 c\xa0d\x1ce   ﻿",
    "Straße İstanbul ǅ 東京 😀𐍈 é ▁x▁",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "a" * 3001,
    "ab " * 2000,
]


def random_texts(
    alphabet: Iterable[str], count: int, max_length: int, seed: int = 1
) -> list[str]:
    rng, alphabet = random.Random(seed), list(alphabet)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(count)
    ]


def random_prose(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in COLLIDING_COLUMNS
            if name not in df.columns
        ),
    )


@pytest.fixture(scope="session")
def documents_of(frame) -> Callable[..., DataFrame]:
    """Return a factory for multi-partition document DataFrames with extra columns. IDs default to 0, 1, 2, ..."""

    def create_documents(
        texts: list[str | None],
        ids: Iterable[int | None] = (),
        sources: Iterable[str | None] = (),
    ) -> DataFrame:
        rows = zip(
            list(ids) or range(len(texts)),
            texts,
            list(sources) or ["web"] * len(texts),
            strict=True,
        )
        return with_colliding_columns(
            frame("doc_id long, text string, source string", rows).repartition(3)
        )

    return create_documents


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
