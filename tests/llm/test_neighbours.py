import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from headrace.llm import queries
from headrace.llm.neighbours import NeighbourSearch, OneBitCodes, codes
from tests.comparison import assert_rows_equal, collect_tuples
from tests.llm.conftest import with_colliding_columns


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).cumsum(axis=1)[:, -1]
        top_k = [
            index for index in np.lexsort((ids, -scores)) if ids[index] != query_id
        ][:k]
        rows += [
            (query_id, rank, ids[index], scores[index])
            for rank, index in enumerate(top_k, 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Compute recall, counting a neighbour as a hit only if its score matches exactly."""
    assert len(actual) == len(expected)
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


@pytest.fixture
def search(frame):
    def run_search(rows, query_filter: str, k: int, **settings):
        vectors_df = with_colliding_columns(
            frame("vec_id long, embedding array<double>", rows)
        )
        searcher = NeighbourSearch(**settings)
        return searcher.search(
            searcher.build_index(vectors_df), vectors_df.filter(query_filter), k
        )

    return run_search


def test_nearest_neighbours_query_recall(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(
            collect_tuples(queries.nearest_neighbours(spark, str(data_dir / "sf0.1"))),
            expected,
        )
        >= 0.99
    )


def test_recall_across_blocks_with_varying_norms_nonzero_mean_and_duplicates(search):
    rng = np.random.default_rng(0)
    matrix = (
        rng.standard_normal((1500, 40)) * rng.lognormal(sigma=0.5, size=(1500, 1)) + 2
    )
    matrix[::3] = matrix[0] * 2
    vectors = dict(enumerate(matrix.tolist()))
    actual = collect_tuples(
        search(vectors.items(), "vec_id % 5 = 0", 10, block_numbers=8000)
    )
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 1500, 5), 10)) >= 0.99
    )


def test_bounds_prune_most_vectors_before_exact_scoring(monkeypatch):
    matrix = np.random.default_rng(0).standard_normal((5000, 64))
    table = pa.table(
        {
            "id": range(5000),
            "vector": matrix.tolist(),
            "dimension": [64] * 5000,
            "block": [0] * 5000,
        }
    )
    scored_counts = []
    original_inner_products = codes._inner_products
    monkeypatch.setattr(
        codes,
        "_inner_products",
        lambda *arrays: scored_counts.append(len(arrays[-1]))
        or original_inner_products(*arrays),
    )
    assert len(OneBitCodes().search(OneBitCodes().encode(table), table[:50], 10)) == 500
    assert sum(scored_counts) < 0.1 * 50 * 5000


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(search):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, [1e150]),
        (5, [1e-150]),
        (6, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    result_df = search(rows, "vec_id = 0 OR vec_id > 4", 5)
    assert_rows_equal(
        result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0), (5, 1, 4, 1.0)]
    )
    assert search([], "true", 5).isEmpty() and search(rows, "false", 5).isEmpty()
