"""One-bit quantisation with random rotation (Gao and Long, "RaBitQ", 2024) for a block of vectors.

Each vector's residual from the block centroid is randomly rotated, and only the sign bits are stored. These bits and
two scalars give an unbiased inner product estimate with a known error bound. A vector is scored exactly only if its
upper bound reaches the k-th best exact score so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from headrace.llm.batches import chunk_by_size

MIN_CODE_BITS = 256
QUERY_BITS = 4

# The top RERANK_FACTOR * k estimates are scored exactly first, to set the pruning threshold for the other vectors.
RERANK_FACTOR = 3

# Approximate number of pairs a task estimates, or components it multiplies, at a time.
_CHUNK_SIZE = 1 << 18

BLOCK_SCHEMA = """
    dimension int, block long, centre binary, ids binary, codes binary, scales binary, errors binary, vectors binary"""


@dataclass(frozen=True)
class OneBitCodes:
    """RaBitQ quantiser. `confidence` is the error bound in standard deviations, and `seed` determines the rotation."""

    confidence: float = 2.5
    seed: int = 0

    def encode(self, rows: pa.Table) -> pa.Table:
        """Encode one block of vectors as a single row matching `BLOCK_SCHEMA`."""
        vectors = _to_matrix(rows)
        centroid = (vectors / len(vectors)).sum(axis=0)
        rotated, max_abs = _scale_by_max_abs(
            (vectors - centroid) @ self._rotation(len(centroid))
        )
        num_bits = rotated.shape[1]
        norm = np.linalg.norm(rotated, axis=1)
        # Cosine similarity between each vector and the hypercube vertex it is quantised to.
        cosine = np.divide(
            np.abs(rotated).sum(axis=1),
            norm * num_bits**0.5,
            out=np.ones_like(norm),
            where=norm > 0,
        )
        arrays = {
            "centre": centroid,
            "ids": rows["id"].to_numpy(),
            "codes": _pack_bits(rotated > 0).T,
            "scales": max_abs * norm / cosine / num_bits**0.5,
            "errors": max_abs
            * norm
            / cosine
            * np.sqrt(np.maximum(1 - cosine**2, 0) / (num_bits - 1)),
            "vectors": vectors,
        }
        keys = {name: rows[name][:1] for name in ("dimension", "block")}
        return pa.table(
            keys | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    def search(self, blocks: pa.Table, queries: pa.Table, k: int) -> pa.Table:
        """Return at least the top `k` matches in `blocks` for each query, with exact scores."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for block in blocks.to_pylist() if len(queries) else ():
            results.extend(
                self._search_block(
                    block, queries["id"].to_numpy(), _to_matrix(queries), k
                )
            )
        pairs = pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )
        max_scores = pairs.group_by(
            ["query_id", "vec_id"], use_threads=False
        ).aggregate([("score", "max")])
        return max_scores.rename_columns({"score_max": "score"})

    def _rotation(self, dimension: int) -> np.ndarray:
        """Build a matrix with orthonormal rows that pads a vector to whole 64-bit words and randomly rotates it."""
        num_bits = max(MIN_CODE_BITS, -(-dimension // 64) * 64)
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).standard_normal((num_bits, dimension))
        )
        return (q * np.sign(np.diag(r))).T

    def _search_block(
        self, block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple]:
        ids = np.frombuffer(block["ids"], np.int64)
        vectors = np.frombuffer(block["vectors"]).reshape(len(ids), -1)
        rotation = self._rotation(block["dimension"])
        # Rows with the same id share a block and are deduplicated later, so they must not count towards k.
        k += len(ids) - len(np.unique(ids))
        for start, stop in chunk_by_size(np.full(len(queries), len(ids)), _CHUNK_SIZE):
            estimates, bounds = self._estimate(block, queries[start:stop], rotation)
            is_not_self = query_ids[start:stop, None] != ids
            threshold = _kth_exact_score(
                queries[start:stop],
                vectors,
                np.where(is_not_self, estimates, -np.inf),
                k,
            )
            query_indices, candidates = np.nonzero(
                is_not_self & ~(estimates + bounds < threshold)
            )
            scores = _inner_products(
                queries[start:stop], vectors, query_indices, candidates
            )
            top_k = _top_k_per_query(query_indices, ids[candidates], scores, k)
            yield query_ids[start + query_indices[top_k]], ids[
                candidates[top_k]
            ], scores[top_k]

    def _estimate(
        self, block: dict, queries: np.ndarray, rotation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate inner products and error bounds for all query-vector pairs.

        Queries are quantised to a few bit planes, so the computation reduces to popcounts.
        """
        scales = np.frombuffer(block["scales"])
        errors = np.frombuffer(block["errors"])
        codes = np.frombuffer(block["codes"], np.uint64).reshape(-1, len(scales))
        rotated, max_abs = _scale_by_max_abs(queries @ rotation)
        step = 2 / ((1 << QUERY_BITS) - 1)
        levels = np.rint((rotated + 1) / step).astype(np.uint8)
        quantised = levels * step - 1
        level_sums = np.zeros((len(queries), len(scales)), np.uint32)
        for plane in reversed(range(QUERY_BITS)):
            level_sums <<= 1
            for query_word, code_word in zip(_pack_bits(levels >> plane & 1).T, codes):
                level_sums += np.bitwise_count(query_word[:, None] & code_word)
        signed_sums = (
            2 * (step * level_sums - np.bitwise_count(codes).sum(axis=0))
            - quantised.sum(axis=1)[:, None]
        )
        estimates = (
            signed_sums * scales * max_abs[:, None]
            + (queries @ np.frombuffer(block["centre"]))[:, None]
        )
        norms = np.linalg.norm([rotated, rotated - quantised], axis=2) * max_abs
        std_devs = np.hypot(np.outer(norms[0], errors), np.outer(norms[1], scales))
        return estimates, self.confidence * std_devs + 1e-9 * np.abs(estimates)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _scale_by_max_abs(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row divided by its maximum absolute value, and that value, so squaring cannot over- or underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return vectors / np.where(max_abs > 0, max_abs, 1)[:, None], max_abs


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)


def _kth_exact_score(
    queries: np.ndarray, vectors: np.ndarray, estimates: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's k-th best exact score among its top estimates, a lower bound on the true k-th best."""
    num_candidates = RERANK_FACTOR * k
    if len(vectors) <= num_candidates:
        return np.full((len(queries), 1), -np.inf)
    candidates = np.argpartition(estimates, -num_candidates, axis=1)[
        :, -num_candidates:
    ]
    scores = _inner_products(
        queries,
        vectors,
        np.repeat(np.arange(len(queries)), num_candidates),
        candidates.ravel(),
    )
    return np.sort(scores.reshape(-1, num_candidates), axis=1)[:, [-k]]


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, asking: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute exact inner products for pairs of query indices (`asking`) and vector indices (`candidates`).

    Terms are summed left to right so that identical vectors get identical scores regardless of their position.
    """
    scores = np.empty(len(asking))
    for start, stop in chunk_by_size(
        np.full(len(asking), queries.shape[1]), _CHUNK_SIZE
    ):
        scores[start:stop] = (
            queries[asking[start:stop]] * vectors[candidates[start:stop]]
        ).cumsum(axis=1)[:, -1]
    return scores


def _top_k_per_query(
    asking: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` scores. The query indices in `asking` must be sorted."""
    return np.lexsort((ids, -scores, asking))[
        np.arange(len(asking)) - np.searchsorted(asking, asking) < k
    ]
