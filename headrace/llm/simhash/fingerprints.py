"""Compute 64-bit SimHash fingerprints from word shingles (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from headrace.llm import batches

HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_TEXT_BATCH_SIZE = 1024


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the SimHash fingerprint of each text.

    A bit is set if it is set in more than half of the shingle hashes, counting duplicates. Only ASCII is lowercased.
    """
    text_batches = (
        batches.to_bytes_list(texts.slice(start, _TEXT_BATCH_SIZE))
        for start in range(0, len(texts), _TEXT_BATCH_SIZE)
    )
    return np.concatenate(
        [
            _majority_vote_bits([text.lower().split() for text in batch], shingle_words)
            for batch in text_batches
        ]
    )


def _shingles(words: list[bytes], shingle_words: int) -> Iterator[bytes]:
    return map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )


def _majority_vote_bits(
    word_lists: list[list[bytes]], shingle_words: int
) -> np.ndarray:
    shingle_counts = np.array(
        [max(len(words) - shingle_words + 1, bool(words)) for words in word_lists],
        np.int64,
    )
    shingles = chain.from_iterable(
        _shingles(words, shingle_words) for words in word_lists
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bin_offsets = batches.lengths_to_parent_indices(shingle_counts) * 256
    bit_counts = np.hstack(
        [
            np.bincount(
                bin_offsets + byte, minlength=len(shingle_counts) * 256
            ).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
