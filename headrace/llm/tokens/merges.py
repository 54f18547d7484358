"""Compile BPE merges into a deterministic transducer from bytes to token counts.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair (Berglund,
Martens and van der Merwe, 2024). The transducer therefore only tracks where the current token may have started and
which tokens are valid there. Each state is a set of these candidate parses, and each transition emits the number of
tokens that all candidates have completed.

There are too many states to enumerate up front, so transitions are compiled lazily on first use.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import batched

import numpy as np

# Cache size limits. Evicted entries are recompiled on demand, which bounds memory without affecting token counts.
MAX_TRANSITIONS = 300_000
MAX_FOLLOWER_SETS = 8_000

_NUM_BYTE_TOKENS = 256
_ROOT = 0
_NO_MERGE = np.iinfo(np.int32).max

# A candidate parse is a triple: the count of tokens not yet emitted, the trie node for the bytes since the last token,
# and a bitmask of the valid tokens under that node. At the root, the previous token ID replaces the bitmask.
_START_STATE = (0, _ROOT, None)


class MergeTransducer:
    """Lazily compiled BPE transducer. Token IDs are assigned to the 256 bytes first, then to each merge in order."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        vocab = [
            *(bytes([byte]) for byte in range(_NUM_BYTE_TOKENS)),
            *(left + right for left, right in merges),
        ]
        token_ids = {token_bytes: token for token, token_bytes in enumerate(vocab)}
        self._alphabetical = [token_ids[token_bytes] for token_bytes in sorted(vocab)]
        self._trie = _build_trie(sorted(vocab))
        compatibility = _TokenCompatibility(
            [(token_ids[left], token_ids[right]) for left, right in merges],
            self._alphabetical,
        )
        self._followers = lru_cache(MAX_FOLLOWER_SETS)(compatibility.followers)
        self._transitions: dict[int, tuple[int, int]] = {}
        self._forget()

    def count(self, word: bytes) -> int:
        transitions = self._transitions
        state = num_tokens = 0
        for byte in word:
            state, emitted = transitions.get(state + byte) or self._compile(state, byte)
            num_tokens += emitted
        return (
            num_tokens + self._readings[state // _NUM_BYTE_TOKENS][-len(_START_STATE)]
        )

    def _forget(self) -> None:
        self._transitions.clear()
        self._readings, self._states = [_START_STATE], {_START_STATE: 0}

    def _state_of(self, candidates: tuple) -> int:
        """Get or create the state ID for `candidates`. IDs are multiples of 256, so `state + byte` keys a transition."""
        if (state := self._states.get(candidates)) is None:
            state = self._states[candidates] = len(self._readings) * _NUM_BYTE_TOKENS
            self._readings.append(candidates)
        return state

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Compile and cache a transition, returning the next state and the number of tokens emitted.

        Exactly one candidate completes a token on `byte`. Its continuation becomes the next state's last candidate.
        """
        candidates = self._readings[state // _NUM_BYTE_TOKENS]
        if len(self._transitions) >= MAX_TRANSITIONS:
            self._forget()
            state = self._state_of(candidates)
        next_candidates, completed = [], ()
        for num_tokens, node, allowed in batched(candidates, len(_START_STATE)):
            if edge := self._trie.get(node * _NUM_BYTE_TOKENS + byte):
                child, offset, width, terminal_rank = edge
                allowed = (
                    self._followers(allowed) if node == _ROOT else allowed
                ) >> offset & (1 << width) - 1
                if terminal_rank is not None and allowed & 1:
                    completed = (
                        num_tokens + 1,
                        _ROOT,
                        self._alphabetical[terminal_rank],
                    )
                    allowed = allowed - 1
                if allowed:
                    next_candidates += num_tokens, child, allowed
        next_candidates += completed
        pending_counts = next_candidates[:: len(_START_STATE)]
        if emitted := min(pending_counts):
            next_candidates[:: len(_START_STATE)] = [
                num_tokens - emitted for num_tokens in pending_counts
            ]
        transition = self._transitions[state + byte] = (
            self._state_of(tuple(next_candidates)),
            emitted,
        )
        return transition


def _build_trie(sorted_vocab: Sequence[bytes]) -> dict[int, list]:
    """Build trie edges keyed by node and byte. The vocabulary is sorted, so the tokens under a node are contiguous.

    Each edge holds the child node, the offset of the child's tokens within the parent's, the child's token count, and
    the rank of the token that ends at the child, if any.
    """
    trie, first_ranks = {}, [0]
    for rank, token_bytes in enumerate(sorted_vocab):
        node = _ROOT
        for depth, byte in enumerate(token_bytes, 1):
            if (edge := trie.get(node * _NUM_BYTE_TOKENS + byte)) is None:
                terminal_rank = rank if depth == len(token_bytes) else None
                edge = trie[node * _NUM_BYTE_TOKENS + byte] = [
                    len(first_ranks),
                    rank - first_ranks[node],
                    0,
                    terminal_rank,
                ]
                first_ranks.append(rank)
            edge[2] += 1
            node = edge[0]
    return trie


class _TokenCompatibility:
    """Determine which tokens can be adjacent: those with no merge applying across their boundary as they are built."""

    def __init__(
        self, merge_pairs: Sequence[tuple[int, int]], sorted_token_ids: Sequence[int]
    ) -> None:
        self._left, self._right = np.array(
            [*zip(range(_NUM_BYTE_TOKENS), range(_NUM_BYTE_TOKENS)), *merge_pairs],
            np.int32,
        ).T.copy()
        # Record each token's successive leftmost subtokens, along with the merge that absorbs each into a longer one.
        levels = [
            (
                np.arange(len(sorted_token_ids)),
                np.array(sorted_token_ids),
                np.full(len(sorted_token_ids), _NO_MERGE - 1),
            )
        ]
        while len(levels[-1][0]):
            ranks, subtokens, _ = levels[-1]
            is_merged = subtokens >= _NUM_BYTE_TOKENS
            levels.append(
                (
                    ranks[is_merged],
                    self._left[subtokens[is_merged]],
                    subtokens[is_merged],
                )
            )
        self._ranks, self._first_parts, merged_at = map(np.concatenate, zip(*levels))
        self._until = merged_at.astype(np.int32)

    def followers(self, token: int | None) -> int:
        """Return a bitmask of the tokens that may follow `token`, in lexicographic order.

        `None` denotes the start of a word, where every token is allowed.
        """
        earliest_merge = np.full(len(self._left), _NO_MERGE, np.int32)
        last_subtoken, merged_at = token, len(self._left)
        while last_subtoken is not None:
            merges = (
                np.flatnonzero(self._left[_NUM_BYTE_TOKENS:merged_at] == last_subtoken)
                + _NUM_BYTE_TOKENS
            )
            np.minimum.at(earliest_merge, self._right[merges], merges.astype(np.int32))
            last_subtoken, merged_at = (
                self._right[last_subtoken]
                if last_subtoken >= _NUM_BYTE_TOKENS
                else None
            ), last_subtoken
        allowed = np.ones(len(self._left), bool)
        # A merge applies left to right, so on a tie the cross-boundary merge precedes the one inside the second token.
        allowed[self._ranks[earliest_merge.take(self._first_parts) <= self._until]] = (
            False
        )
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")
