"""Approximate nearest neighbour search by inner product, using randomly rotated one-bit codes."""

from headrace.llm.neighbours.codes import OneBitCodes
from headrace.llm.neighbours.search import NeighbourSearch

__all__ = ["NeighbourSearch", "OneBitCodes"]
