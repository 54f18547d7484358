"""Count byte-level BPE tokens using finite-state transducers."""

from headrace.llm.tokens.counting import count_tokens

__all__ = ["count_tokens"]
