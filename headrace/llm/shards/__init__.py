"""Pack indivisible groups of rows into shards using best-fit-decreasing bin packing."""

from headrace.llm.shards.assign import assign_shards, write_shards

__all__ = ["assign_shards", "write_shards"]
