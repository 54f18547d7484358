"""Storage layer: catalog tables, cursor state and materialized intermediate results."""
