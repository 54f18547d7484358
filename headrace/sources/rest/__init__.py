"""Paginated REST API sources, read live on the executors or replayed from a table of recorded HTTP exchanges.

An endpoint is read once per combination of its parameters; each such read is a *collection*. An incomplete
collection is reported and yields no items, because partial results would be mistaken for complete ones.
"""
