"""Operators that turn loaded text into training data for language models.

Nothing else in the library depends on this package. `queries` applies each operator to a directory of tables.
"""
