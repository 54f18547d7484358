"""Spark expression builders. All expressions are evaluated in the JVM.

Functions named `*_sql` return SQL strings. These can be used inside Spark SQL lambdas and cost a single Py4J call
regardless of size, which matters when a load builds expressions for hundreds of columns on every run.
"""
