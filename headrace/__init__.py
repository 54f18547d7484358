"""Load SQL databases, REST APIs and files into analytics tables with Spark, and keep them up to date."""

import sys

from pyspark import cloudpickle

from headrace.errors import (
    BrokenCollection,
    DefinitionError,
    LoadError,
    NullCursor,
    SchemaConflict,
    SourceChanged,
)
from headrace.operators.cursor import Cursor
from headrace.operators.normalize import JsonRecords
from headrace.plans.connectors import Connectors
from headrace.plans.definition import Definition
from headrace.plans.load import Load
from headrace.plans.reports import Report, Retry
from headrace.plans.resource import Resource
from headrace.plans.worker import Worker
from headrace.session import build_session
from headrace.sources.buckets.listing import Bucket
from headrace.sources.buckets.records import FileRecords
from headrace.sources.extract import Extract
from headrace.sources.sql.database import Database
from headrace.storage.dataset import Dataset, Warehouse

# Pickle the few executor-side functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BrokenCollection",
    "Bucket",
    "Connectors",
    "Cursor",
    "Database",
    "Dataset",
    "Definition",
    "DefinitionError",
    "Extract",
    "FileRecords",
    "JsonRecords",
    "Load",
    "LoadError",
    "NullCursor",
    "Report",
    "Resource",
    "Retry",
    "SchemaConflict",
    "SourceChanged",
    "Warehouse",
    "Worker",
    "build_session",
]
