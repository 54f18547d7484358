"""Load databases, APIs and files into analytics tables, or run a built-in job."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from headrace.errors import DefinitionError
from headrace.jobs import (
    audits,
    cursors,
    estimates,
    feeds,
    merges,
    monitoring,
    normalization,
    rest,
    specs,
    writes,
)
from headrace.plans.definition import Definition
from headrace.plans.reports import Report, Retry
from headrace.plans.specs import SPEC_COLUMNS
from headrace.plans.worker import Worker
from headrace.session import build_session
from headrace.storage.dataset import Warehouse
from headrace.storage.scratch import scratch_scope

TABLE_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        cursors,
        writes,
        merges,
        normalization,
        rest,
        feeds,
        audits,
        specs,
        monitoring,
        estimates,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code, which is 1 if any run failed. Invalid configuration exits with code 2."""
    parser = _parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("headrace").setLevel(logging.INFO)
    try:
        return options.command(options)
    except DefinitionError as error:
        parser.error(str(error))


def _parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse",
        required=True,
        metavar="URL",
        help="the folder for tables and load state",
    )
    common.add_argument(
        "--prefix",
        default="",
        help="put before each dataset's name, to keep tenants apart",
    )
    common.add_argument(
        "--catalog",
        help="an Iceberg catalog of the session; by default, the Hive metastore is used",
    )
    common.add_argument(
        "--snapshots",
        metavar="URL",
        help="a second folder for state, to restore lost state from",
    )
    common.add_argument(
        "--attempts", type=int, default=Retry.max_attempts, help="per run (%(default)s)"
    )
    common.add_argument(
        "--retry-delay",
        type=float,
        default=Retry.base_delay,
        help="first wait, in s (%(default)s)",
    )

    parser = ArgumentParser(prog="headrace", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run one definition now"
    )
    run_parser.add_argument("definition", type=_json_object, help="a JSON file")
    run_parser.set_defaults(command=_run)

    poll_parser = subparsers.add_parser(
        "poll", parents=[common], help="run the definitions that are due"
    )
    poll_parser.add_argument(
        "definitions", metavar="URL", help="a table of definitions"
    )
    poll_parser.add_argument(
        "--format",
        default="parquet",
        choices=("parquet", "json"),
        help="the table's format",
    )
    poll_parser.set_defaults(command=_poll)

    job_subparsers = subparsers.add_parser(
        "job", help="run a ready-made job"
    ).add_subparsers(required=True, metavar="NAME")
    for name, job_fn in TABLE_JOBS.items():
        description = inspect.getdoc(job_fn)
        job_parser = job_subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.add_argument(
            "tables", metavar="URL", help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output",
            metavar="URL",
            help="a new folder for the result, which is otherwise previewed",
        )
        job_parser.set_defaults(command=_job, function=job_fn)
    return parser


def _json_object(path: str) -> dict:
    try:
        return dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError, TypeError) as error:
        raise ArgumentTypeError(
            f"cannot read one JSON object from {path}: {error}"
        ) from None


def _create_worker(options: Namespace) -> Worker:
    """Create a worker, using the Hive metastore if no catalog is given so that table metadata persists across runs."""
    spark = build_session(
        settings={} if options.catalog else {"spark.sql.catalogImplementation": "hive"}
    )
    return Worker(
        Warehouse(spark, options.warehouse, options.prefix, options.catalog),
        retry=Retry(options.attempts, options.retry_delay),
        snapshots=options.snapshots and Warehouse(spark, options.snapshots),
    )


def _run(options: Namespace) -> int:
    definition = Definition.from_spec(options.definition)
    return _print_reports([_create_worker(options).run(definition)])


def _poll(options: Namespace) -> int:
    worker = _create_worker(options)
    definitions_df = worker.warehouse.spark.read.load(
        options.definitions, options.format, SPEC_COLUMNS, mode="failfast"
    )
    return _print_reports(worker.run_due(worker.with_own_runs(definitions_df)))


def _job(options: Namespace) -> int:
    """Run a built-in job, write or show its result, then clean up its temporary tables and materialized data."""
    spark = build_session()
    with scratch_scope(spark):
        result_df = options.function(spark, options.tables)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show()
    return 0


def _print_reports(reports: Sequence[Report]) -> int:
    for report in reports:
        print(
            json.dumps(
                asdict(report) | {"rows_loaded": report.rows_loaded}, default=str
            )
        )
    return int(any(report.status == "failed" for report in reports))
