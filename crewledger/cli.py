"""The command line: list the jobs, or run some of them from one source into an output folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from crewledger.catalog import JOBS, Job, get_job_description
from crewledger.jobs.landing import load_erp_export
from crewledger.jobs.source_load import Reader, load_source_tables
from crewledger.plans.scope import Scope
from crewledger.session import build_session
from crewledger.sources.extract import Extract, Source
from crewledger.storage.store import Store
from crewledger.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            settings = " ".join(
                f"{setting}={default!r}"
                for setting, default in _get_scalar_defaults(job).items()
            )
            print(f"{name} {settings}".rstrip(), get_job_description(job), sep="\n    ")
        return
    try:
        parameters = _resolve_job_parameters(options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("crewledger").setLevel(logging.INFO)
    spark = build_session(" ".join(["crewledger", *options.jobs]))
    # Share one extract across jobs to reuse the supplier mapping and detected hot keys.
    if options.catalog:
        src = Extract.from_catalog(spark, options.source)
    else:
        src = Extract(spark, options.source)
    # Ingestion jobs read the raw sources upstream of the working tables.
    source_tables = (
        (lambda table: spark.table(f"{options.source}.{table}"))
        if options.catalog
        else options.source
    )
    source_overrides = {
        load_erp_export: options.source,
        load_source_tables: source_tables,
    }
    for name in options.jobs:
        run(
            spark,
            name,
            source_overrides.get(JOBS[name], src),
            options.output,
            **parameters[name],
        )


def run(
    spark: SparkSession,
    name: str,
    source: Source | Reader,
    output: str,
    **parameters: Any,
) -> None:
    """Run a job. If it does not write its own tables, publish its result as a table named after the job."""
    job = JOBS[name]
    if "output" in inspect.signature(job).parameters:
        job(spark, source, output=output, **parameters)
    else:
        store = Store(spark, output)
        store.notes[name] = {
            "row_count": store.replace(name, job(spark, source, **parameters))
        }
        store.commit()
    log.info("%s is published in %s", name, output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job with its settings and purpose")
    run_parser = subparsers.add_parser("run", help="run jobs one after another")
    run_parser.add_argument(
        "jobs", nargs="+", choices=JOBS, metavar="job", help="a name from the list"
    )
    run_parser.add_argument(
        "--source", required=True, help="the folder of the source tables"
    )
    run_parser.add_argument(
        "--catalog",
        action="store_true",
        help="the source is a schema in Spark's catalog instead",
    )
    run_parser.add_argument("--output", required=True, help="the folder to publish in")
    run_parser.add_argument(
        "--business-units",
        nargs="+",
        metavar="CODE",
        help="the authorized business units",
    )
    run_parser.add_argument(
        "--interval",
        help='keep a stream running and look for new files this often: "1 minute"',
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one of the settings",
    )
    return parser


def _get_scalar_defaults(job: Job) -> dict[str, int | float | str]:
    """Return the job's numeric and string defaults, keyed by parameter name."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, int | float | str)
    }


def _resolve_job_parameters(options: argparse.Namespace) -> dict[str, dict[str, Any]]:
    """Map each job to the options it accepts. Raise ``ValueError`` for an option that no selected job accepts."""
    defaults = {
        name: default
        for job in options.jobs
        for name, default in _get_scalar_defaults(JOBS[job]).items()
    }
    overrides = {}
    for assignment in options.set:
        name, _, value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(f"none of the jobs has a setting {name}")
        overrides[name] = type(defaults[name])(value)
    if options.business_units:
        overrides["scope"] = Scope(business_units=tuple(options.business_units))
    if options.interval:
        if len(options.jobs) > 1:
            raise ValueError("a stream that keeps running must be the only job")
        overrides["pace"] = TriggerConfig(interval=options.interval)
    accepted_by_job = {
        job: overrides.keys() & inspect.signature(JOBS[job]).parameters.keys()
        for job in options.jobs
    }
    if unused := overrides.keys() - set().union(*accepted_by_job.values()):
        raise ValueError(f"none of the jobs takes a {' or a '.join(sorted(unused))}")
    return {
        job: {name: overrides[name] for name in names}
        for job, names in accepted_by_job.items()
    }
