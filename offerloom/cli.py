"""List, describe and run the jobs, or query the warehouse in SQL."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offerloom.jobs import JOBS, JOB_GROUPS
from offerloom.session import build_session
from offerloom.sources.files import Files
from offerloom.sources.tables import output_table, stored_table
from offerloom.sources.warehouse import register_views


class UsageError(ValueError):
    """Raised when the command-line arguments are invalid."""


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: param
        for name, param in parameters.items()
        if param.kind is param.KEYWORD_ONLY
    }


def _parse_value(text: str, kind: str) -> Any:
    if "str" in kind.split(" | "):
        return None if text == "null" and "None" in kind else text
    try:
        value = json.loads(text)
    except json.JSONDecodeError:
        value = text
    # Wrap a scalar when a sequence is expected, so a string is not iterated character by character.
    return (
        [value]
        if kind.startswith("Sequence") and not isinstance(value, list)
        else value
    )


def parse_settings(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse NAME=VALUE strings into a job's keyword arguments. Values may be JSON or plain strings."""
    parameters = _get_job_parameters(job)
    settings = {}
    for assignment in assignments:
        name, separator, text = assignment.partition("=")
        if not separator or name not in parameters:
            raise UsageError(
                f"{assignment!r} sets none of the settings of {job.__name__}: {', '.join(parameters)}"
            )
        settings[name] = _parse_value(text, str(parameters[name].annotation))
    if missing := [
        name
        for name, param in parameters.items()
        if param.default is param.empty and name not in settings
    ]:
        raise UsageError(f"{job.__name__} needs --set for {', '.join(missing)}")
    return settings


def run_job(
    spark: SparkSession,
    name: str,
    source: str,
    target: str | None = None,
    **settings: Any,
) -> DataFrame:
    """Run a job. Unless it writes its own output, save the result under the job's name in `target`, if given."""
    job = JOBS[name]
    if "target" in inspect.signature(job).parameters:
        return job(spark, source, target, **settings)
    result_df = job(spark, source, **settings)
    return output_table(spark, target, name).replace(result_df) if target else result_df


def _list(options: argparse.Namespace) -> None:
    for group, jobs in JOB_GROUPS.items():
        print(
            group,
            *[
                f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ],
            sep="\n",
        )


def _describe(options: argparse.Namespace) -> None:
    print(inspect.getdoc(JOBS[options.job]))
    for name, param in _get_job_parameters(JOBS[options.job]).items():
        default = (
            "(required)"
            if param.default is param.empty
            else json.dumps(param.default, default=str)
        )
        print(f"  --set {name}={default}")


def _run(options: argparse.Namespace) -> DataFrame:
    settings = parse_settings(JOBS[options.job], options.set)
    return run_job(
        build_session(master=options.master),
        options.job,
        options.source,
        options.target,
        **settings,
    )


def _sql(options: argparse.Namespace) -> DataFrame:
    if options.table and not options.target:
        raise UsageError("--table needs the --target that holds it")
    spark = build_session(master=options.master)
    register_views(spark, options.source)
    for table in options.table:
        output_table(spark, options.target, table).read().createOrReplaceTempView(table)
    return spark.sql(options.query)


def _obsolete(options: argparse.Namespace) -> None:
    spark = build_session(master=options.master)
    for name in Files(spark, options.target).names(options.target):
        table = stored_table(spark, options.target, name)
        for folder in table.obsolete_folders() if table.exists() else []:
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=help_text)
        command_parser.set_defaults(action=action)
        return command_parser

    add_command("list", _list, "list the jobs")
    describe = add_command(
        "describe", _describe, "show what a job does and its settings"
    )
    run = add_command("run", _run, "run a job")
    sql = add_command(
        "sql", _sql, "run a Spark SQL query over the warehouse and published tables"
    )
    obsolete = add_command(
        "obsolete",
        _obsolete,
        "list the folders of replaced table versions, for a retention job",
    )
    for subparser in (describe, run):
        subparser.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job",
    )
    sql.add_argument("query")
    sql.add_argument(
        "--table",
        action="append",
        default=[],
        help="a table in the target that the query reads",
    )
    obsolete.add_argument(
        "--target", required=True, help="the folder that holds the tables"
    )
    for subparser in (run, sql):
        subparser.add_argument(
            "--source",
            required=True,
            help="the warehouse: a folder, or catalog:DATABASE",
        )
        subparser.add_argument(
            "--target", help="where tables are written; without it a run keeps nothing"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    for subparser in (run, sql, obsolete):
        subparser.add_argument(
            "--master", help="a Spark master, if not that of spark-submit"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("offerloom").setLevel(logging.INFO)
    try:
        result = options.action(options)
    except UsageError as exc:
        parser.error(str(exc))
    if result is not None and options.show:
        result.show(options.show, truncate=False)
