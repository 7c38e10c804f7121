"""Command-line interface with one subcommand per job and flags derived from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args, get_origin, get_type_hints

from forgelens.jobs import all_jobs
from forgelens.plans import archive, lookups, team_store
from forgelens.session import build_session
from forgelens.sources.outputs import MissingTableError, Output

_TABLE_COMMANDS = {
    "paths": "Print the folders that make up a written table or export now.",
    "compact": "Rewrite a table that many runs have added to in one folder, and print that.",
}
_LOOKUPS = {
    "issue": lookups.issue_history,
    "repository": lookups.repository_events,
    "issues_of": lookups.repository_issues,
    "team": team_store.stored_arrivals,
    "field": archive.read_field,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, table commands and lookups."""
    parser = argparse.ArgumentParser(
        prog="forgelens",
        description="Analytics over a code-hosting site's event archive.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, help_text in _TABLE_COMMANDS.items():
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(compact=name == "compact")
        command.add_argument("table")
        command.add_argument(
            "--out-dir", required=True, help="folder that a job wrote the table to"
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    _add_lookup_options(
        subparsers.add_parser(
            "lookup",
            help="Print one issue, repository, team or field from a written store.",
        )
    )
    for name, job in all_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir",
            required=True,
            help="folder of the input tables; several, comma-separated",
        )
        command.add_argument(
            "--out-dir", help="folder for the job's tables, exports and reports"
        )
        command.add_argument(
            "--save-as",
            metavar="TABLE",
            help="also write the returned rows to --out-dir",
        )
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        _add_job_options(command, job)
    return parser


def _add_lookup_options(command: argparse.ArgumentParser) -> None:
    lookup_group = command.add_mutually_exclusive_group(required=True)
    lookup_group.add_argument(
        "--issue",
        type=int,
        help="an issue's history, from the store of issue_histories",
    )
    lookup_group.add_argument(
        "--repository", metavar="URL", help="a repository's events, from the same store"
    )
    lookup_group.add_argument(
        "--issues-of",
        metavar="URL",
        help="a repository's distinct issues, from the same store",
    )
    lookup_group.add_argument(
        "--team",
        metavar="OWNER/NAME",
        help="a repository's team, from the store of team_arrivals",
    )
    lookup_group.add_argument(
        "--field",
        metavar="PATH",
        help="a field's values, from the store of archive_field_catalog",
    )
    command.add_argument(
        "--table", help="with --field: another table, which was imported with --whole"
    )
    command.add_argument(
        "--out-dir", required=True, help="folder that the job wrote its store to"
    )
    command.add_argument("--master", help="Spark master, unless spark-submit sets it")
    command.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="rows to print"
    )


def _run_lookup(parser: argparse.ArgumentParser, options: dict) -> None:
    lookup_type = next(name for name in _LOOKUPS if options[name] is not None)
    if options["table"] and lookup_type != "field":
        parser.error("--table needs --field")
    lookup_kwargs = {"table": options["table"]} if options["table"] else {}
    store = Output(build_session(options["master"]), options["out_dir"])
    try:
        result_df = _LOOKUPS[lookup_type](store, options[lookup_type], **lookup_kwargs)
    except (MissingTableError, ValueError) as error:
        parser.exit(2, f"lookup: {error}\n")
    result_df.show(options["show"], truncate=60)


def _add_job_options(command: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        flag = f"--{name.replace('_', '-')}"
        hint = hints[name]
        if hint is bool:
            command.add_argument(flag, action="store_true")
        else:
            value_type = (get_args(hint) or [hint])[0]
            nargs = "+" if get_origin(hint) is Sequence else None
            command.add_argument(
                flag,
                type=value_type,
                nargs=nargs,
                default=parameter.default,
                help="default: %(default)s",
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. If a job writes no output itself, save its result to ``--out-dir`` under the job's name."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if _LOOKUPS.keys() <= options.keys():
        _run_lookup(parser, options)
        return
    if "job" not in options:
        output = Output(build_session(options["master"]), options["out_dir"])
        if not output.has(options["table"]):
            parser.error(
                f"no finished run has written {options['table']} to {output.folder}"
            )
        if options["compact"]:
            output.compact(options["table"])
        print(*output.paths(options["table"]), sep="\n")
        return
    job = options.pop("job")
    master = options.pop("master")
    rows_to_show = options.pop("show")
    out_dir = options["out_dir"]
    save_as = options.pop("save_as")
    if save_as and not out_dir:
        parser.error("--save-as needs --out-dir")
    if "out_dir" not in inspect.signature(job).parameters:
        del options["out_dir"]
        save_as = save_as or job.__name__
    logging.basicConfig(format="%(message)s")
    logging.getLogger("forgelens").setLevel(logging.INFO)
    spark = build_session(master)
    try:
        result_df = job(spark, **options)
    except (MissingTableError, ValueError) as error:
        parser.exit(2, f"{job.__name__}: {error}\n")
    if out_dir and save_as:
        with Output(spark, out_dir).run() as run:
            run.replace(save_as, result_df)
        result_df = run.written(save_as)
    if rows_to_show:
        result_df.show(rows_to_show)
