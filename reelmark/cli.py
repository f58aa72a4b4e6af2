"""Command-line interface. Run ``python -m reelmark --help`` to list the commands."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from reelmark.commands import COMMANDS, STREAM_JOBS, UsageError
from reelmark.queries.registry import QUERIES
from reelmark.rules import Rules
from reelmark.session import build_session
from reelmark.sources.csv_files import LAYOUTS
from reelmark.sources.scratch import scratch_scope

PREVIEW_ROWS = 40

# argparse settings for each command parameter.
OPTIONS = {
    "ratings": {"help": "rating CSV file or folder"},
    "movies": {"help": "catalog CSV file or folder"},
    "silver": {"help": "folder of the silver table"},
    "gold": {"help": "folder of the gold tables"},
    "state": {"help": "folder in which the job remembers what it has seen"},
    "model": {"help": "folder of the taste model"},
    "data": {"help": "folder of the raw Parquet tables"},
    "feed": {"help": "folder in which Parquet files of the rating feed land"},
    "changes": {"help": "folder in which Parquet files of catalog changes land"},
    "job": {"choices": STREAM_JOBS},
    "files": {"help": "CSV file or folder"},
    "kind": {"choices": LAYOUTS, "help": "what the files hold"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "year": {"type": int, "help": "the UTC year to replace"},
    "batch_id": {
        "type": int,
        "help": "rising number of the batch; a repeated one counts once",
    },
    "rows_per_file": {"type": int, "help": "default: %(default)s"},
    "gold_files": {
        "type": int,
        "help": "sorted files per gold table; default: %(default)s",
    },
    "run_id": {"help": "lets a repeated attempt skip a finished silver stage"},
    "every": {"help": "keep running and look this often, such as '5 minutes'"},
    "strict": {"action": "store_true", "help": "fail on orphans and on wrong headers"},
} | {
    rule.name: {"type": rule.type, "help": "default: %(default)s"}
    for rule in fields(Rules)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Intermediate tables are removed once it has succeeded."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output = options.pop("output")
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    if "rules" in inspect.signature(command).parameters:
        try:
            options["rules"] = Rules(
                *(options.pop(rule.name) for rule in fields(Rules))
            )
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmark").setLevel(logging.INFO)
    spark = build_session(f"reelmark {command.__name__}", spark_conf)
    with scratch_scope(spark):
        try:
            result = command(spark, **options)
        except UsageError as error:
            parser.error(str(error))
        if output:
            result.write.parquet(output)
        else:
            result.show(PREVIEW_ROWS, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmark", description="Movie ratings on Spark."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
        subparser.add_argument(
            "--output", help="new folder for the result; default: a preview"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "rules":
            _add_options(parser, Rules)
        elif name != "spark":
            is_required = parameter.default is parameter.empty
            kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            parser.add_argument(f"--{_to_kebab_case(name)}", **kwargs, **OPTIONS[name])


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
