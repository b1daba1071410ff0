"""CLI with one subcommand per entry point in ``commands`` and one option per parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill import commands
from threadmill.jobs.extract import DEFAULT_SETTINGS, ExtractSettings
from threadmill.operators.listings import RANKINGS
from threadmill.plans.catalog import get_named_queries, get_public_functions
from threadmill.reports.catalog import REPORTS
from threadmill.sources.folders import save_table

_OPTIONS = {
    "sightings": {"help": "polled submissions: Parquet, or a path that ends in .jsonl"},
    "feeds": {
        "help": "followed communities and their fetch limits: Parquet, .csv or .jsonl"
    },
    "topic": {"help": "folder[#files per batch], or kafka://host:port/name"},
    "marks": {"help": "folder of the high-water marks"},
    "table": {
        "help": "a folder, catalog:name[#buckets], or jdbc:url[#name[#connections]]"
    },
    "quarantine": {"help": "folder for this kind of rejected input"},
    "progress": {"help": "folder for the load's saved progress"},
    "state": {"help": "folder for this stream's progress, state and results"},
    "staged": {"help": "parsed posts: Parquet, .csv or .jsonl"},
    "dumps": {"help": "folder of JSON-lines files"},
    "mark_file": {"help": "JSON object with the key last_processed, in epoch seconds"},
    "community": {"help": "name of the community"},
    "screen": {"help": "folder of the summary of stored ids"},
    "target": {"help": "folder to write to"},
    "data_dir": {"help": "folder with one <table>.parquet per input table"},
    "name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "kind": {"choices": REPORTS, "metavar": "KIND", "help": "one of: %(choices)s"},
    "view": {"choices": commands.TOPIC_VIEWS},
    "catch_up": {
        "action": "store_true",
        "help": "do one run for each day of the poll history",
    },
    "ranking": {"choices": RANKINGS, "default": "score", "help": "order of a listing"},
    "lookback": {
        "type": float,
        "default": 0,
        "help": "seconds to reach below the marks",
    },
    "max_lead": {
        "type": float,
        "help": "seconds after its poll beyond which a post moves no mark",
    },
    "commits": {"help": "the log of consumers' saved offsets: Parquet, .csv or .jsonl"},
    "forum_url": {
        "default": DEFAULT_SETTINGS.forum_url,
        "help": "address that permalinks start with",
    },
    "output": {
        "help": "folder whose table the rows replace; without it a few rows are shown"
    },
}
_SETTINGS_OPTIONS = ("ranking", "lookback", "forum_url", "max_lead")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadmill", description="Jobs on forum posts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in get_public_functions(commands).items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for option, required in _get_command_options(command).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(flag, required=required, **_OPTIONS[option])
    return parser


def _get_command_options(command: Callable) -> dict[str, bool]:
    """Map each of the command's option names to whether it is required."""
    signature = inspect.signature(command)
    options = {
        name: parameter.default is parameter.empty
        for name, parameter in signature.parameters.items()
        if name not in ("spark", "settings")
    }
    if "settings" in signature.parameters:
        options |= dict.fromkeys(_SETTINGS_OPTIONS, False)
    if signature.return_annotation is DataFrame:
        options["output"] = False
    return options


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    if "ranking" in options:
        ranking, *other_settings = (options.pop(name) for name in _SETTINGS_OPTIONS)
        options["settings"] = ExtractSettings(RANKINGS[ranking], *other_settings)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    result = command(
        SparkSession.builder.appName("threadmill").getOrCreate(), **options
    )
    if not isinstance(result, DataFrame):
        print(json.dumps(result))
    elif output_path:
        print(json.dumps({"location": save_table(result, output_path).location()}))
    else:
        result.show()
