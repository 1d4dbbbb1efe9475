"""Shared CLI helpers for common options, Spark session setup and displaying results."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelkeep.config import Config
from reelkeep.plans.reports.renamed import REPORT_LENGTH
from reelkeep.workspace import cached

Command = Callable[[Namespace], int | None]
AddParser = Callable[..., ArgumentParser]

# Distinct from exit codes 1 (failure) and 2 (usage error), so a scheduler can tell them apart.
FOUND_SOMETHING = 3

# Capturing the Python call site of every column expression dominates the time to build a plan.
SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

_SHARED_ARGUMENTS = {
    "config": {"help": "path of the JSON configuration"},
    "--rows": {"type": int, "default": REPORT_LENGTH, "help": "how many rows to list"},
    "--store": {
        "choices": ["lake", "database"],
        "default": "lake",
        "help": "what to read",
    },
    "--every": {"help": 'keep running, with a batch every so often: "1 minute"'},
}


def add_command(
    add_parser: AddParser, name: str, command: Command, *shared_options: str
) -> ArgumentParser:
    """Register a subcommand with the given shared options, using its docstring as help text."""
    parser = add_parser(name, help=command.__doc__, description=command.__doc__)
    parser.set_defaults(command=command)
    for option in shared_options:
        parser.add_argument(option, **_SHARED_ARGUMENTS[option])
    return parser


def session(arguments: Namespace) -> SparkSession:
    """Return the active Spark session, or create one named after the command."""
    settings = SESSION_SETTINGS | {"spark.ui.enabled": arguments.web_ui}
    builder = SparkSession.builder.appName(f"reelkeep {arguments.name}")
    return builder.config(map=settings).getOrCreate()


def load_session_and_config(arguments: Namespace) -> tuple[SparkSession, Config]:
    """Return the Spark session and the configuration specified on the command line."""
    spark = session(arguments)
    return spark, Config.load(spark, arguments.config)


def published(spark: SparkSession, config: Config, store: str) -> DataFrame:
    """Read the published catalog from the `lake` or `database` store."""
    if store == "database":
        return config.require("database").read(spark)
    return config.lake(spark).read()


def show(df: DataFrame, arguments: Namespace) -> None:
    """Print up to `--rows` rows without truncating values."""
    df.show(arguments.rows, truncate=False)


def report_check_results(findings_df: DataFrame, arguments: Namespace) -> int:
    """Print a check's findings and their count, and return the exit code."""
    with cached(findings_df):
        count = findings_df.count()
        show(findings_df, arguments)
    print(f"{count} found")
    return FOUND_SOMETHING if count else 0
