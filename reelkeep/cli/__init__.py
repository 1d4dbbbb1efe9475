"""Load, publish and analyse a film and television catalog and its ratings."""

import argparse
import logging
from collections.abc import Sequence

from reelkeep.cli import daily, folders, streams
from reelkeep.cli.common import FOUND_SOMETHING

__all__ = ["FOUND_SOMETHING", "main"]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, `FOUND_SOMETHING` if a check finds issues."""
    parser = argparse.ArgumentParser(prog="reelkeep", description=__doc__)
    parser.add_argument("--web-ui", action="store_true", help="serve Spark's web page")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")
    for module in (daily, streams, folders):
        module.add_commands(subparsers.add_parser)
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelkeep").setLevel(logging.INFO)
    return arguments.command(arguments) or 0
