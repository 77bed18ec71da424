"""Hashtag trends and topic sentiment over feeds of short messages."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hashpulse.cli import batch, live
from hashpulse.session import build_session

COMMANDS = [*live.COMMANDS, *batch.COMMANDS]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hashpulse", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.declare(
            subparsers.add_parser(
                command.name, help=command.summary, description=command.summary
            )
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active SparkSession if there is one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hashpulse").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
