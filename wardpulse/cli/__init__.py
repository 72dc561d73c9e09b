"""Sustained heart-rate alerts from bedside monitors, live or from stored readings."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from wardpulse.cli import batch, live
from wardpulse.session import FAST_CHECKPOINT_CONF, open_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardpulse").setLevel(logging.INFO)
    spark_conf = (FAST_CHECKPOINT_CONF if args.quick_checkpoints else {}) | dict(
        args.conf
    )
    try:
        args.run(open_session(args.master, spark_conf), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="wardpulse", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not run by spark-submit")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting as KEY=VALUE",
    )
    parser.add_argument(
        "--quick-checkpoints",
        action="store_true",
        help="for trials: no checksums on stream state",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    live.add_commands(subparsers)
    batch.add_commands(subparsers)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
