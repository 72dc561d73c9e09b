"""Shared command-line options and helpers that build settings from them."""

from __future__ import annotations

from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from wardpulse.settings import Condition, Pace


def add_command(
    subparsers: Action,
    run: Callable[[SparkSession, Namespace], None],
    *option_adders: Callable[[ArgumentParser], None],
    **path_args: str,
) -> ArgumentParser:
    """Register a subcommand with the name and docstring of ``run`` and the given path arguments."""
    name = run.__name__.replace("_", "-")
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for add_options in option_adders:
        add_options(parser)
    for arg_name, help_text in path_args.items():
        parser.add_argument(arg_name, help=help_text)
    return parser


def add_numeric_option(
    parser: ArgumentParser, flag: str, default: float, description: str
) -> None:
    """Add a numeric option whose type is inferred from its default."""
    help_text = f"{description} (default: {default:g})"
    parser.add_argument(
        flag, type=type(default), default=default, metavar="N", help=help_text
    )


def condition_options(parser: ArgumentParser) -> None:
    """Add the options that ``build_condition`` reads."""
    add_numeric_option(
        parser,
        "--threshold",
        float(Condition.threshold),
        "heart rate a mean must exceed",
    )
    add_numeric_option(
        parser, "--window-seconds", Condition.window_seconds, "length of a window"
    )
    add_numeric_option(
        parser, "--run-windows", Condition.run_windows, "elevated windows per alert"
    )
    delay_option(parser)


def delay_option(parser: ArgumentParser) -> None:
    """Add the watermark delay option."""
    add_numeric_option(
        parser,
        "--delay-seconds",
        Condition.delay_seconds,
        "a stream's wait for stragglers",
    )


def build_condition(args: Namespace) -> Condition:
    """Build the alert condition from the parsed arguments."""
    return Condition(
        threshold=args.threshold,
        window_seconds=args.window_seconds,
        run_windows=args.run_windows,
        delay_seconds=args.delay_seconds,
    )


def pace_options(parser: ArgumentParser) -> None:
    """Add the options that ``build_trigger_config`` reads."""
    trigger_options(parser)
    add_numeric_option(
        parser, "--files-per-trigger", Pace.files_per_trigger, "files at a time; 0: all"
    )


def trigger_options(parser: ArgumentParser) -> None:
    """Add the trigger options for a stream with no limit on files per trigger."""
    add_numeric_option(
        parser,
        "--trigger-seconds",
        float(Pace.trigger_seconds),
        "time between triggers",
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is there, then stop"
    )
    parser.set_defaults(files_per_trigger=None)


def build_trigger_config(args: Namespace) -> Pace:
    """Build the trigger interval and files-per-trigger settings from the parsed arguments."""
    return Pace(
        None if args.once else args.trigger_seconds, args.files_per_trigger or None
    )
