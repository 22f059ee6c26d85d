"""CLI entry point: argument parsing and command dispatch."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barolake.cli.commands import COMMANDS, UsageError
from barolake.cli.options import add_option, check_period_options, fill_defaults
from barolake.plans.quality import QualityError
from barolake.session import configure

log = logging.getLogger("barolake")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="barolake", description="Run the jobs of a weather data lake."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        doc = command.run.__doc__
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--lake",
            metavar="PATH",
            required=command.needs_lake,
            help="root folder of the lake",
        )
        for option in command.options:
            add_option(subparser, option)
        subparser.set_defaults(**command.defaults)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if Silver fails the quality check, else 0."""
    parser = build_parser()
    args = parser.parse_args(argv)
    check_period_options(parser, args)
    fill_defaults(parser, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = configure(
        SparkSession.builder.appName(f"barolake {args.command}").getOrCreate()
    )
    try:
        COMMANDS[args.command].run(spark, args)
    except UsageError as error:
        parser.error(str(error))
    except QualityError as error:
        log.error("%s", error)
        return 1
    return 0
