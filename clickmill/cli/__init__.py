"""Command-line interface with one subcommand per job."""

import argparse
import itertools
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickmill.cli import batch, streams
from clickmill.sources import filesystem

_DIRECTORY_ARGUMENTS = ("input", "output", "quarantine", "location", "checkpoint")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="clickmill", description="Run a clickmill job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Cluster settings come from ``spark-submit``."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("clickmill").getOrCreate()
    _require_disjoint_paths(spark, args)
    args.job(spark, args)


def _require_disjoint_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Exit if directory arguments overlap, since overwriting one could delete another."""
    paths = {name: getattr(args, name, None) for name in _DIRECTORY_ARGUMENTS}
    qualified_paths = {
        name: filesystem.qualify_path(spark, path) + "/"
        for name, path in paths.items()
        if path
    }
    for inner, outer in itertools.permutations(qualified_paths, 2):
        if qualified_paths[inner].startswith(qualified_paths[outer]):
            raise SystemExit(f"The {inner} may not lie in the {outer}")
