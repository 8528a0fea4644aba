"""Helpers for declaring subcommands, and shared argument definitions."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from clickmill.operators.session_rule import DEFAULT_RULE, SessionRule
from clickmill.sources.catalog import PERIODS
from clickmill.sources.documents import Collection, open_collection

Argument = Callable[[argparse.ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its job function's name and docstring."""

    job: Callable[[SparkSession, argparse.Namespace], None]
    arguments: Sequence[Argument]

    def add_to(self, subparsers) -> None:
        """Register the subcommand with ``argparse``."""
        name = self.job.__name__.replace("_", "-")
        summary = self.job.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(job=self.job)
        for add_argument in self.arguments:
            add_argument(parser)


def argument(name: str, description: str, **kwargs) -> Argument:
    """Define a subcommand argument; ``kwargs`` are passed to ``add_argument``."""
    if kwargs.get("default"):
        description += " (default: %(default)s)"
    return lambda parser: parser.add_argument(name, help=description, **kwargs)


def options(name: str, description: str) -> Argument:
    """Define a repeatable ``KEY=VALUE`` argument, parsed into a list of pairs."""

    def pair(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return argument(
        name, description, type=pair, action="append", default=[], metavar="KEY=VALUE"
    )


SESSION_LIMITS = [
    argument(
        "--idle-minutes", "longest pause", type=int, default=DEFAULT_RULE.idle_minutes
    ),
    argument(
        "--cap-minutes", "longest session", type=int, default=DEFAULT_RULE.cap_minutes
    ),
]
TABLE = [
    argument("table", "name of the catalog table"),
    argument("--location", "the table's folder, if it is not in the warehouse"),
]
PERIOD = argument(
    "--period", "span of a new table's partitions", choices=PERIODS, default="day"
)
DIVISIONS = argument(
    "--divisions", "hash folders of a new table, if not the setting", type=int
)
QUARANTINE = argument("quarantine", "folder for rejected rows")
COLLECTION = [
    argument("collection", "MongoDB URI, or a folder of JSON documents"),
    options("--collection-option", "option for the connector, such as database=guide"),
]


def build_session_rule(args: argparse.Namespace) -> SessionRule:
    """Build a session rule from the :data:`SESSION_LIMITS` arguments."""
    return SessionRule(args.idle_minutes, args.cap_minutes)


def build_collection(args: argparse.Namespace) -> Collection:
    """Open the collection specified by the :data:`COLLECTION` arguments."""
    return open_collection(args.collection, dict(args.collection_option))
