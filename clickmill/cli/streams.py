"""Subcommands for the streaming jobs. Each runs until stopped, or with ``--drain`` until done."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from clickmill.cli.commands import (
    COLLECTION,
    DIVISIONS,
    SESSION_LIMITS,
    PERIOD,
    QUARANTINE,
    TABLE,
    Command,
    argument,
    build_collection,
    options,
    build_session_rule,
)
from clickmill.sources.datasets import read_table
from clickmill.sources.messages import Subscription
from clickmill.streaming import active_users, daily_time, ingest, restaurants, sessions
from clickmill.streaming.batches import Run
from clickmill.streaming.clicks import read_click_stream


def _build_run_config(args: Namespace) -> Run:
    return Run(args.checkpoint, args.drain, args.interval)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    subscription = Subscription(
        args.source, args.topics, args.start, dict(args.source_option)
    )
    return subscription.read(spark, args.checkpoint)


def _clicks(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_click_stream(spark, args.source, **dict(args.source_option))


def stream_documents(spark: SparkSession, args: Namespace) -> None:
    """Append JSON messages to a collection, inferring the schema for each micro-batch."""
    messages_df = _read_messages(spark, args)
    collection = build_collection(args)
    ingest.ingest_documents(
        messages_df, collection, _build_run_config(args), args.batch_log
    ).awaitTermination()


def stream_payloads(spark: SparkSession, args: Namespace) -> None:
    """Append message payloads to a directory as text."""
    ingest.archive_payloads(
        _read_messages(spark, args), args.output, _build_run_config(args)
    ).awaitTermination()


def stream_distinct_messages(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate messages and append them to a table."""
    table = ingest.ensure_distinct_message_table(
        spark, args.table, args.location, args.period
    )
    ingest.dedup_messages(
        _read_messages(spark, args), table, _build_run_config(args)
    ).awaitTermination()


def stream_checked_restaurants(spark: SparkSession, args: Namespace) -> None:
    """Append restaurant messages that match the schema to a collection; dead-letter the rest."""
    restaurants.route_messages(
        _read_messages(spark, args),
        build_collection(args),
        args.dead_letters,
        args.receipts,
        _build_run_config(args),
    ).awaitTermination()


def stream_restaurant_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply restaurant messages to a table as upserts and deletes."""
    table = restaurants.ensure_changelog_table(
        spark, args.table, args.location, args.divisions
    )
    if args.seed:
        restaurants.seed_collection(
            read_table(spark, args.seed, "restaurant_docs"), table
        )
    restaurants.apply_changes(
        _read_messages(spark, args), table, _build_run_config(args)
    ).awaitTermination()


def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize a click stream and append each session once it is finalized."""
    sessions.emit_sessions(
        _clicks(spark, args),
        args.output,
        args.quarantine,
        _build_run_config(args),
        build_session_rule(args),
    ).awaitTermination()


def stream_daily_time(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily sessions and active time per user, updating them for late-arriving clicks."""
    report_table = daily_time.ensure_daily_time_table(
        spark, args.table, args.location, args.period
    )
    clicks_df = _clicks(spark, args)
    daily_time.track_daily_time(
        clicks_df, report_table, _build_run_config(args), build_session_rule(args)
    ).awaitTermination()


def stream_active_users(spark: SparkSession, args: Namespace) -> None:
    """Maintain click and user counts over a one-hour window that slides every 15 minutes."""
    table = active_users.ensure_window_table(spark, args.table, args.location)
    active_users.track_active_users(
        _clicks(spark, args), table, _build_run_config(args)
    ).awaitTermination()


_STREAM_ARGS = [
    options("--source-option", "option for the Spark source"),
    argument("--checkpoint", "shared folder for the stream's position", required=True),
    argument("--interval", "time between batches", default=Run.interval),
    argument(
        "--drain", "stop once all waiting input is processed", action="store_true"
    ),
]
_MESSAGE_SOURCE_ARGS = [
    argument("source", "kafka://host:port, or a folder of Kafka records as Parquet"),
    argument("--topics", "topics to read, if not all", nargs="+", default=[]),
    argument(
        "--start",
        "where a new stream joins",
        choices=["earliest", "latest"],
        default="latest",
    ),
    *_STREAM_ARGS,
]
_CLICK_SOURCE_ARGS = [
    argument("source", "folder in which Parquet click loads land"),
    *_STREAM_ARGS,
]
_OUTPUT = argument("output", "folder to append to")
_BATCH_LOG = argument("--batch-log", "folder for a record of each batch")
_ROUTING_ARGS = [
    argument("dead_letters", "folder for messages that fail a check"),
    argument("receipts", "folder for every message's status"),
]
_SEED = argument("--seed", "Parquet documents that the table starts from")

COMMANDS = [
    Command(stream_documents, [*_MESSAGE_SOURCE_ARGS, *COLLECTION, _BATCH_LOG]),
    Command(stream_payloads, [*_MESSAGE_SOURCE_ARGS, _OUTPUT]),
    Command(stream_distinct_messages, [*_MESSAGE_SOURCE_ARGS, *TABLE, PERIOD]),
    Command(
        stream_checked_restaurants, [*_MESSAGE_SOURCE_ARGS, *COLLECTION, *_ROUTING_ARGS]
    ),
    Command(
        stream_restaurant_changes, [*_MESSAGE_SOURCE_ARGS, *TABLE, DIVISIONS, _SEED]
    ),
    Command(
        stream_sessions, [*_CLICK_SOURCE_ARGS, _OUTPUT, QUARANTINE, *SESSION_LIMITS]
    ),
    Command(stream_daily_time, [*_CLICK_SOURCE_ARGS, *TABLE, PERIOD, *SESSION_LIMITS]),
    Command(stream_active_users, [*_CLICK_SOURCE_ARGS, *TABLE]),
]
