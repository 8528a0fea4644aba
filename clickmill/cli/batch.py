"""Subcommands for the batch jobs and the named queries."""

from argparse import Namespace
from datetime import date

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
    build_session_rule,
)
from clickmill.jobs import clicks, people, restaurants, session_tables
from clickmill.plans import named_queries
from clickmill.sources.datasets import read_table
from clickmill.sources.text_files import read_numbered_lines


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=False)


def _lines(spark: SparkSession, args: Namespace, table_name: str) -> DataFrame:
    if args.format == "parquet":
        return read_table(spark, args.input, table_name)
    return read_numbered_lines(spark, args.input)


def enrich_clicks(spark: SparkSession, args: Namespace) -> None:
    """Assign session IDs to the clicks in an ORC directory and write the result as Parquet."""
    clicks.enrich_clicks(
        spark, args.input, args.output, build_session_rule(args), args.input_table
    )


def session_analytics(spark: SparkSession, args: Namespace) -> None:
    """Sessionize text click files into a table and report daily sessions and time per user."""
    table = session_tables.table_by_user(
        spark, args.table, args.location, args.divisions
    )
    _write_or_show(
        session_tables.analyze_click_files(args.input, table, build_session_rule(args)),
        args,
    )


def store_sessions(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a session table partitioned by date and bucketed by user."""
    table = session_tables.table_for_reports(
        spark, args.table, args.location, args.buckets
    )
    session_tables.store_sessions(
        read_table(spark, args.input, "click_log"), table, build_session_rule(args)
    )


def append_sessions(spark: SparkSession, args: Namespace) -> None:
    """Sessionize a batch of clicks in isolation and append it to a session table."""
    table = session_tables.table_by_user(
        spark, args.table, args.location, args.divisions
    )
    session_tables.append_session_batch(
        read_table(spark, args.input, "click_log"), table, build_session_rule(args)
    )


def merge_sessions(spark: SparkSession, args: Namespace) -> None:
    """Idempotently merge a batch of new and late-arriving clicks into a session table."""
    table = session_tables.get_or_create_session_table(
        spark, args.table, args.location, args.period, args.divisions
    )
    batch_df = read_table(spark, args.input, "click_log")
    session_tables.merge_load(batch_df, args.load_id, table, build_session_rule(args))


def purge_robots(spark: SparkSession, args: Namespace) -> None:
    """Delete users labelled as bots from a session table and recompute its daily totals."""
    robots_df = read_table(spark, args.input, "robot_labels").filter("is_robot")
    table = session_tables.reopen_table(spark, args.table, args.location)
    _write_or_show(session_tables.purge_users(table, robots_df), args)


def expire_sessions(spark: SparkSession, args: Namespace) -> None:
    """Replace a session table's clicks before a cutoff with daily totals; report monthly totals."""
    table = session_tables.reopen_table(spark, args.table, args.location)
    session_tables.expire_clicks(table, args.cutoff)
    _write_or_show(session_tables.monthly_totals(table), args)


def export_sessions(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a collection with one document of sessions per user and month."""
    clicks_df = read_table(spark, args.input, "click_log")
    clicks.export_sessions(clicks_df, build_collection(args), build_session_rule(args))


def look_up_user(spark: SparkSession, args: Namespace) -> None:
    """Fetch one user's clicks and sessions between two dates from a session table."""
    table = session_tables.reopen_table(spark, args.table, args.location)
    _write_or_show(
        session_tables.look_up_user(table, args.user, args.first_date, args.last_date),
        args,
    )


def load_click_lines(spark: SparkSession, args: Namespace) -> None:
    """Load valid lines from click files into an ORC table and quarantine the rest."""
    lines_df = _lines(spark, args, "click_lines")
    _write_or_show(
        clicks.load_click_lines(lines_df, args.table, args.output, args.quarantine),
        args,
    )


def compact_clicks(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate click batches and compact them into Parquet partitioned by click date."""
    clicks.compact_click_log(
        read_table(spark, args.input, "click_log"), args.output, args.quarantine
    )


def dedup_people(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate comma-delimited text files by name and age."""
    people.dedup_people_files(spark, args.input, args.output)


def load_people(spark: SparkSession, args: Namespace) -> None:
    """Load quoted CSV lines into a typed table and quarantine the invalid ones."""
    lines_df = _lines(spark, args, "people_lines")
    people.load_people_records(lines_df, args.table, args.output, args.quarantine)


def upsert_people(spark: SparkSession, args: Namespace) -> None:
    """Idempotently upsert a batch of lines into the people table."""
    table = people.get_or_create_people_table(
        spark, args.table, args.location, args.divisions
    )
    lines_df = _lines(spark, args, "people_lines")
    if args.format == "text":
        lines_df = people.offset_line_numbers(lines_df, table)
    people.upsert_people(lines_df, args.load_id, table)


def export_restaurants(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a collection with nested documents built from a restaurant extract."""
    restaurants.export_restaurants(
        read_table(spark, args.input, "restaurant_rows"), build_collection(args)
    )


def append_restaurants(spark: SparkSession, args: Namespace) -> None:
    """Append a restaurant extract to a collection."""
    restaurants.append_restaurants(
        read_table(spark, args.input, "restaurant_rows"), build_collection(args)
    )


def validate_restaurants(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a collection with the valid rows of an extract and quarantine the rest."""
    extract_df = read_table(spark, args.input, "restaurant_rows")
    _write_or_show(
        restaurants.validate_restaurants(
            extract_df, build_collection(args), args.quarantine
        ),
        args,
    )


def sync_restaurants(spark: SparkSession, args: Namespace) -> None:
    """Sync the restaurant table to match an extract and report the changes."""
    table = restaurants.get_or_create_restaurant_table(
        spark, args.table, args.location, args.divisions
    )
    _write_or_show(
        restaurants.sync_restaurants(
            read_table(spark, args.input, "restaurant_rows"), table
        ),
        args,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of input tables."""
    _write_or_show(named_queries()[args.name](spark, args.input), args)


_INPUT = argument("input", "file or folder to read")
_OUTPUT = argument("output", "folder to write")
_TABLE_NAME = TABLE[0]
_LOAD_ID = argument("load_id", "name by which a repeat of this input is recognised")
_RESULT = argument(
    "--result", "new Parquet folder for the result; otherwise its start is shown"
)
_INPUT_TABLE = argument(
    "--input-table", "name to register the input under", default="orc_clicks"
)
_BUCKETS = argument(
    "--buckets", "buckets of a new table, if not half the divisions", type=int
)
_CUTOFF = argument(
    "cutoff", "first UTC date to keep, as YYYY-MM-DD", type=date.fromisoformat
)
_FORMAT = argument(
    "--format", "plain or numbered lines", choices=["text", "parquet"], default="text"
)
_USER_AND_DATES = [
    argument("user", "exact user id"),
    argument("first_date", "first UTC date, as YYYY-MM-DD", type=date.fromisoformat),
    argument("last_date", "last UTC date, inclusive", type=date.fromisoformat),
]
_QUERY_NAME = argument(
    "name", "one of: %(choices)s", choices=sorted(named_queries()), metavar="name"
)

COMMANDS = [
    Command(enrich_clicks, [_INPUT, _OUTPUT, *SESSION_LIMITS, _INPUT_TABLE]),
    Command(session_analytics, [_INPUT, *TABLE, *SESSION_LIMITS, DIVISIONS, _RESULT]),
    Command(store_sessions, [_INPUT, *TABLE, *SESSION_LIMITS, _BUCKETS]),
    Command(append_sessions, [_INPUT, *TABLE, *SESSION_LIMITS, DIVISIONS]),
    Command(
        merge_sessions, [_INPUT, _LOAD_ID, *TABLE, *SESSION_LIMITS, PERIOD, DIVISIONS]
    ),
    Command(purge_robots, [_INPUT, *TABLE, _RESULT]),
    Command(expire_sessions, [*TABLE, _CUTOFF, _RESULT]),
    Command(export_sessions, [_INPUT, *COLLECTION, *SESSION_LIMITS]),
    Command(look_up_user, [*TABLE, *_USER_AND_DATES, _RESULT]),
    Command(
        load_click_lines, [_INPUT, _TABLE_NAME, _OUTPUT, QUARANTINE, _FORMAT, _RESULT]
    ),
    Command(compact_clicks, [_INPUT, _OUTPUT, QUARANTINE]),
    Command(dedup_people, [_INPUT, _OUTPUT]),
    Command(load_people, [_INPUT, _TABLE_NAME, _OUTPUT, QUARANTINE, _FORMAT]),
    Command(upsert_people, [_INPUT, _LOAD_ID, *TABLE, DIVISIONS, _FORMAT]),
    Command(export_restaurants, [_INPUT, *COLLECTION]),
    Command(append_restaurants, [_INPUT, *COLLECTION]),
    Command(validate_restaurants, [_INPUT, *COLLECTION, QUARANTINE, _RESULT]),
    Command(sync_restaurants, [_INPUT, *TABLE, DIVISIONS, _RESULT]),
    Command(query, [_QUERY_NAME, _INPUT, _RESULT]),
]
