"""Tests that purge and expiry fully delete data, even after an interrupted purge, expiry or merge."""

from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest

from clickmill.jobs import session_tables
from clickmill.sources import filesystem
from tests.samples import at, count_rows, create_clicks_df, make_df

SECONDS_PER_DAY = 86_400


@pytest.fixture
def table(spark, tmp_path, table_name):
    return session_tables.get_or_create_session_table(
        spark, table_name, f"{tmp_path}/table", "month", 2
    )


@contextmanager
def stopped_at(marker: str):
    """Interrupt the job just before it writes a marker file whose path contains `marker`."""
    original_write_text = filesystem.write_text

    def write_or_interrupt(spark, path, text=""):
        if marker in path:
            raise InterruptedError
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", write_or_interrupt)
        yield


def read_distinct_values_from_files(root_dir, column: str) -> set:
    arrow_tables = [pq.ParquetFile(file).read() for file in root_dir.rglob("*.parquet")]
    return {
        value
        for arrow_table in arrow_tables
        for value in arrow_table.to_pydict().get(column, [])
    }


def test_purge_after_interruptions_removes_users_from_all_files(spark, tmp_path, table):
    def purge(*user_ids):
        session_tables.purge_users(
            table, make_df(spark, zip(user_ids), "user_id STRING")
        )

    def merge(day):
        clicks_df = create_clicks_df(
            spark, [(user, at(day * SECONDS_PER_DAY)) for user in "abcde"]
        )
        session_tables.merge_load(clicks_df, f"day-{day}", table)

    with stopped_at("/applied/"):
        merge(0)
    with stopped_at("/applied/change=purge"):
        purge("a")
    session_tables.expire_clicks(table, date(2024, 2, 1))
    with stopped_at("/_plan"):
        merge(2)
    purge("a", "b", "c", "d")
    assert read_distinct_values_from_files(tmp_path, "user_id") == {"e"}


def test_expiry_preserves_session_state_and_monthly_totals(spark, tmp_path, table):
    initial_clicks = [
        ("gone", at(0)),
        ("gone", at(7000)),
        ("stays", at(0)),
        ("stays", at(SECONDS_PER_DAY)),
    ]
    session_tables.store_sessions(create_clicks_df(spark, initial_clicks), table)
    with stopped_at("/table/_journal/pending/_plan"):
        session_tables.expire_clicks(table, date(2024, 2, 1))
    for _ in range(2):
        session_tables.expire_clicks(table, date(2024, 2, 1))
    session_tables.merge_load(
        create_clicks_df(spark, [("gone", at(7600))]), "next", table
    )

    assert len(read_distinct_values_from_files(tmp_path, "click_timestamp")) == 2
    assert count_rows(session_tables.monthly_totals(table)).keys() == {
        ("gone", date(2024, 1, 1), 2, 0, 2, 0, 2),
        ("gone", date(2024, 2, 1), 0, 1, 0, 10, 2),
        ("stays", date(2024, 1, 1), 1, 0, 1, 0, 1),
        ("stays", date(2024, 2, 1), 0, 1, 1, 0, 2),
    }
    with pytest.raises(ValueError, match="expired"):
        session_tables.merge_load(
            create_clicks_df(spark, [("gone", at(5))]), "late", table
        )
