"""Tests for named queries on sample and empty tables."""

import pytest

from clickmill.plans import named_queries, get_query_sql
from clickmill.sources.datasets import SCHEMAS
from tests.comparison import assert_matches_sql
from tests.samples import make_df

QUERIES = named_queries()

# On empty input, these queries return one zero-filled row per parameter value or date.
EMPTY_INPUT_ROW_COUNTS = {
    "session_limit_sweep": 9,
    "daily_sessions_forecast": 14,
    "session_funnel": 3,
    "lateness_coverage": 6,
}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        make_df(spark, [], name).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_query_sql(query)]
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_tables, name):
    assert len(
        QUERIES[name](spark, empty_tables).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
