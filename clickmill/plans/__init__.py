"""Named queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Each query that can be expressed in SQL has a matching ``*_SQL`` constant: reference SQL in DuckDB's
dialect, over views named after the tables, that the tests compare it against. Queries that run a
job write its outputs to scratch space; the job itself takes its destinations as arguments.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by function name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        queries.update(inspect.getmembers(module, _is_query))
    return queries


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters) == ["spark", "data_dir"]
