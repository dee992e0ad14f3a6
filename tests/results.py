"""Run small queries concurrently, since a single query leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cyclespark.plans import (
    events_sql,
    exploration_sql,
    features_sql,
    loading_sql,
    status_sql,
    streams_sql,
)
from cyclespark.plans.catalog import QUERIES
from cyclespark.sources.folders import materialize

# Reference SQL by query name, for the queries that define it.
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (
        status_sql,
        events_sql,
        exploration_sql,
        features_sql,
        loading_sql,
        streams_sql,
    )
    if hasattr(module, name.upper())
}


@contextmanager
def computed_ahead(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> Iterator[Callable[[str], DataFrame]]:
    """Run queries in the background and yield a function that returns a result by query name."""

    def run_query(name: str) -> DataFrame:
        return materialize(QUERIES[name](spark, data_dir), "result")

    def get_result(name: str) -> DataFrame:
        return run_query(name) if futures[name].cancel() else futures[name].result()

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {name: pool.submit(run_query, name) for name in names}
    try:
        yield get_result
    finally:
        pool.shutdown(cancel_futures=True)
