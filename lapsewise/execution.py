"""Helpers for concurrent Spark actions, performance tuning and bounded collects."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent actions concurrently to make use of otherwise idle cores.

    Actions inherit the caller's job group and scratch space. Results are returned in input order.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply performance settings, skipping any already set on the session."""
    keys_to_set = [key for key in settings if spark.conf.get(key, None) is None]
    for key in keys_to_set:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)


def repartition_for_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition small but compute-heavy rows so Spark does not coalesce them into one task."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows
