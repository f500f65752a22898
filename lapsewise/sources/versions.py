"""Atomic replacement of published data: write a new version, then publish a pointer to it."""

import uuid
from bisect import bisect
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lapsewise.sources.filesystem import SharedPath

RETAINED_VERSIONS = 3


class CommitLog:
    """A log of small files numbered consecutively from 1. The highest is the current commit."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._spark = spark
        self._folder = log_dir
        self._last_seen = 0

    def entry(self, version: int) -> SharedPath:
        """Return the path of the log entry for a version."""
        return SharedPath(self._spark, f"{self._folder}/{version:010d}")

    def last(self) -> int:
        """Return the latest version, or 0. Uses exponential search to avoid a directory listing."""
        step = 1
        while self.entry(self._last_seen + step).exists():
            self._last_seen += step
            step *= 2
        candidates = range(self._last_seen + 1, self._last_seen + step)
        self._last_seen += bisect(
            candidates, False, key=lambda v: not self.entry(v).exists()
        )
        return self._last_seen


class VersionedDirectory:
    """A directory whose readers always see a complete version. Supports one writer at a time.

    The last ``RETAINED_VERSIONS`` versions written by this instance are kept for active readers.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._pointers = CommitLog(spark, f"{base_dir}/pointers")
        self._written: list[SharedPath] = []

    def current(self) -> str:
        """Return the directory of the latest version."""
        if not (latest_version := self._pointers.last()):
            raise LookupError(f"Nothing has been published under {self._folder} yet")
        return f"{self._folder}/{self._pointers.entry(latest_version).read_text()}"

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield a new output directory and make it the current version if the block succeeds."""
        version = self._pointers.last() + 1
        relative_path = f"versions/{version:010d}-{uuid.uuid4().hex}"
        yield f"{self._folder}/{relative_path}"
        self._pointers.entry(version).publish_text(relative_path)
        self._written.append(SharedPath(self._spark, f"{self._folder}/{relative_path}"))
        if len(self._written) > RETAINED_VERSIONS:
            self._written.pop(0).remove()

    def write_table(self, df: DataFrame) -> None:
        """Publish a new version consisting of a single Parquet table."""
        with self.next_version() as version_dir:
            df.write.parquet(version_dir)

    def read_table(self) -> DataFrame:
        """Read the latest table published by ``write_table``."""
        return self._spark.read.parquet(self.current())
