"""Parquet tables with exactly-once batch commits.

Each batch writes only its deltas to new directories (parts), then publishes a small manifest that
lists them. Parts are unreferenced until then, so a crash never leaves a batch partially applied.
A table's parts are merged on read and periodically compacted. Apart from compaction, the cost of
a batch scales with its own size, not with the size or age of the state.

A store deletes parts it wrote itself one compaction after they are superseded. Any other part not
referenced by the latest manifest is safe to delete. Only one writer at a time is supported.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewise.execution import run_concurrently
from lapsewise.sources.filesystem import SharedPath
from lapsewise.sources.tables import save_table
from lapsewise.sources.versions import CommitLog

MAX_PARTS = 16

Merge = Callable[[DataFrame], DataFrame]
"""Merges the deltas of several batches into the result of processing them as a single batch."""


@dataclass
class _Manifest:
    """Commit metadata. ``newest_batches`` are this version's; earlier batches have marker files."""

    settings: dict[str, int]
    version: int = 0
    batch_count: int = 0
    newest_batches: list[str] = field(default_factory=list)
    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    latest_time: str | None = None


class StateStore:
    """Tables in one directory, committed atomically. Those with no merge function are append-only.

    ``settings`` are the config values the stored rows depend on. They cannot be changed later.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        merge_fns: Mapping[str, Merge],
        settings: Mapping[str, int] | None = None,
        max_parts: int = MAX_PARTS,
    ) -> None:
        self._spark = spark
        self._folder = state_dir
        self._merges = merge_fns
        self._settings = dict(settings or {})
        self._max_parts = max_parts
        self._manifests = CommitLog(spark, f"{state_dir}/manifests")
        self._own_parts: set[str] = set()
        self._staged: dict[DataFrame, str] = {}

    def batch_count(self) -> int:
        """Return the number of committed batches."""
        return self._latest_manifest().batch_count

    def latest_time(self) -> str | None:
        """Return the latest event time in the tables, if the last commit recorded one."""
        return self._latest_manifest().latest_time

    def has_applied(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        newest_batches = self._latest_manifest().newest_batches
        return batch_id in newest_batches or self._receipt(batch_id).exists()

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Write a table's delta ahead of the next commit so other deltas can be derived from it.

        Returns the staged DataFrame. Passing it to ``commit`` publishes it without rewriting it.
        """
        part = self._new_part(table, self._latest_manifest().version + 1)
        staged_df = save_table(df, f"{self._folder}/{part}")
        self._staged[staged_df] = part
        return staged_df

    def commit(
        self, *batch_ids: str, latest_time: str | None = None, **deltas: DataFrame
    ) -> bool:
        """Atomically append the deltas of one or more batches to the named tables.

        Each delta must already be in merged form. Does nothing and returns False if any of the
        batches was already applied. ``latest_time`` is published atomically with the data.
        """
        if any(map(self.has_applied, batch_ids)):
            return False
        manifest = self._latest_manifest()
        manifest.latest_time = latest_time
        self._publish(manifest, deltas, list(batch_ids))
        self._staged.clear()
        if any(len(parts) > self._max_parts for parts in manifest.parts.values()):
            self.compact()
        return True

    def read(self, table: str) -> DataFrame:
        """Read the table as of the latest committed batch."""
        manifest = self._latest_manifest()
        df = self._stored(manifest, table)
        needs_merge = table in self._merges and len(manifest.parts[table]) > 1
        return self._merges[table](df) if needs_merge else df

    def read_unmerged(self, table: str) -> DataFrame:
        """Read the table's parts without merging, for callers that filter or aggregate first."""
        return self._stored(self._latest_manifest(), table)

    def compact(self) -> None:
        """Rewrite mergeable tables in merged form and compact small parts of append-only tables."""
        manifest, compacted = self._latest_manifest(), {}
        for part in self._own_parts.difference(
            self._staged.values(), *manifest.parts.values()
        ):
            self._path(part).remove()
            self._own_parts.remove(part)
        for table, parts in manifest.parts.items():
            if len(parts) > (1 if table in self._merges else self._max_parts):
                num_retained = (
                    0 if table in self._merges else self._large_old_parts(parts)
                )
                df = self._stored(manifest, table, num_retained)
                compacted[table] = (
                    self._merges[table](df) if table in self._merges else df
                )
                del parts[num_retained:]
        if compacted:
            self._publish(manifest, compacted, [])

    def _large_old_parts(self, parts: list[str]) -> int:
        """Count leading parts not worth rewriting: each is larger than all newer parts combined."""
        sizes = [self._path(part).size() for part in parts]
        count = 0
        while count < len(parts) - 2 and sizes[count] > sum(sizes[count + 1 :]):
            count += 1
        return count

    def _stored(
        self, manifest: _Manifest, table: str, first_part: int = 0
    ) -> DataFrame:
        if table not in manifest.parts:
            raise LookupError(
                f"No batch has written {table!r} under {self._folder} yet"
            )
        paths = (
            f"{self._folder}/{part}" for part in manifest.parts[table][first_part:]
        )
        return self._spark.read.schema(
            StructType.fromJson(manifest.schemas[table])
        ).parquet(*paths)

    def _publish(
        self,
        manifest: _Manifest,
        additions: Mapping[str, DataFrame],
        batch_ids: list[str],
    ) -> None:
        for previous_batch_id in manifest.newest_batches:
            if not (marker := self._receipt(previous_batch_id)).exists():
                marker.publish_text(previous_batch_id)
        manifest.version += 1
        manifest.batch_count += len(batch_ids)
        manifest.newest_batches = batch_ids
        write_tasks = []
        for table, df in additions.items():
            if not (part := self._staged.get(df)):
                part = self._new_part(table, manifest.version)
                write_tasks.append(partial(df.write.parquet, f"{self._folder}/{part}"))
            manifest.parts.setdefault(table, []).append(part)
            manifest.schemas[table] = df.schema.jsonValue()
        run_concurrently(self._spark, write_tasks)
        self._manifests.entry(manifest.version).publish_text(
            json.dumps(asdict(manifest))
        )

    def _new_part(self, table: str, version: int) -> str:
        part = f"{table}/{version:010d}-{uuid.uuid4().hex}"
        self._own_parts.add(part)
        return part

    def _latest_manifest(self) -> _Manifest:
        if not (version := self._manifests.last()):
            return _Manifest(self._settings)
        manifest = _Manifest(**json.loads(self._manifests.entry(version).read_text()))
        if manifest.settings != self._settings:
            raise ValueError(
                f"The state under {self._folder} was built with {manifest.settings}"
            )
        return manifest

    def _receipt(self, batch_id: str) -> SharedPath:
        return self._path(f"receipts/{hashlib.sha256(batch_id.encode()).hexdigest()}")

    def _path(self, relative_path: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._folder}/{relative_path}")
