"""Locate the byte ranges of CSV exports from a directory, stream or table.

Every source returns rows of ``file_id``, ``file_name`` and an extent (``uri``, ``start``,
``length``). Concatenating an export's extents in ``place`` order reconstructs its content.

A file named ``file-id-<number>.csv`` uses that number as its ID. Any other file is identified by a
hash of its full path, since the same file name may appear in several subdirectories.
"""

import re
import uuid
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from lapsewise.execution import repartition_for_parallelism
from lapsewise.sources.filesystem import SharedPath
from lapsewise.sources.raw_files import RawFileReader
from lapsewise.sources.scratch import scratch_path

_FILE_ID_PATTERN = r"\Afile-id-(0|-?[1-9][0-9]*)\.csv\z"
# Skip marker files, checksums and incomplete uploads. Hidden .csv files still count as exports.
_IGNORED_FILE_PATTERN = r"(?is)\A[._](?!.*\.csv\z)|\._COPYING_\z"
_GLOB_SUFFIX_PATTERN = re.compile(r"[^/]*[*?[].*|\Z")
_LISTING_SCHEMA = pa.schema(
    {"uri": pa.string(), "length": pa.int64(), "depth": pa.int32()}
)
_LISTING_BATCH_ROWS = 10_000


def list_export_files(spark: SparkSession, path: str) -> DataFrame:
    """List exports at or under a path, which may contain glob wildcards (``*``, ``?``, ``[]``).

    Empty, hidden and nested files are included. Executors list subdirectories in parallel.
    """
    glob_match = _GLOB_SUFFIX_PATTERN.search(path)
    base_path = SharedPath(spark, path[: glob_match.start()] or ".")
    if not base_path.exists():
        raise FileNotFoundError(f"There are no exports at {path}")
    patterns = [pattern for pattern in glob_match[0].split("/") if pattern]
    listing_df = spark.range(0, 1, numPartitions=1).select(
        F.lit(base_path.uri()).alias("uri"),
        F.lit(None).cast("bigint").alias("length"),
        F.lit(0).alias("depth"),
    )
    listing_df = repartition_for_parallelism(
        _expand_directories(listing_df, patterns, max_depth=1), "uri"
    )
    return _to_export_files(_expand_directories(listing_df, patterns))


def stream_export_files(reader: DataStreamReader, input_dir: str) -> DataFrame:
    """Stream metadata for exports arriving under the directory, without opening the files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = reader.load(input_dir, "binaryFile", schema, recursiveFileLookup=True)
    return _to_export_files(
        files.select(F.col("_metadata.file_path").alias("uri"), "length")
    )


def list_unstreamed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the exports that Spark's file stream source skips: empty files and hidden paths."""
    relative_path = F.substr("uri", F.lit(len(SharedPath(spark, input_dir).uri())))
    is_skipped = (F.col("length") == 0) | relative_path.rlike("/[._]")
    return list_export_files(spark, input_dir).where(is_skipped)


def spool_exports(df: DataFrame) -> DataFrame:
    """Copy the ``content`` of archived exports to scratch files to allow byte-range reads.

    Each row is a complete export, or a single block if it has ``block_no`` and ``block_id``.
    """
    spool_dir = SharedPath(df.sparkSession, scratch_path(df.sparkSession, "spool"))
    spool_dir.make_folder()
    spool_uri = spool_dir.uri()

    def spool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = RawFileReader()
        for batch in batches:
            uri = f"{spool_uri}/{uuid.uuid4().hex}"
            filesystem, path = files.locate(uri)
            with filesystem.open_output_stream(path, buffer_size=1 << 20) as stream:
                for content in batch["content"]:
                    stream.write(content.as_buffer())
            lengths = pc.binary_length(batch["content"]).to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("file_id", "file_name", "place")},
                    "uri": pa.repeat(uri, len(batch)),
                    "start": lengths.cumsum() - lengths,
                    "length": lengths,
                }
            )

    if "file_name" not in df.columns:
        df = df.withColumn("file_name", F.format_string("file-id-%d.csv", "file_id"))
    position = _source_position(
        F.lit(""), *(name for name in ("block_no", "block_id") if name in df.columns)
    )
    return df.select("file_id", "file_name", position, "content").mapInArrow(
        spool_partition,
        "file_id bigint, file_name string, place struct<origin: string, block: array<bigint>>, "
        "uri string, start bigint, length bigint",
    )


def write_export_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content``, byte for byte, as ``file-id-<number>.csv``.

    Tasks write to a hidden temporary file and rename it, so retries leave no partial exports.
    """
    output_dir = SharedPath(files.sparkSession, folder)
    output_dir.make_folder()
    uri = output_dir.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = RawFileReader().locate(uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/file-id-{file_id}.csv")
            yield batch.select(["file_id"])

    written_df = files.select("file_id", "content").mapInArrow(
        write_partition, "file_id bigint"
    )
    written_df.write.format("noop").mode("append").save()


def _expand_directories(
    listing_df: DataFrame, patterns: list[str], max_depth: int | None = None
) -> DataFrame:
    """Recursively expand directories. Entry names at depth n must match the n-th pattern."""

    def walk(
        files: RawFileReader, uri: str, length: int | None, depth: int
    ) -> Iterator[dict]:
        if length is None and depth != max_depth:
            for child_uri, name, size in files.entries(uri):
                if depth >= len(patterns) or fnmatchcase(name, patterns[depth]):
                    yield from walk(files, child_uri, size, depth + 1)
        elif length is None or depth >= len(patterns):
            yield {"uri": uri, "length": length, "depth": depth}

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = RawFileReader()
        rows = (row for batch in batches for row in batch.to_pylist())
        entries = (entry for row in rows for entry in walk(files, **row))
        while batch_entries := list(islice(entries, _LISTING_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(batch_entries, _LISTING_SCHEMA)

    return listing_df.mapInArrow(expand_partition, from_arrow_schema(_LISTING_SCHEMA))


def _to_export_files(files: DataFrame) -> DataFrame:
    encoded_path = F.regexp_replace("uri", r"\A[^:]*:/+", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    file_name = F.substring_index(path, "/", -1)
    parsed_id = F.regexp_extract(file_name, _FILE_ID_PATTERN, 1).try_cast("bigint")
    return files.where(~file_name.rlike(_IGNORED_FILE_PATTERN)).select(
        F.coalesce(parsed_id, F.xxhash64(path)).alias("file_id"),
        file_name.alias("file_name"),
        _source_position(path),
        "uri",
        F.lit(0).cast("bigint").alias("start"),
        "length",
    )


def _source_position(origin: Column, *block_columns: str) -> Column:
    """Build the ``place`` sort key. ``origin`` distinguishes files that resolve to the same ID."""
    block_key = F.array(*block_columns).cast("array<bigint>")
    return F.struct(origin.alias("origin"), block_key.alias("block")).alias("place")
