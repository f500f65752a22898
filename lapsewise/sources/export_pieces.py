"""Shared reader for all CSV exports. Splits files of any size into chunks at record boundaries.

A byte range may start inside a quoted field, which cannot be detected from the range alone. Each
range is therefore probed from all three possible parser states. A file's probe results, one small
row per range, are then combined in order to resolve the actual record boundaries, and the
resulting chunks are read in parallel. A small file is a single range.
"""

import re
import sys
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapsewise.execution import repartition_for_parallelism
from lapsewise.sources.raw_files import Extent, RawFileReader

UNCLOSED_QUOTE = "unclosed_quote"
OVERSIZED_RECORD = "oversized_record"

# Parser states: at the start of a field, in an unquoted field, or in a quoted field. A closing
# quote returns to the start state, so the second quote of an escaped pair ("") reopens the field.
_AT_START, _IN_FIELD, _IN_QUOTES = range(3)
_STATE_PREFIXES = {_AT_START: b",", _IN_FIELD: b",x", _IN_QUOTES: b',"'}

_RECORD_BODY = rb'(?:[^"\n]++|(?<=[,\n])(?:"[^"]*+")++(?!")|(?<![,\n])")*+'
_LINES = re.compile(
    rb"(%b\n)?+((?:%b\n)*+)%b" % (_RECORD_BODY, _RECORD_BODY, _RECORD_BODY)
)
_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")
_UTF8_CONTINUATION_BYTES = re.compile(rb"[\x80-\xbf]{0,3}")
_UTF8_TRAILING_SEQUENCE = re.compile(rb"(?:[\xc0-\xff][\x80-\xbf]{0,2})?\Z")

_FILE_FIELDS = {"file_id": pa.int64(), "file_name": pa.string()}
_EXTENT_TYPE = pa.struct(
    {"uri": pa.string(), "start": pa.int64(), "length": pa.int64()}
)
_PROBE_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        "origin": pa.string(),
        "order": pa.list_(pa.int64()),
        "extent": _EXTENT_TYPE,
        "first_bytes": pa.binary(),
        "utf8_edges": pa.binary(),
        "outcomes": pa.list_(pa.list_(pa.int32())),
    }
)
_FILE_METADATA_FIELDS = {
    **_FILE_FIELDS,
    "fault": pa.string(),
    "utf8": pa.bool_(),
    "header": pa.binary(),
}
_PLAN_SCHEMA = pa.schema(
    {**_FILE_METADATA_FIELDS, "piece_no": pa.int64(), "extents": pa.list_(_EXTENT_TYPE)}
)
_CHUNK_SCHEMA = pa.schema({**_FILE_METADATA_FIELDS, "content": pa.binary()})

_BATCH_ROWS = 1000
_BATCH_BYTES = 1 << 22

_PartitionMapper = Callable[[Iterable[dict], RawFileReader], Iterator[dict]]


def read_chunks(
    extents_df: DataFrame, range_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Read exports as chunks of complete records, one row per chunk.

    The columns are ``file_id``, ``file_name``, ``fault``, ``utf8``, ``header`` and ``content``.
    ``content`` holds about ``range_bytes`` bytes. ``header`` is null for the chunk that starts
    with the header row. ``utf8`` indicates whether the entire file is valid UTF-8; the byte order
    mark (BOM) is stripped only in that case. A file with an unclosed quote or a record longer than
    ``max_record_bytes`` yields a single empty chunk with the error code in ``fault``.
    """
    last_offset = F.greatest(F.col("length") - 1, F.lit(0))
    ranges_df = extents_df.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), last_offset, F.lit(range_bytes)))
    )
    ranges_df = ranges_df.withColumns(
        {
            "start": F.col("start") + F.col("skip"),
            "length": F.least(F.col("length") - F.col("skip"), F.lit(range_bytes)),
        }
    )
    probes_df = _map_partitions(
        repartition_for_parallelism(ranges_df, "file_id", "place", "skip"),
        _probe_ranges,
        _PROBE_SCHEMA,
    )
    sorted_df = probes_df.repartition("file_id").sortWithinPartitions(
        "file_id", "origin", "order"
    )
    plan_chunks = partial(
        _plan_file_chunks, piece_bytes=range_bytes, max_record_bytes=max_record_bytes
    )
    plans_df = repartition_for_parallelism(
        _map_partitions(sorted_df, plan_chunks, _PLAN_SCHEMA), "file_id", "piece_no"
    )
    return _map_partitions(plans_df, _fetch_chunks, _CHUNK_SCHEMA)


def _probe_ranges(ranges: Iterable[dict], files: RawFileReader) -> Iterator[dict]:
    """Scan each range from every parser state (outcomes 0-2). Outcomes 3-5 skip 1-3 BOM bytes."""
    for row in ranges:
        extent = Extent(row["uri"], row["start"], row["length"])
        data = files.read([extent])
        outcomes = [
            _scan_record_boundaries(data, 0, state) for state in _STATE_PREFIXES
        ]
        if data[:1] in BOM_UTF8:
            outcomes += [
                _scan_record_boundaries(data, skip_bytes, _AT_START)
                for skip_bytes in (1, 2, 3)
            ]
        yield {
            **row,
            "origin": row["place"]["origin"],
            "order": [*row["place"]["block"], row["skip"]],
            "extent": extent,
            "first_bytes": data[:3],
            "utf8_edges": _utf8_edges(data),
            "outcomes": outcomes,
        }


def _scan_record_boundaries(
    data: bytes, skip_bytes: int, state: int
) -> tuple[int, int, int]:
    """Return the first and last record end offsets (0 if none) and the final parser state."""
    text = _STATE_PREFIXES[state] + data[skip_bytes:]
    match = _LINES.match(text)
    offset = skip_bytes - len(_STATE_PREFIXES[state])
    if match.end() < len(text):
        state = _IN_QUOTES
    else:
        tail_with_quote = b"," + text[match.end(2) :] + b'"'
        state = _IN_FIELD if _LINES.fullmatch(tail_with_quote) else _AT_START
    return (
        (match.end(1) + offset, match.end(2) + offset, state)
        if match[1]
        else (0, 0, state)
    )


def _utf8_edges(data: bytes) -> bytes:
    """Reduce ``data`` to a few bytes that preserve its UTF-8 validity in any concatenation."""
    start = _UTF8_CONTINUATION_BYTES.match(data).end()
    end = _UTF8_TRAILING_SEQUENCE.search(data, max(start, len(data) - 3)).start()
    placeholder = data[start:end] and (b"." if _is_utf8(data[start:end]) else b"\xff")
    return data[:start] + placeholder + data[end:]


def _is_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True


def _plan_file_chunks(
    probes: Iterable[dict],
    files: RawFileReader,
    piece_bytes: int,
    max_record_bytes: int,
) -> Iterator[dict]:
    for _, file_probes in groupby(
        probes, lambda probe: (probe["file_id"], probe["origin"])
    ):
        file_probes = list(file_probes)
        is_utf8 = _is_utf8(b"".join(probe["utf8_edges"] for probe in file_probes))
        has_bom = is_utf8 and b"".join(
            probe["first_bytes"] for probe in file_probes
        ).startswith(BOM_UTF8)
        error_code, chunks = _split_at_record_boundaries(
            file_probes, len(BOM_UTF8) * has_bom, piece_bytes, max_record_bytes
        )
        metadata = {name: file_probes[0][name] for name in _FILE_FIELDS} | {
            "fault": error_code,
            "utf8": is_utf8,
        }
        header = None
        for chunk_no, extents in enumerate(chunks, 1):
            plan = {
                **metadata,
                "header": header,
                "piece_no": chunk_no,
                "extents": extents,
            }
            # Chunks before the header contain only empty lines.
            if chunk_no == len(chunks) or (
                header := header or _first_record(files.read(extents))
            ):
                yield plan


def _split_at_record_boundaries(
    probes: list[dict], skip_bytes: int, piece_bytes: int, max_record_bytes: int
) -> tuple[str | None, list[list[Extent]]]:
    """Track parser state across a file's ranges, ending each full chunk at a record boundary."""
    chunks, state = [[]], _AT_START
    chunk_size = record_size = largest_record_size = 0
    for probe in probes:
        uri, start, length = probe["extent"].values()
        first_end, last_end, state = probe["outcomes"][
            _IN_QUOTES + skip_bytes if skip_bytes else state
        ]
        offset = min(skip_bytes, length)
        skip_bytes = skip_bytes - offset
        chunk_size = chunk_size + length
        largest_record_size = max(
            largest_record_size, record_size + (first_end or length) - offset
        )
        record_size = length - last_end if last_end else record_size + length - offset
        if last_end and chunk_size >= piece_bytes:
            chunks[-1].append(Extent(uri, start + offset, last_end - offset))
            chunks.append([])
            offset, chunk_size = last_end, record_size
        chunks[-1].append(Extent(uri, start + offset, length - offset))
    if state == _IN_QUOTES:
        return UNCLOSED_QUOTE, [[]]
    return (
        (OVERSIZED_RECORD, [[]])
        if largest_record_size > max_record_bytes
        else (None, chunks)
    )


def _first_record(data: bytes) -> bytes | None:
    line = _LINES.match(b"," + data[_EMPTY_LINES.match(data).end() :])[1]
    return line and line[1:]


def _fetch_chunks(plans: Iterable[dict], files: RawFileReader) -> Iterator[dict]:
    for plan in plans:
        yield {
            **plan,
            "content": files.read(Extent(**extent) for extent in plan["extents"]),
        }


def _map_partitions(
    df: DataFrame, mapper: _PartitionMapper, schema: pa.Schema
) -> DataFrame:
    """Apply ``mapper`` to each partition and emit its output in size-bounded Arrow batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in mapper(
            (row for batch in batches for row in batch.to_pylist()), RawFileReader()
        ):
            buffer.append(row)
            buffered_bytes += len(row.get("content", b""))
            if len(buffer) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(process_partition, from_arrow_schema(schema))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
