"""Byte-exact file access on executors.

Spark's built-in readers are unsuitable: the binary reader only loads whole files, and the text
reader strips the byte order mark, infers compression from the file name and hides a missing
trailing newline.
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote, urlsplit

from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle


class Extent(NamedTuple):
    """A contiguous byte range within a file."""

    uri: str
    start: int
    length: int


class RawFileReader:
    """Read and list files by URI, caching one connection per file system."""

    def __init__(self) -> None:
        self._connections: dict[str, tuple[FileSystem, str]] = {}

    def locate(self, uri: str) -> tuple[FileSystem, str]:
        """Resolve a URI to its file system and path."""
        parsed_uri = urlsplit(uri)
        root_uri = f"{parsed_uri.scheme.replace('s3a', 's3')}://{parsed_uri.netloc}/"
        if root_uri not in self._connections:
            self._connections[root_uri] = FileSystem.from_uri(root_uri)
        filesystem, base_path = self._connections[root_uri]
        return filesystem, base_path.rstrip("/") + unquote(parsed_uri.path)

    def read(self, extents: Iterable[Extent]) -> bytes:
        """Read the extents in order and concatenate their bytes."""
        parts = []
        for uri, start, length in extents:
            if length:
                filesystem, path = self.locate(uri)
                with filesystem.open_input_file(path) as file:
                    parts.append(file.read_at(length, start))
        return b"".join(parts)

    def entries(self, uri: str) -> Iterator[tuple[str, str, int | None]]:
        """Yield (URI, name, size) for a file or each directory entry. Directory sizes are None."""
        filesystem, path = self.locate(uri)
        if (file_info := filesystem.get_file_info(path)).is_file:
            yield uri, file_info.base_name, file_info.size
            return
        for entry in filesystem.get_file_info(FileSelector(path)):
            yield f"{uri.rstrip('/')}/{quote(entry.base_name)}", entry.base_name, entry.size


cloudpickle.register_pickle_by_value(sys.modules[__name__])
