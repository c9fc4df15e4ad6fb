"""Archive file I/O for Python workers: multi-member gzip files with byte-range reads."""

from __future__ import annotations

import posixpath
import zlib
from typing import NamedTuple
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_OPEN_FILES = 16


class ByteRange(NamedTuple):
    """Location of a gzip member. `file` is relative to the archive root, so archives can be moved."""

    file: str
    offset: int
    length: int


class ArchiveStore:
    """File access for an archive folder. Use as a context manager to close cached read handles."""

    def __init__(self, folder: str) -> None:
        uri = urlsplit(folder)
        if uri.scheme in ("", "file"):
            self._files = fs.LocalFileSystem()
            self._root = uri.path
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                folder.replace("s3a://", "s3://", 1)
            )
        self._open: dict[str, pa.NativeFile] = {}

    def __enter__(self) -> ArchiveStore:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for handle in self._open.values():
            handle.close()

    def create(self, name: str) -> pa.NativeFile:
        path = posixpath.join(self._root, name)
        self._files.create_dir(posixpath.dirname(path))
        return self._files.open_output_stream(path, compression=None, buffer_size=2**20)

    def whole(self, name: str) -> bytes:
        handle = self._opened(name)
        return handle.read_at(handle.size(), 0)

    def member(self, span: ByteRange) -> bytes:
        """Read and decompress one gzip member. Corrupt data fails checksum validation."""
        return zlib.decompress(
            self._opened(span.file).read_at(span.length, span.offset), _GZIP_WBITS
        )

    def _opened(self, name: str) -> pa.NativeFile:
        if name not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            self._open[name] = self._files.open_input_file(
                posixpath.join(self._root, name)
            )
        return self._open[name]


class GzipMemberWriter:
    """Context manager that writes gzip members to a new file. `{}` in the name template is replaced
    with a random UUID, so a retried task never writes to another attempt's file.
    """

    def __init__(self, store: ArchiveStore, name_template: str, level: int) -> None:
        self.name = name_template.format(uuid4().hex)
        self.size = 0
        self._level = level
        self._sink = store.create(self.name)

    def __enter__(self) -> GzipMemberWriter:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._sink.close()

    def append(self, content: bytes) -> ByteRange:
        member = zlib.compress(content, self._level, _GZIP_WBITS)
        self._sink.write(member)
        self.size += len(member)
        return ByteRange(self.name, self.size - len(member), len(member))
