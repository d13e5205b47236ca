"""Files of gzip members, written and read inside tasks, on any file system that PyArrow knows."""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager

from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1 << 16


class MemberWriter(AbstractContextManager):
    """Writes one file under a hidden name, and publishes it under the hash of its content.

    A retried or duplicated task therefore never changes the offsets that another has reported.
    """

    def __init__(self, folder: str, suffix: str):
        self._system, self._folder = FileSystem.from_uri(folder)
        self._system.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(self._draft, None, _CHUNK_BYTES)
        self._suffix = suffix
        self._hash = hashlib.sha256()
        self._size = 0

    def __exit__(self, error_type, *_) -> None:
        self._stream.close()
        if error_type is None:
            self._system.move(self._draft, f"{self._folder}/{self.name}")
        else:
            self._system.delete_file(self._draft)

    @property
    def name(self) -> str:
        """The file's name, once all members have been added."""
        return self._hash.hexdigest()[:24] + self._suffix

    def add(self, content: bytes) -> tuple[int, int]:
        """Compress and append one member; return its offset and length."""
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        offset = self._size
        self._stream.write(member)
        self._hash.update(member)
        self._size += len(member)
        return offset, len(member)


class MemberReader(AbstractContextManager):
    """Reads single members by range, and keeps the last file open."""

    def __init__(self, folder: str):
        self._system, self._folder = FileSystem.from_uri(folder)
        self._name = self._file = None

    def __exit__(self, *_) -> None:
        if self._file:
            self._file.close()

    def read(self, name: str, offset: int, length: int) -> bytes:
        """The content of the member at ``offset`` of the file ``name``."""
        if name != self._name:
            self.__exit__()
            self._name, self._file = name, self._system.open_input_file(
                f"{self._folder}/{name}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)


def scan_members(folder: str, name: str) -> Iterator[tuple[int, int, bytes]]:
    """The offset, length and content of each member of a file, with one in memory at a time."""
    system, path = FileSystem.from_uri(folder)
    inflater = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    offset = bytes_read = 0
    with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            bytes_read += len(chunk)
            while chunk:
                parts.append(inflater.decompress(chunk))
                chunk = inflater.unused_data
                if inflater.eof:
                    end = bytes_read - len(chunk)
                    yield offset, end - offset, b"".join(parts)
                    inflater, parts, offset = zlib.decompressobj(_GZIP_WBITS), [], end
    if parts:
        raise ValueError(f"{name} ends within a member")
