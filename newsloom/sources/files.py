"""Shared storage paths that can be used on both the driver and executors."""

from __future__ import annotations

import os
import re

from pyarrow import NativeFile, fs

_BUFFER_BYTES = 1 << 20
_URI = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<host>[^/]*))?(?P<path>/.*)?", re.DOTALL
)

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A file or directory, identified by a URI or a path on a mounted file system.

    ``str(location)`` is a fully qualified URI, so Spark and Arrow resolve it to the same path.
    Arrow connects lazily, so a location that is only passed to Spark may use any scheme.
    """

    def __init__(self, location: PathLike, filesystem: fs.FileSystem | None = None):
        if isinstance(location, Location):
            filesystem = location._connection
        parts = _URI.fullmatch(str(location)) or _URI.fullmatch(
            f"file:{os.path.abspath(str(location))}"
        )
        scheme = parts["scheme"]
        host = parts["host"] or ""
        path = (parts["path"] or "").rstrip("/")
        self.uri = f"{scheme}://{host}{path}"
        self.path = path
        self.name = path.rpartition("/")[2]
        self._key = (
            path if scheme in ("file", "hdfs", "viewfs") else host.split("@")[0] + path
        )
        self._server = scheme, host
        self._connection = filesystem

    @property
    def _filesystem(self) -> fs.FileSystem:
        self._connection = self._connection or _get_filesystem(*self._server)
        return self._connection

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        if not is_plain_name(name):
            raise ValueError(f"{name!r} cannot be the name of a file in {self}")
        return Location(f"{self.uri}/{name}", self._connection)

    @property
    def parent(self) -> Location:
        return Location(self.uri.rpartition("/")[0], self._connection)

    def exists(self) -> bool:
        return self._filesystem.get_file_info(self._key).type != fs.FileType.NotFound

    def is_folder(self) -> bool:
        return self._filesystem.get_file_info(self._key).type == fs.FileType.Directory

    def children(self) -> list[fs.FileInfo]:
        """List directory entries sorted by name, or an empty list if the directory is missing."""
        listing = self._filesystem.get_file_info(
            fs.FileSelector(self._key, allow_not_found=True)
        )
        return sorted(listing, key=lambda child: child.base_name)

    def names(self) -> list[str]:
        return [child.base_name for child in self.children()]

    def size(self) -> int:
        return self._filesystem.get_file_info(self._key).size or 0

    def total_size(self) -> int:
        """Return the total size in bytes of all files under this directory, recursively."""
        listing = self._filesystem.get_file_info(
            fs.FileSelector(self._key, recursive=True)
        )
        return sum(file.size for file in listing if file.is_file)

    def make_folder(self) -> Location:
        self._filesystem.create_dir(self._key)
        return self

    def open(self) -> NativeFile:
        return self._filesystem.open_input_stream(
            self._key, None, buffer_size=_BUFFER_BYTES
        )

    def read(self) -> bytes:
        with self._filesystem.open_input_stream(self._key, compression=None) as stream:
            return stream.read()

    def read_range(self, offset: int, length: int) -> bytes:
        with self._filesystem.open_input_file(self._key) as file:
            return file.read_at(length, offset)

    def write(self, content: bytes) -> None:
        with self._filesystem.open_output_stream(self._key, compression=None) as stream:
            stream.write(content)

    def write_atomically(self, content: bytes) -> None:
        """Write to a hidden temp file and rename it, so readers never see a partial write."""
        temp_file = self.parent / f".{os.urandom(8).hex()}.tmp"
        temp_file.write(content)
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        self._filesystem.move(self._key, target._key)


PathLike = str | os.PathLike | Location


def is_plain_name(name: str) -> bool:
    """Return whether ``name`` is a single path component that is safe from path traversal."""
    return name not in ("", ".", "..") and "/" not in name and "\0" not in name


def _get_filesystem(scheme: str, host: str) -> fs.FileSystem:
    if scheme == "file":
        return fs.LocalFileSystem()
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")[0]
