"""File operations that Spark's readers and writers lack: list, seek, rename, write a named file.

They work on both the driver and executors. A location is a Spark-compatible URI; `qualify_location`
converts a bare path to one, so Spark and these functions resolve it the same way.
"""

import io
import json
import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.draft")
_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BUFFER_BYTES = 64 << 10
_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
    }
)


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the location as a URI, resolving bare paths against the default file system."""
    if _URI_PATTERN.fullmatch(location):
        return location.rstrip("/")
    default_fs = _get_default_file_system(spark)
    if default_fs.startswith("file:"):
        return f"file://{os.path.abspath(location)}"
    if not location.startswith("/"):
        raise ValueError(f"Give {location!r} as an absolute path or a URI")
    return default_fs.rstrip("/") + location.rstrip("/")


@lru_cache(maxsize=8)
def _get_default_file_system(spark: SparkSession) -> str:
    # Unlike `spark.conf`, SET also returns values from Hadoop's configuration files.
    return spark.sql("SET fs.defaultFS").first().value


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and the path within it."""
    uri_match = _URI_PATTERN.fullmatch(location)
    if uri_match is None:
        raise ValueError(f"{location!r} is not a qualified location")
    scheme, authority, path = uri_match.groups(default="")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    file_system, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


class Folder:
    """A folder on a shared file system, with files accessed by relative name."""

    def __init__(self, location: str):
        self.location = location
        self._system, self._path = resolve_location(location)

    def child(self, name: str) -> str:
        """Return the location of a file or subfolder in this folder."""
        return f"{self.location}/{name}"

    def listing(self, recursive: bool = False) -> pa.Table:
        """List completed files' relative names, mtimes and sizes; empty for a missing folder."""
        selector = fs.FileSelector(
            self._path, allow_not_found=True, recursive=recursive
        )
        entries = self._system.get_file_info(selector)
        files = [
            info
            for info in entries
            if info.is_file and not _TEMP_FILE_PATTERN.fullmatch(info.base_name)
        ]
        names = [info.path.removeprefix(f"{self._path}/") for info in files]
        mtimes = [info.mtime_ns // 1000 for info in files]
        return pa.table(
            [names, mtimes, [info.size for info in files]], schema=_LISTING_SCHEMA
        )

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, excluding temporary files."""
        entries = self._system.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        )
        return sorted(
            info.base_name
            for info in entries
            if not _TEMP_FILE_PATTERN.fullmatch(info.base_name)
        )

    def subfolders(self) -> list[str]:
        """Return the sorted subfolder names."""
        entries = self._system.get_file_info(
            fs.FileSelector(self._path, allow_not_found=True)
        )
        return sorted(info.base_name for info in entries if not info.is_file)

    def ensure_exists(self) -> None:
        self._system.create_dir(self._path)

    def exists(self, name: str) -> bool:
        return self._info(name).type != fs.FileType.NotFound

    def is_file(self, name: str) -> bool:
        return self._info(name).is_file

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        info = self._info(name)
        if info.is_file:
            return info.size
        return sum(
            Folder(self.child(name)).listing(recursive=True)["size_bytes"].to_pylist()
        )

    def open(self, name: str) -> BinaryIO:
        """Open a file for random-access reading."""
        file = self._system.open_input_file(f"{self._path}/{name}")
        return io.BufferedReader(file, _BUFFER_BYTES)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically by renaming a temporary file on completion.

        Each attempt has its own temporary file, so retried or speculative tasks never mix output.
        """
        path = f"{self._path}/{name}"
        temp_path = f"{self._path}/.{uuid.uuid4().hex}.draft"
        self._system.create_dir(posixpath.dirname(path))
        with self._system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            yield stream
        self._system.move(temp_path, path)

    def move(self, name: str, target: "Folder", new_name: str) -> None:
        """Move a file to another folder on the same file system."""
        target.ensure_exists()
        self._system.move(f"{self._path}/{name}", f"{target._path}/{new_name}")

    def read_json(self, name: str) -> Any:
        with self.open(name) as file:
            return json.loads(file.read())

    def write_json(self, name: str, value: Any) -> None:
        with self.create(name) as file:
            file.write(json.dumps(value, indent=2).encode())

    def _info(self, name: str) -> fs.FileInfo:
        return self._system.get_file_info(f"{self._path}/{name}")


def resolve_folder(spark: SparkSession, location: str) -> Folder:
    """Return the `Folder` for a location, resolved the same way Spark would."""
    return Folder(qualify_location(spark, location))
