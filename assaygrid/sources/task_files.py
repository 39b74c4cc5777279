"""Shared storage as tasks see it: listing folders, and streaming binary files.

Paths are fully qualified Hadoop paths on a file system that Arrow supports too: a mounted folder,
HDFS, S3, Google Cloud Storage or Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem

_READ_BUFFER_BYTES = 2**20

# Hadoop's schemes that Arrow knows by another name.
_ARROW_SCHEMES = {"s3a": "s3"}


def list_directory(path: str) -> list[FileInfo]:
    """The files and folders that lie directly in a folder."""
    system, inner = _resolve_filesystem(path)
    return system.get_file_info(FileSelector(inner))


def open_file(path: str) -> io.BufferedReader:
    """A seekable reader."""
    system, inner = _resolve_filesystem(path)
    return io.BufferedReader(system.open_input_file(inner), _READ_BUFFER_BYTES)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """A file that appears whole or not at all. A lost task leaves only a hidden draft."""
    system, inner = _resolve_filesystem(path)
    folder, _, name = inner.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(
        draft, compression=None, buffer_size=_READ_BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(draft, inner)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    scheme, authority, rest = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", path).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(rest)}"
    )
