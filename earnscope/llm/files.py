"""Binary file I/O on shared storage, for direct writes and random-access reads from tasks.

Paths are URIs on a file system that PyArrow supports: a mounted directory, HDFS, S3, GCS or Azure.
"""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

BUFFER_BYTES = 2**20


def open_file(path: str, buffer_bytes: int = BUFFER_BYTES) -> BinaryIO:
    """Open a file for buffered, seekable reading."""
    file_system, location = _locate(path)
    return io.BufferedReader(file_system.open_input_file(location), buffer_bytes)


def read_at(path: str, offset: int, n_bytes: int) -> bytes:
    """Read a byte range from a file without read-ahead."""
    file_system, location = _locate(path)
    with file_system.open_input_file(location) as file:
        return file.read_at(n_bytes, offset)


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Open an output stream to a temporary file that is renamed to ``path`` once complete.

    A failed attempt leaves a hidden file, which readers skip, so a retry can write the same path.
    """
    file_system, location = _locate(path)
    directory, name = posixpath.split(location)
    temp_path = posixpath.join(directory, f".{name}.{uuid.uuid4().hex}")
    file_system.create_dir(directory)
    with file_system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, location)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    # Map Hadoop's s3a and s3n connector schemes to the s3 scheme that PyArrow expects.
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
