"""Binary file I/O from within tasks, on any filesystem that Arrow supports (local mounts, HDFS, S3, GCS)."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shopfloor.sources.folder import Folder

_BUFFER_BYTES = 1 << 20


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified path.

    Raises FileExistsError if the directory is not empty; existing files are never deleted.
    """
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.address()


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success.

    A failed task leaves no partial file visible, and a retried task overwrites its own earlier output.
    """
    filesystem, fs_path = _resolve_filesystem(path)
    parent_dir, filename = posixpath.split(fs_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as sink:
        yield sink
    filesystem.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a binary file for sequential or random-access reads."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and path. Spark paths are unescaped, but Arrow expects a URI."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3a:", "s3:", path), safe=":/@"))
