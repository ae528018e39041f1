"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from airloom.sources import files

_BUFFER_BYTES = 1024 * 1024


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that does not exist yet, and return its full URI."""
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    return files.make_folder(spark, folder)


def part_file_name(suffix: str) -> str:
    """Return the current task's output file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"


@contextmanager
def publish(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file and rename it to ``name`` on success.

    A failed attempt leaves only the hidden file, and a retry overwrites any earlier output.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.draft-{uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> BinaryIO:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def read_range(uri: str, offset: int, size: int) -> bytes:
    """Read up to ``size`` bytes from a file, starting at ``offset``."""
    with open_file(uri) as stream:
        stream.seek(offset)
        return stream.read(size)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which is unescaped and may use s3a."""
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
