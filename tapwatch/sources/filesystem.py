"""File operations not covered by Spark's readers and writers, for any file system Spark can access.

The driver uses the Hadoop FileSystem API, as Spark does. Python workers have no JVM access and use PyArrow.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

_BLOCK_BYTES = 1 << 20


def _get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves the same way on every node."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file. The path must exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files in a folder recursively, returning 0 if it does not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getFileCount()
        if fs.exists(hadoop_path)
        else 0
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def ensure_empty_folder(spark: SparkSession, path: str) -> None:
    """Create a folder or reuse an empty one. Raise if the path holds data, as tapwatch does not own it."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(
            f"{path} holds data that tapwatch did not write; choose another output folder"
        )
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A randomly named temporary folder, deleted when its ``with`` block or the application exits.

    With ``kept_on_failure``, it is deleted only if the block succeeds.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        prefix: str,
        *,
        kept_on_failure: bool = False,
    ):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._kept_on_failure = kept_on_failure
        self._system, self._location = _get_hadoop_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        if not kept_on_failure:
            self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if not (exc_type and self._kept_on_failure):
            self._system.delete(self._location, True)
            self._system.cancelDeleteOnExit(self._location)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def get_arrow_fs_and_path(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI produced by ``qualify_path``."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )


def list_from_task(uri: str) -> Iterator[pyarrow.fs.FileInfo]:
    """Yield a folder's entries, or the file itself. Local listings are streamed; Arrow loads remote ones in full."""
    fs, path = get_arrow_fs_and_path(uri)
    if (info := fs.get_file_info(path)).is_file:
        yield info
    elif isinstance(fs, pyarrow.fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (
                fs.get_file_info(entry.path)
                for entry in entries
                if entry.is_file() or entry.is_dir()
            )
    else:
        yield from fs.get_file_info(pyarrow.fs.FileSelector(path))


def read_from_task(uri: str) -> Iterator[bytes]:
    """Stream a file's content in blocks."""
    fs, path = get_arrow_fs_and_path(uri)
    with fs.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_BLOCK_BYTES):
            yield block


def write_from_task(uri: str, blocks: Iterable[bytes]) -> int:
    """Write a file and return its size. The write is atomic, so task retries are safe."""
    fs, path = get_arrow_fs_and_path(uri)
    folder = path.rpartition("/")[0]
    fs.create_dir(folder)
    temp_path = f"{folder}/.partial-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BLOCK_BYTES
    ) as stream:
        size = sum(map(stream.write, blocks))
    fs.move(temp_path, path)
    return size
