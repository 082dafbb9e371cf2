"""Utilities for marker files and temporary folders on any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _get_fs_and_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    filesystem, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(filesystem.globStatus(hadoop_path))


def escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating its parent folder if needed."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``. It is deleted when the enclosing
    :func:`temporary_scope` exits, or at application exit if there is no scope."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    filesystem, hadoop_path = _get_fs_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    if stack := _CLEANUP_STACK.get():
        stack.callback(filesystem.delete, hadoop_path, True)
    else:
        filesystem.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_scope() -> Iterator[None]:
    """Delete the temporary folders created within this context when it exits."""
    with ExitStack() as stack:
        stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(stack))
        yield
