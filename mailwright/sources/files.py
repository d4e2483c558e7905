"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    return sorted(glob_descending(spark, pattern))


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over matching paths in descending name order, fetching each lazily from the JVM."""
    fs, path = _get_fs_and_path(spark, pattern)
    return (
        status.getPath().toString() for status in reversed(fs.globStatus(path) or ())
    )


def is_file(spark: SparkSession, name: str) -> bool:
    fs, path = _get_fs_and_path(spark, name)
    return fs.isFile(path)


def qualify_path(spark: SparkSession, name: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, path = _get_fs_and_path(spark, name)
    return fs.makeQualified(path).toString()


def is_same_path(spark: SparkSession, *names: str) -> bool:
    """Return whether all names resolve to the same fully qualified path."""
    return len({qualify_path(spark, name) for name in names}) == 1


def create(spark: SparkSession, name: str, content: bytes = b"") -> None:
    """Write a new file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, name)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def read(spark: SparkSession, name: str) -> bytes:
    """Read a small file into memory."""
    fs, path = _get_fs_and_path(spark, name)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def signature(spark: SparkSession, uris: Iterable[str]) -> str:
    """Hash the files' URIs, sizes and modification times to detect when any file is replaced."""
    digest = hashlib.sha256()
    for uri in sorted(uris):
        fs, path = _get_fs_and_path(spark, unquote(uri))
        status = fs.getFileStatus(path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()


def _get_fs_and_path(spark: SparkSession, name: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
