"""Filesystem access from tasks, for writers that name their own files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem and path of ``uri`` (a plain path, ``file:`` URI or a remote store URI)."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if uri.startswith("/"):
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system named, as the session resolves it, so that tasks write where Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop_path).toString()


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """A stream to write ``uri`` with: the file has a temporary name until the block ends without an error."""
    filesystem, path = resolve(uri)
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    unfinished = f"{parent}/.{uuid.uuid4().hex}.inprogress"
    with filesystem.open_output_stream(unfinished) as out:
        yield out
    filesystem.move(unfinished, path)
