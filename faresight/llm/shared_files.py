"""Helpers for accessing the cluster's shared storage from within a Spark task."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def open_filesystem(folder: str) -> fs.FileSystem:
    """Return a filesystem rooted at a Spark-style path on a local mount, HDFS, S3 or GCS."""
    if folder.startswith(("/", "file:")):
        return fs.SubTreeFileSystem(
            re.sub("^file:/*", "/", folder), fs.LocalFileSystem()
        )
    base_fs, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    return fs.SubTreeFileSystem(path, base_fs)


@contextmanager
def own_subfolder(folder: str) -> Iterator[fs.FileSystem]:
    """Create a temporary subfolder unique to this task attempt and delete it on exit."""
    parent_fs = open_filesystem(folder)
    name = f"task-{uuid.uuid4().hex}"
    parent_fs.create_dir(name)
    try:
        yield fs.SubTreeFileSystem(name, parent_fs)
    finally:
        parent_fs.delete_dir(name)
