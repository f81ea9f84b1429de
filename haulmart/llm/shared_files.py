"""Files that executors write to, and read from, storage they all share."""

from __future__ import annotations

from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; ``s3a`` is Hadoop's name for ``s3``."""
    for hadoop, arrow in (("s3a://", "s3://"), ("s3n://", "s3://")):
        uri = uri.replace(hadoop, arrow, 1) if uri.startswith(hadoop) else uri
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(uri: str):
    """Write a file that appears under its name only when it is complete.

    Every attempt of a task writes a file of its own and moves it into place at
    the end, so a retried or speculative attempt replaces whole files by equal ones.
    """
    store, path = locate(uri)
    task = TaskContext.get()
    attempt = f"{path}.{task.taskAttemptId() if task else 0}.part"
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(attempt) as out:
        yield out
    store.move(attempt, path)


def open_file(uri: str) -> pa.NativeFile:
    """A file opened for reads at any position."""
    store, path = locate(uri)
    return store.open_input_file(path)
