"""Files that tasks write and read themselves, on storage that all of them share.

Paths may name any file system that Arrow opens: a mounted folder, HDFS, S3 or
others. A task writes under a name of its own, and only the rows that it returns
make the file known; what a lost or repeated attempt left behind is never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def open_output(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file for the running task, with its path."""
    task = TaskContext.get()
    number = task.partitionId() if task else 0
    system, at = fs.FileSystem.from_uri(folder)
    system.create_dir(at, recursive=True)
    name = f"part-{number:05d}-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{at}/{name}", compression=None)


def open_input(path: str) -> pa.NativeFile:
    """A file that can be read from any position."""
    system, at = fs.FileSystem.from_uri(path)
    return system.open_input_file(at)
