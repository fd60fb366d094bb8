"""Files that tasks write and read directly, on any store that Arrow opens
(local and shared folders, HDFS, S3, GCS)."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path on it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    store, path = fs.FileSystem.from_uri(folder)
    return store, path.rstrip("/")


def new_file(store: fs.FileSystem, path: str, name: str):
    """A new file (name, stream) whose name no other attempt of a task shares.

    A repeated task writes another file; only the one that a finished task
    reports is ever read.
    """
    store.create_dir(path, recursive=True)
    full = f"{name}-{uuid.uuid4().hex[:12]}"
    return full, store.open_output_stream(f"{path}/{full}")
