"""Files that tasks write to and read from the cluster's shared folder.

Spark's own readers and writers handle tables; these helpers are for formats that it lacks.
Each attempt of a task writes under a new name and reports it with its rows, so a task that
runs again after an executor was lost never touches what another attempt wrote.
"""

from __future__ import annotations

import mmap
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; ``file:/x``, ``file:///x`` and ``/x`` are local."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def new_name(folder: str, stem: str) -> str:
    return f"{folder}/{stem}-{uuid.uuid4().hex}"


def write(path: str, *parts: bytes | np.ndarray) -> None:
    system, name = located(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    with system.open_output_stream(name, compression=None) as out:
        for part in parts:
            out.write(memoryview(part).cast("B") if len(part) else b"")


def mapped(path: str) -> mmap.mmap | bytes:
    """A file's bytes, mapped into memory; from a remote store by way of an unnamed local copy."""
    system, name = located(path)
    if isinstance(system, fs.LocalFileSystem):
        with open(name, "rb") as file:
            return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    with system.open_input_stream(name, compression=None) as source, tempfile.TemporaryFile() as file:
        while piece := source.read(1 << 24):
            file.write(piece)
        file.flush()
        return mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
