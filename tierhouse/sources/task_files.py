"""Direct file I/O from Spark tasks, for formats that Spark has no writer for.

This module is pickled by value and shipped with each task, so it imports nothing from the package.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HADOOP_TO_ARROW_SCHEME = {"s3a": "s3", "s3n": "s3"}
_SCHEMES_WITH_ATOMIC_UPLOAD = {"s3", "gs"}


class SharedFolder:
    """A directory accessible to all executors, identified by a fully qualified path."""

    def __init__(self, qualified_path: str) -> None:
        scheme, rest = qualified_path.split(":", 1)
        scheme = _HADOOP_TO_ARROW_SCHEME.get(scheme, scheme)
        self._files, self._root = fs.FileSystem.from_uri(
            f"{scheme}:{quote(rest, safe='/:@')}"
        )
        self._uploads_atomically = scheme in _SCHEMES_WITH_ATOMIC_UPLOAD

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically so that task retries are safe."""
        target_path = write_path = f"{self._root}/{name}"
        if not self._uploads_atomically:
            parent = target_path.rpartition("/")[0]
            self._files.create_dir(parent)
            write_path = f"{parent}/.{uuid.uuid4().hex}.part"
        with self._files.open_output_stream(write_path, compression=None) as output:
            yield output
        if write_path != target_path:
            self._files.move(write_path, target_path)

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, memory-mapping it if it is on the local file system."""
        path = f"{self._root}/{name}"
        if isinstance(self._files, fs.LocalFileSystem):
            return pa.memory_map(path)
        return self._files.open_input_file(path)
