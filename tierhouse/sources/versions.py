"""Store dataset versions in numbered subdirectories so writes never modify existing data."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tierhouse.sources import filesystem

_VERSIONS_DIR = "_versions"
_VERSION_PREFIX = "v"


@dataclass(frozen=True)
class Versions:
    """Manages the versions under ``<folder>/_versions``. Version 0 is the dataset root itself.

    A version only becomes visible once committed, so an interrupted write is never treated as
    current. A pointer file records where to start searching, which avoids listing every version.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def below(cls, spark: SparkSession, root: str, depth: int) -> list[Versions]:
        """Find the versioned datasets ``depth`` levels below ``root``."""
        dataset_dirs = filesystem.find_dirs_containing(
            spark, root, depth, _VERSIONS_DIR
        )
        return [cls(spark, dataset_dir) for dataset_dir in dataset_dirs]

    @classmethod
    def holding(cls, spark: SparkSession, file_path: str) -> Versions:
        """Return the store for the dataset that contains ``file_path`` in one of its versions."""
        return cls(
            spark,
            re.sub(rf"(/{_VERSIONS_DIR}/{_VERSION_PREFIX}\d+)?/[^/]+$", "", file_path),
        )

    def current(self) -> int:
        """Return the latest committed version number."""
        version = self._last_begun()
        while version and not filesystem.is_committed(self.spark, self.path(version)):
            version -= 1
        return version

    def current_path(self) -> str:
        """Return the path of the current version, resolved from the file system alone."""
        return self.path(self.current())

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the path for a new version and commit it unless the block raises."""
        version = self._last_begun() + 1
        yield self.path(version)
        filesystem.commit(self.spark, self.path(version))
        filesystem.write_text(self.spark, self._pointer, f"{version}\n")

    def superseded_paths(self) -> list[str]:
        """Return the paths of numbered versions before the current one, for retention cleanup."""
        current_version = self.current()
        return [
            self.path(version)
            for version in self._numbers()
            if version < current_version
        ]

    def path(self, version: int) -> str:
        """Return the directory of the given version."""
        if not version:
            return self.folder
        return filesystem.join(
            self.folder, _VERSIONS_DIR, f"{_VERSION_PREFIX}{version}"
        )

    @property
    def _pointer(self) -> str:
        return filesystem.join(self.folder, _VERSIONS_DIR, "CURRENT")

    def _last_begun(self) -> int:
        pointer_text = filesystem.read_text(self.spark, self._pointer) or ""
        # A missing trailing newline means the pointer file was not fully written.
        version = (
            int(pointer_text)
            if pointer_text.endswith("\n")
            else max(self._numbers(), default=0)
        )
        while filesystem.exists(self.spark, self.path(version + 1)):
            version += 1
        return version

    def _numbers(self) -> list[int]:
        return filesystem.folder_numbers(
            self.spark, filesystem.join(self.folder, _VERSIONS_DIR), _VERSION_PREFIX
        )
