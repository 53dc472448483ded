"""Directory listing and marker file utilities for any file system the Spark session can access."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def join(folder: str, *names: str) -> str:
    """Join path segments onto a directory path."""
    return "/".join([folder.rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme, so it resolves the same on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, returning None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def folder_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return the sorted numeric suffixes of subdirectories named ``<prefix><number>``."""
    fs, hadoop_path = _get_fs_and_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    suffixes = (name.removeprefix(prefix) for name in names if name.startswith(prefix))
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def find_dirs_containing(
    spark: SparkSession, root: str, depth: int, name: str
) -> list[str]:
    """Find directories ``depth`` levels below ``root`` that contain an entry called ``name``."""
    escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", root)
    fs, pattern = _get_fs_and_path(spark, join(escaped_root, *["*"] * depth, name))
    return [
        status.getPath().getParent().toString() for status in fs.globStatus(pattern)
    ]


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a directory as complete and validated. The marker is empty to avoid partial writes."""
    write_text(spark, join(folder, _COMMIT_MARKER), "")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains the marker written by :func:`commit`."""
    return exists(spark, join(folder, _COMMIT_MARKER))
