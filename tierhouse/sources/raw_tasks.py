"""Executor-side code for landing raw bytes as files, which Spark's writers do not support.

This module is pickled by value and shipped with each task, so any package module it imports must
be too. File names are deterministic, which makes retried and speculative tasks idempotent.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa

from tierhouse.sources.task_files import SharedFolder

MANIFEST_SCHEMA = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("member_name", pa.string()),
        ("status", pa.string()),
        ("byte_count", pa.int64()),
        ("sha256", pa.string()),
        ("file_path", pa.string()),
    ]
)

_CHUNK_BYTES = 1 << 20
_NUM_SUBDIRS = 32

# Errors that zipfile raises for truncated, corrupt, encrypted or non-zip input.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _write_file(
    folder: SharedFolder, source_id: int, name: str, chunks: Iterable[bytes]
) -> dict:
    """Write a file and return its size, SHA-256 digest and path relative to ``folder``."""
    path = f"{source_id % _NUM_SUBDIRS:02d}/{name}"
    digest, byte_count = hashlib.sha256(), 0
    with folder.create(path) as output:
        for chunk in chunks:
            output.write(chunk)
            digest.update(chunk)
            byte_count += len(chunk)
    return {"byte_count": byte_count, "sha256": digest.hexdigest(), "file_path": path}


def _get_member_status(member_name: str) -> str:
    if member_name.startswith("/") or ".." in member_name.split("/"):
        return "rejected"
    return "landed" if member_name.lower().endswith(".csv") else "ignored"


def _build_safe_file_name(archive_id: int, member_name: str) -> str:
    """Build a short, unique file name, sanitized to prevent path traversal and hidden files."""
    name_hash = hashlib.sha256(member_name.encode()).hexdigest()[:32]
    stem = re.sub(r"[^A-Za-z0-9]+", "_", member_name[: -len(".csv")])[-60:]
    return f"{archive_id}-{stem}-{name_hash}.csv"


def _iter_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[bytes]:
    with archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def _open_archive_if_valid(zip_bytes: bytes | None) -> zipfile.ZipFile | None:
    """Return the archive if every member is fully readable and passes its checksum, else None."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(zip_bytes or b""))
        for member in archive.infolist():
            for _ in _iter_member_chunks(archive, member):
                pass
    except _CORRUPT_ARCHIVE_ERRORS:
        return None
    return archive


def _land_archive(
    folder: SharedFolder, archive_id: int, zip_bytes: bytes | None
) -> Iterator[dict]:
    archive = _open_archive_if_valid(zip_bytes)
    if archive is None:
        yield {"archive_id": archive_id, "member_name": "", "status": "unreadable"}
        return
    last_member_by_name = {member.filename: member for member in archive.infolist()}
    for name, member in last_member_by_name.items():
        if name.endswith("/"):
            continue
        entry = {
            "archive_id": archive_id,
            "member_name": name,
            "status": _get_member_status(name),
        }
        if entry["status"] == "landed":
            chunks = _iter_member_chunks(archive, member)
            entry |= _write_file(
                folder, archive_id, _build_safe_file_name(archive_id, name), chunks
            )
        yield entry


def land_archive_batches(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract ``(id, zip bytes)`` rows into ``path`` and yield batches of manifest entries."""
    folder = SharedFolder(path)
    for batch in batches:
        entries = [
            entry
            for archive_id, zip_bytes in zip(*batch.columns, strict=True)
            for entry in _land_archive(folder, archive_id.as_py(), zip_bytes.as_py())
        ]
        yield pa.RecordBatch.from_pylist(entries, MANIFEST_SCHEMA)


def land_text_batches(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``(id, bytes)`` row to ``<id>.csv`` and yield the file count per batch."""
    folder = SharedFolder(path)
    for batch in batches:
        for file_id, content in zip(batch[0].to_pylist(), batch[1], strict=True):
            _write_file(folder, file_id, f"{file_id}.csv", [content.as_py()])
        yield pa.record_batch({"files": [batch.num_rows]})
