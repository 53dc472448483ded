"""Builders for test rows, files and table directories. All data is synthetic."""

from __future__ import annotations

import io
import warnings
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tierhouse.plans.subscribers import COLUMNS

HEADER = ",".join(COLUMNS).replace("customerid", "customerID")
START_TIME = datetime(2024, 1, 1)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def make_subscriber(customerid: str | None = "A", **other) -> dict:
    """Build a valid, typed subscriber record. Keyword arguments override the defaults."""
    defaults = dict.fromkeys(COLUMNS, "No") | {
        "customerid": customerid,
        "gender": "Female",
        "seniorcitizen": 0,
        "tenure": 5,
        "internetservice": "Fibre",
        "contract": "Monthly",
        "paymentmethod": "Direct debit",
        "monthlycharges": 50.0,
        "totalcharges": 250.0,
    }
    return defaults | other


def delivered(customerid: str | None = "A", **other) -> dict:
    """Build a bronze row, with all non-null values as strings."""
    row = make_subscriber(customerid, **other)
    return {name: None if value is None else str(value) for name, value in row.items()}


def customer(customerid: str = "A", **other) -> dict:
    """Build a silver row."""
    row = make_subscriber(customerid, **other)
    return row | {"issenior": row["seniorcitizen"] == 1}


def change(
    change_id: int, customerid: str | None, day_offset: float | None, **other
) -> dict:
    """Build a CDC event that occurs and is received ``day_offset`` days after ``START_TIME``."""
    changed_at = None if day_offset is None else START_TIME + timedelta(days=day_offset)
    metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "received_at": changed_at or START_TIME,
    }
    return metadata | {"is_delete": False} | make_subscriber(customerid, **other)


def make_delete_change(change_id: int, customerid: str, day_offset: float) -> dict:
    """Build a CDC delete event for a customer."""
    return change(
        change_id, customerid, day_offset, is_delete=True, **dict.fromkeys(COLUMNS[1:])
    )


def csv_line(row: dict) -> str:
    """Format a bronze row as a CSV line."""
    fields = (row[name] or "" for name in COLUMNS)
    return ",".join(f'"{field}"' if "," in field else field for field in fields)


def make_csv(*rows: dict) -> str:
    """Format bronze rows as CSV text with a header."""
    return "\n".join([HEADER, *map(csv_line, rows)]) + "\n"


def make_zip(
    *members: tuple[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], reference_dir: str
) -> str:
    """Write tables as Parquet, using the schemas of the matching tables in ``reference_dir``."""
    for name, rows in tables.items():
        schema = pq.ParquetDataset(f"{reference_dir}/{name}.parquet").schema
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
