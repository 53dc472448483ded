"""Literal expressions for large collections."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_literal(value: list | dict, data_type: str) -> Column:
    """Build a single typed literal from a list or dict, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
