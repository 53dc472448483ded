"""Safe handling of column, table and database names, which may contain dots, spaces or quotes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote the name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, for DDL clauses that cannot be parameterised."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with this exact name."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these exact names."""
    return [column(name) for name in names]


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in input order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the first name whose condition is true, or null if there is none."""
    candidates = [F.when(condition, name) for name, condition in conditions.items()]
    return F.coalesce(*candidates, F.lit(None).cast("string"))
