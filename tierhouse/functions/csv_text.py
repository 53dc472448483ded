"""Expressions for parsing a CSV file stored in a string column.

Lines end in LF or CRLF. A leading byte-order mark and blank lines are ignored. The first non-blank
line is the header and the rest are data lines. Fields are comma-delimited, and double-quoted
fields may contain commas. Multiline fields are not supported.

``from_csv`` needs one schema for all rows; these expressions handle unknown column counts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.functions.names import first_matching_name
from tierhouse.functions.numbers import DECIMAL_WITH_EXPONENT
from tierhouse.functions.text import null_if_blank, strip_whitespace

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_BLANK_LINES = r"(?: *+\r?\n)*+"
_HEADER_PREFIX_PATTERN = rf"\A{_BYTE_ORDER_MARK}?+{_BLANK_LINES}"
_COMMA_AND_FIELD = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'

# One bit per type, narrowest first. A value sets the bits of all compatible types.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "boolean": 8}


def split_lines(text: Column) -> Column:
    """Split the file into lines, keeping blank lines and removing line endings."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.split(F.replace(body, F.lit("\r\n"), F.lit("\n")), "\n")


def header_line(text: Column) -> Column:
    """Return the file's header line, or null if it has none."""
    return null_if_blank(
        F.regexp_extract(text, rf"{_HEADER_PREFIX_PATTERN}([^\n]*?)(?:\r?\n|\z)", 1)
    )


def has_data_line(text: Column) -> Column:
    """Return true if a non-blank line follows the header."""
    return text.rlike(rf"{_HEADER_PREFIX_PATTERN}[^\n]*+\n{_BLANK_LINES} *+[^ ]")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Empty fields become empty strings."""
    # A line never contains a line feed, so it is safe to use one as a temporary delimiter.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), _COMMA_AND_FIELD, "\n$1$2")
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def parse_header_names(header: Column) -> Column:
    """Parse the header into lowercase column names without surrounding whitespace."""
    return F.transform(
        split_fields(header), lambda field: F.lower(strip_whitespace(field))
    )


def field_at(index: Column | int) -> Column:
    """Return the element of ``fields`` at a zero-based index, or null if missing or empty."""
    field = F.get("fields", index)
    return F.when(field != "", field)


def narrowest_type(value: Column) -> Column:
    """Aggregate a group to the name of the narrowest type that fits all its non-null values."""
    common_mask = F.bit_and(_compatible_type_mask(value))
    type_conditions = {
        name: common_mask.bitwiseAND(bit) > 0 for name, bit in _TYPE_BITS.items()
    }
    return F.coalesce(first_matching_name(type_conditions), F.lit("string"))


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with the value, or null for null input."""
    double_mask = _TYPE_BITS["double"]
    bigint_mask = _TYPE_BITS["bigint"] | double_mask
    int_mask = _TYPE_BITS["int"] | bigint_mask
    integral_mask = (
        F.when(value.try_cast("int").isNotNull(), int_mask)
        .when(value.try_cast("bigint").isNotNull(), bigint_mask)
        .otherwise(double_mask)
    )
    return (
        F.when(~value.rlike(r"\A[-+. 0-9NTFtf]"), 0)
        .when(value.rlike(r"\A[+-]?\d++\z"), integral_mask)
        .when(value.rlike(rf"\A *+(?:{DECIMAL_WITH_EXPONENT}|NaN) *+\z"), double_mask)
        .when(value.rlike(r"(?i)\A(?:true|false)\z"), _TYPE_BITS["boolean"])
        .when(value.isNotNull(), 0)
    )
