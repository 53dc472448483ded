"""Expressions for checking, trimming and normalising strings. "Space" means U+0020 only."""

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Visually indistinguishable padding characters: space, tab and no-break space.
_PADDING_CHARS = " \t\N{NO-BREAK SPACE}"


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only spaces."""
    return F.trim(text) == ""


def is_padded(text: Column) -> Column:
    """Return true if the text is non-blank and has leading or trailing spaces."""
    return (F.trim(text) != text) & ~is_blank(text)


def null_if_blank(text: Column) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return F.when(~is_blank(text), text)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def parse_yes_no(text: Column) -> Column:
    """Parse ``yes``/``no`` as a boolean, ignoring case and surrounding spaces; otherwise null."""
    return F.when(text.rlike(r"(?i)\A *no *\z"), False).when(
        text.rlike(r"(?i)\A *yes *\z"), True
    )


def encode_tsv_line(fields: Iterable[Column]) -> Column:
    r"""Encode fields as a TSV line, escaping tabs and backslashes and writing null as ``\N``.

    Two lines are equal if and only if all their fields are equal under null-safe comparison.
    """

    def escape_field(text: Column) -> Column:
        escaped = F.replace(text, F.lit("\\"), F.lit(r"\\"))
        return F.coalesce(F.replace(escaped, F.lit("\t"), F.lit(r"\t")), F.lit(r"\N"))

    return F.concat_ws("\t", *map(escape_field, fields))


def split_tsv_line(line: Column) -> Column:
    """Split an :func:`encode_tsv_line` line into fields suitable only for comparison."""
    # Decode one character per byte so strings that differ only in invalid UTF-8 stay distinct.
    return F.split(F.decode(line.cast("binary"), "ISO-8859-1"), "\t")


def spelling_key(text: Column) -> Column:
    """Return a normalised key that ignores padding, case and Unicode composition.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct values.
    """

    @F.pandas_udf("string")
    def normalize_spellings(spellings: pd.Series) -> pd.Series:
        return spellings.str.normalize("NFC").str.lower()

    # Mark the UDF nondeterministic so Spark cannot push it below the deduplicating aggregation.
    return normalize_spellings.asNondeterministic()(
        F.btrim(text, F.lit(_PADDING_CHARS))
    )
