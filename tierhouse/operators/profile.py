"""Exact data profiling.

Each profile pre-aggregates value counts within every partition, so even a heavily skewed value
is shuffled as only one row per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns, join_matching_names
from tierhouse.functions.text import is_blank, is_padded, spelling_key, split_tsv_line
from tierhouse.operators.dedupe import count_duplicates
from tierhouse.operators.lookups import Lookup, join_lookups
from tierhouse.operators.quality import row_count
from tierhouse.operators.reshape import (
    unpivot_columns,
    fill_missing_labels,
    text_columns,
    pack_text_columns,
)
from tierhouse.runtime import materialize, scratch_folder
from tierhouse.sources import filesystem
from tierhouse.sources.snapshots import read_snapshot, write_snapshot


def _count_values(df: DataFrame) -> DataFrame:
    return count_duplicates(df, "row_count")


def _most_frequent(among: Column | None = None) -> Column:
    """Aggregate value counts into a struct of the most frequent ``value`` and its ``row_count``.

    Ties are broken by the smallest value, with nulls last.
    """
    value, count = F.col("value"), F.col("row_count")
    sort_key = F.struct(-count, value.isNull(), value, count)
    return F.min(sort_key if among is None else F.when(among, sort_key))


def value_counts(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Return the row count and share of rows for each column and value, including null."""
    share = F.col("row_count") / row_count(df).scalar()
    return _count_values(unpivot_columns(df, col_names)).withColumn("row_share", share)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row comparing the row count with the distinct key count; null is one key."""
    counts_df = _count_values(df.select(*columns(keys)))
    totals_df = counts_df.agg(
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.count("*").alias("distinct_keys"),
        F.zeroifnull(F.max("row_count")).alias("most_rows"),
    )
    return totals_df.withColumn("passed", F.col("row_count") == F.col("distinct_keys"))


def text_profile(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Profile string columns: null, blank, padded and distinct counts, max length and mode."""
    value = F.col("value")
    mode = _most_frequent(among=value.isNotNull())

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")))

    profile_df = (
        _count_values(unpivot_columns(df, col_names))
        .groupBy("column_name")
        .agg(
            count_rows_where(value.isNull()).alias("null_count"),
            count_rows_where(is_blank(value)).alias("blank_count"),
            count_rows_where(is_padded(value)).alias("padded_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            mode["value"].alias("top_value"),
            mode["row_count"].alias("top_count"),
        )
    )
    count_cols = ["null_count", "blank_count", "padded_count", "distinct_count"]
    return fill_missing_labels(profile_df, "column_name", col_names, zero=count_cols)


def conflicting_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the row count, version count and conflicting columns for each duplicate key.

    Duplicate keys are found first, using only the key column, and only their rows are compared.
    String columns are packed into one TSV line for the shuffle and unpacked only for keys with
    multiple versions. Rows with a null key are excluded.
    """
    text_cols = text_columns(df.drop(key))
    counts_df = _count_values(df.select(column(key)))
    duplicate_keys = materialize(
        counts_df.filter(F.col("row_count") > 1).toDF(key, "_rows"), "repeats"
    )
    # Spark would push a semi join below the packing projection and shuffle the unpacked columns.
    duplicates_df = join_lookups(
        pack_text_columns(df, text_cols, "_line"),
        [Lookup(key, duplicate_keys)],
        "inner",
    )
    fields = split_tsv_line(F.when(F.col("_copies") < F.col("_rows"), F.col("_line")))

    def has_conflict(name: str) -> Column:
        if name in text_cols:
            value = fields[text_cols.index(name)]
        else:
            # Prefix non-null values so that the empty string can represent null.
            value = F.concat_ws(":", F.lit(""), column(name).cast("string"))
        return F.min(value) != F.max(value)

    conflict_flags = {name: has_conflict(name) for name in df.columns if name != key}
    return (
        count_duplicates(duplicates_df, "_copies")
        .groupBy(column(key))
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("version_count"),
            join_matching_names(conflict_flags).alias("conflicting_columns"),
        )
    )


def variant_spellings(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Find values differing from a more common one only in padding, case or Unicode composition."""
    values_df = unpivot_columns(df, col_names).filter(F.col("value").isNotNull())
    spellings_df = _count_values(values_df).withColumn(
        "folded", spelling_key(F.col("value"))
    )
    canonical_df = spellings_df.groupBy("column_name", "folded").agg(
        _most_frequent().alias("usual")
    )
    return (
        spellings_df.join(canonical_df, ["column_name", "folded"])
        .filter(F.col("value") != F.col("usual.value"))
        .select(
            "column_name",
            F.col("value").alias("spelling"),
            F.col("usual.value").alias("usual_spelling"),
            "row_count",
            F.col("usual.row_count").alias("usual_row_count"),
        )
    )


def normalize_spellings(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Replace each value found by :func:`variant_spellings` with its most frequent spelling.

    Each column's variants are stored and sized separately, so a column needs a shuffle join only
    if its own variants are too large to broadcast.
    """
    spark = df.sparkSession
    scratch_dir = scratch_folder(df.sparkSession, "spellings")
    col_position = F.array_position(F.lit(list(col_names)), F.col("column_name")).alias(
        "column_no"
    )
    variants_df = variant_spellings(df, col_names).select(
        col_position, "spelling", "usual_spelling"
    )
    write_snapshot(variants_df, scratch_dir, partition_by=["column_no"])

    canonical_cols, lookups = {}, []
    for column_no in filesystem.folder_numbers(spark, scratch_dir, "column_no="):
        name, path = col_names[column_no - 1], filesystem.join(
            scratch_dir, f"column_no={column_no}"
        )
        mapping_df = read_snapshot(
            spark, path, schema=variants_df.drop("column_no").schema
        )
        canonical_cols[name] = f"_usual_{column_no}"
        lookups.append(Lookup(name, mapping_df.toDF(name, canonical_cols[name])))
    normalized = {
        name: F.coalesce(canonical_cols[name], column(name)) for name in canonical_cols
    }
    return (
        join_lookups(df, lookups, "left")
        .withColumns(normalized)
        .drop(*canonical_cols.values())
    )


def dependency_strength(
    df: DataFrame, key_by_attribute: Mapping[str, str]
) -> DataFrame:
    """Measure each attribute's functional dependency on its key, per key value.

    ``other_rows`` counts the rows that violate the dependency: those whose attribute differs from
    the most frequent value for that key.
    """
    pair_structs = [
        F.struct(
            F.lit(attribute).alias("attribute_name"),
            column(key).alias("key_value"),
            column(attribute).alias("value"),
        )
        for attribute, key in key_by_attribute.items()
    ]
    mode = _most_frequent()
    return (
        _count_values(df.select(F.inline(F.array(*pair_structs))))
        .groupBy("attribute_name", "key_value")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("distinct_values"),
            mode["value"].alias("usual_value"),
            (F.sum("row_count") - mode["row_count"]).alias("other_rows"),
        )
    )


def value_drift(
    old_df: DataFrame, new_df: DataFrame, col_names: Sequence[str]
) -> DataFrame:
    """Compute the total variation distance between two tables' value distributions, per column.

    The distance is 0 for identical distributions, 1 for disjoint ones and null if a table is empty.
    """
    old_values_df = unpivot_columns(old_df, col_names).withColumn(
        "is_new", F.lit(False)
    )
    new_values_df = unpivot_columns(new_df, col_names).withColumn("is_new", F.lit(True))
    counts_df = (
        old_values_df.unionByName(new_values_df)
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    old_share = F.try_divide("old", row_count(old_df).scalar())
    new_share = F.try_divide("new", row_count(new_df).scalar())
    drift_df = (
        counts_df.withColumn("gap", F.abs(old_share - new_share))
        .groupBy("column_name")
        .agg(
            (F.sum("gap") / 2).alias("distance"),
            F.count_if(F.col("old") == 0).alias("new_values"),
            F.count_if(F.col("new") == 0).alias("lost_values"),
        )
    )
    return fill_missing_labels(
        drift_df, "column_name", col_names, zero=["new_values", "lost_values"]
    )
